"""Run log analysis for horizontal (workers) and vertical (cores) scaling experiments."""
