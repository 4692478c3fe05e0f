"""Inspect, clean and load landed monthly files into the trip store, and apply corrections."""
