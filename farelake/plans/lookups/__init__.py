"""Build the zone and code lookup tables and enrich trips with their labels."""
