"""Taxi traffic analysis: flows, travel times, wait times and the zone graph."""
