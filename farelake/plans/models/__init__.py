"""Regression, forecasting, clustering and anomaly detection models for trips."""
