"""Trend, forecasting, classification and calibration models for the stored measurements."""
