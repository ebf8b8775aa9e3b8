"""Propensity, forecasting and segmentation models trained on historical marketplace data."""
