"""Lightweight models for volume forecasting, anomaly detection and cancellation prediction."""
