"""Distributed models for forecasting, segmentation and anomaly detection."""
