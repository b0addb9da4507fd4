"""Models trained on the extracts: risk scoring, segmentation, forecasting and anomaly detection."""
