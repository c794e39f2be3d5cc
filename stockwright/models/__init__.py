"""Models for forecasting, anomaly detection, seasonality, clustering and risk."""
