"""Jobs that train on historical months for estimation, forecasting and anomaly detection."""
