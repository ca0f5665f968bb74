SELECT temperature, vibration, rpm, is_anomaly FROM features
