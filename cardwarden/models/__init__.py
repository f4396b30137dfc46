"""Models that complement the fixed rules: fraud scoring, anomaly detection, peer grouping and rule mining."""
