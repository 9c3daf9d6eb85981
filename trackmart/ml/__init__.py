"""Models trained on the activity log: recommendations, churn, segmentation, track embeddings and anomaly detection."""
