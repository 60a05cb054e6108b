"""Models for fraud scoring, alert triage, customer segmentation and anomaly detection."""
