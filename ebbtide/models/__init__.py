"""Spark ML models for churn classification and segmentation, trained on the user table."""
