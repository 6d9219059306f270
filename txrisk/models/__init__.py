"""Fraud models: training with MLlib, release storage and scoring."""
