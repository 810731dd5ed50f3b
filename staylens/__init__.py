"""Explainable churn prediction on Spark: prepare, train, score, explain and monitor."""
