"""Evaluation metrics for features, models and the trading strategy built on them."""
