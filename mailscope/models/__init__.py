"""Spark ML and count-based models trained on mail data."""
