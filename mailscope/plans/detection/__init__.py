"""Threat feed loading, indicator matching, alerting and reporting."""
