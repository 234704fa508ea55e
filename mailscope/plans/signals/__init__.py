"""Signals that supplement the threat feed: impersonation and sender-host relationships."""
