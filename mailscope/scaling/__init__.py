"""Skew-resistant joins, ordered scans, pair generation and graph operations.

Mail data is skewed: one mailbox, sender, link or redelivered message can account for a third of
all rows. These helpers distribute such groups across tasks without dropping any rows.
"""
