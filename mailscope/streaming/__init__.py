"""Structured Streaming queries that keep tables and alerts up to date as mail arrives.

Every ``start_*`` function takes streaming DataFrames, a checkpoint folder and a refresh interval,
and returns the running query. Restarting with the same checkpoint resumes the query. No query uses
a watermark, because mail may be ingested months after it was received and must still be processed.
"""
