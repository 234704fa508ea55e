"""Data sources and sinks: input tables, exports, topics and the tables that jobs maintain.

All data is stored as plain Parquet or JSON written by Spark. Each table has one writer at a time.
"""
