"""Mailbox link analytics and phishing detection on Apache Spark.

* ``functions``: column expressions for senders, bodies, URLs, domains, times and JSON records.
* ``scaling``: skew-resistant joins, windows and graph operations.
* ``sources``: input tables, topics and tables persisted by jobs.
* ``operators`` and ``models``: analytics implemented as DataFrame transformations.
* ``streaming``: the same analytics as restartable Structured Streaming queries.
* ``plans``: ready-to-run jobs over a directory of Parquet tables.
"""

__version__ = "0.2.0"
