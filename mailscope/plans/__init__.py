"""Ready-to-run jobs, grouped by subject.

A job is a function ``(spark, data_dir)`` that reads the input tables in ``data_dir`` and returns a
DataFrame. Jobs that persist tables also take a ``work_dir``: reusing one resumes from its existing
state, and omitting it starts from scratch under ``spark.checkpoint.dir``. The ``stream_*`` jobs
are backfills: they replay the stored input through a streaming query in batches.

Where a job can be expressed in SQL, an adjacent ``<job>.sql`` provides a DuckDB reference query,
and the tests compare the two results.
"""
