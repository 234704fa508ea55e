"""The pipeline from exported messages to alerts, as long-running streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailscope.plans.chain import MailPipeline
from mailscope.plans.inputs import make_indicator_reader
from mailscope.sources import exports
from mailscope.sources.inputs import stream_table
from mailscope.sources.topics import Topic
from mailscope.streaming import ingest
from mailscope.streaming.runtime import DEFAULT_INTERVAL, get_max_batch_bytes


def watch_exports(
    spark: SparkSession,
    export_dir: str,
    data_dir: str,
    work_dir: str,
    topic: Topic | None = None,
    interval: str | None = DEFAULT_INTERVAL,
) -> list[StreamingQuery]:
    """Import, publish, ingest, upsert and alert on message files arriving in ``export_dir``.

    New feed files in ``data_dir`` are matched against all earlier mail. The tables are stored in
    ``work_dir``, as is the topic unless one is provided. The ``imported`` table contains every
    line; unparsable lines are stored in full with a ``reason``. If ``interval`` is None, the stages
    run sequentially, each processing the available data and then stopping.
    """
    pipeline = MailPipeline(spark, data_dir, work_dir, interval)
    imported_path = f"{work_dir}/imported"
    lines = exports.stream_exports(spark, export_dir, get_max_batch_bytes(spark))
    import_query = pipeline.start(
        "exports/imported", ingest.start_importing, lines, imported_path
    )
    messages = exports.get_valid_messages(ingest.stream_imported(spark, imported_path))
    feed = stream_table(spark, data_dir, "threat_feed")
    indicator_reader = make_indicator_reader(spark, data_dir)
    return [
        import_query,
        *pipeline.start_streams("exports", messages, feed, indicator_reader, topic),
    ]
