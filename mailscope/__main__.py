"""Command-line interface: ``python -m mailscope {list,run,watch,sql}``."""

import argparse
import inspect
from collections.abc import Sequence

from mailscope.plans.continuous import watch_exports
from mailscope.plans.registry import discover_jobs
from mailscope.schemas import FLATTENED_MAIL_SCHEMA, FORMATTED_MAIL_SCHEMA
from mailscope.session import build_session
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.topics import KafkaTopic
from mailscope.streaming.runtime import DEFAULT_INTERVAL


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="mailscope", description="Find phishing in mailboxes."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--work-dir", help="where the job keeps its tables from run to run"
    )
    run_parser.add_argument(
        "--output", help="a new Parquet folder for the result, instead of a preview"
    )
    run_parser.set_defaults(command=_run_job)

    watch_parser = subparsers.add_parser(
        "watch", help="keep tables and alerts current as messages arrive"
    )
    watch_parser.add_argument(
        "export_dir", help="the folder in which JSON message files arrive"
    )
    watch_parser.add_argument("data_dir", help="the folder of the other input tables")
    watch_parser.add_argument("work_dir", help="where tables and checkpoints are kept")
    watch_parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    watch_parser.add_argument("--once", action="store_true", help="catch up and stop")
    watch_parser.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="default: a folder"
    )
    watch_parser.set_defaults(command=_run_streaming)

    sql_parser = subparsers.add_parser(
        "sql", help="query mail_formatted and mail_flattened"
    )
    sql_parser.add_argument(
        "work_dir", help="the folder in which jobs keep the merged tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    options = parser.parse_args(argv)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = {"work_dir": options.work_dir} if options.work_dir else {}
    if job_kwargs and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} keeps no tables, so it takes no --work-dir")
    result_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _run_streaming(options: argparse.Namespace) -> None:
    spark = build_session()
    topic = None
    if options.kafka:
        servers, topic_name = options.kafka
        topic = KafkaTopic(spark, topic_name, {"kafka.bootstrap.servers": servers})
    interval = None if options.once else options.interval
    watch_exports(
        spark, options.export_dir, options.data_dir, options.work_dir, topic, interval
    )
    if not options.once:
        spark.streams.awaitAnyTermination()


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    for name, schema in (
        ("formatted", FORMATTED_MAIL_SCHEMA),
        ("flattened", FLATTENED_MAIL_SCHEMA),
    ):
        table = KeyedTable(spark, f"{options.work_dir}/{name}", schema)
        if table.exists():
            table.expose(f"mail_{name}")
    spark.sql(options.statement).show(truncate=60)


if __name__ == "__main__":
    main()
