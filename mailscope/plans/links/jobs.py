"""Jobs that resolve short links and analyze their targets."""

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators import redirects
from mailscope.plans.chain import MailPipeline
from mailscope.plans.inputs import read_indicators
from mailscope.sources import web
from mailscope.sources.inputs import read_table, read_tables
from mailscope.workspace import resolve_work_dir

LIVE_WEB_SETTING = "spark.mailscope.liveWeb"


def follow_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recorded redirect chain to its final URL, or flag it as looping or broken."""
    return redirects.follow_chains(read_table(spark, data_dir, "http_hops"))


def refresh_redirects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve unchecked short links in mail from recorded responses, and return them.

    The results, including failures, are appended to the working copy of ``redirects``.
    """
    pipeline = MailPipeline(
        spark, data_dir, resolve_work_dir(spark, "refresh_redirects", work_dir)
    )
    messages, hops = read_tables(spark, data_dir, "mail_messages", "http_hops")
    links = redirects.summarize_unchecked_short_links(messages, pipeline.redirects())
    new_checks = pipeline.log_checks(redirects.resolve_recorded(links, hops))
    return new_checks.select("url", "final_url", "n_mails")


def fetch_live_redirects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Request unchecked short links in mail hop by hop, and return their final URLs.

    The results are appended to the working copy of ``redirects``. Opening a link tells its sender
    that the mail arrived, so live requests are made only if ``spark.mailscope.liveWeb`` is ``true``.
    Otherwise the same resolver replays responses from ``http_hops``, and no host is contacted.
    """
    pipeline = MailPipeline(
        spark, data_dir, resolve_work_dir(spark, "fetch_live_redirects", work_dir)
    )
    messages = read_table(spark, data_dir, "mail_messages")
    links = redirects.summarize_unchecked_short_links(
        messages, pipeline.redirects()
    ).select("url")
    if spark.conf.get(LIVE_WEB_SETTING, "false").lower() == "true":
        return pipeline.log_checks(web.fetch_redirects(links, web.request_public))
    recorded_chains = redirects.with_recorded_chains(
        links, read_table(spark, data_dir, "http_hops")
    )
    return pipeline.log_checks(web.fetch_redirects(recorded_chains))


def hidden_by_short_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phishing hosts that mail links to only through a short link."""
    tables = read_tables(spark, data_dir, "mail_messages", "redirects")
    return redirects.find_hidden_hosts(*tables, read_indicators(spark, data_dir))


def redirect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect links whose target changed between checks, and whether they became malicious."""
    checks = read_table(spark, data_dir, "redirects")
    return redirects.detect_target_changes(checks, read_indicators(spark, data_dir))


def links_as_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each short link's target as of message receipt, alongside its current target."""
    return redirects.resolve_links_as_of_receipt(
        *read_tables(spark, data_dir, "mail_messages", "redirects")
    )
