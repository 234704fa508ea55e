"""Flatten mail-level rows into link-level rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions import text, urls
from mailscope.functions.domains import PublicSuffixes
from mailscope.scaling import fanout
from mailscope.scaling.joins import lookup
from mailscope.schemas import FLATTENED_MAIL_SCHEMA, LIST_COLUMNS, MAIL_KEY
from mailscope.workspace import materialize

# Maps each array column of the formatted table to its exploded column in the flattened table.
_ELEMENT_COLUMNS = dict(zip(LIST_COLUMNS, ["urls", "url_domains", "base_domain"]))
_MAIL_COLUMNS = [
    name
    for name in FLATTENED_MAIL_SCHEMA.names
    if name not in _ELEMENT_COLUMNS.values()
]


def explode_link_combinations(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each row into its distinct (URL, host, base domain) combinations.

    Rows with a null or empty array are dropped. ``passthrough_cols`` names extra columns to keep.
    The only shuffle happens before the fan-out, with large URL arrays split into blocks.
    """
    hosts = F.col("list_url_domains")
    base_domains = F.col("list_base_domains")
    block_length = fanout.compute_block_length(
        F.array_size(hosts).cast("long") * F.array_size(base_domains)
    )
    flattened = (
        df.select(*_MAIL_COLUMNS, *passthrough_cols, *LIST_COLUMNS)
        .filter(text.has_elements(hosts) & text.has_elements(base_domains))
        .withColumns({name: F.array_distinct(name) for name in LIST_COLUMNS})
        .withColumn(
            "start", fanout.explode_block_starts(F.col("list_urls"), block_length)
        )
        .withColumn("list_urls", F.slice("list_urls", F.col("start"), block_length))
        .transform(fanout.spread, *_MAIL_COLUMNS, "list_urls")
    )
    for array_col, element_col in _ELEMENT_COLUMNS.items():
        flattened = flattened.withColumn(element_col, F.explode(array_col))
    return flattened.select(*FLATTENED_MAIL_SCHEMA.names, *passthrough_cols)


def flatten(formatted: DataFrame) -> DataFrame:
    """Build the flattened table: the deduplicated output of ``explode_link_combinations``.

    Duplicate combinations can only come from rows that share an id, so ``distinct`` is applied
    only to rows with duplicate ids.
    """
    mails = formatted.select(*_MAIL_COLUMNS, *LIST_COLUMNS)
    duplicate_ids = materialize(
        mails.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    unique_id_rows = lookup(mails, duplicate_ids, ["id"], "left_anti")
    duplicate_id_rows = lookup(mails, duplicate_ids, ["id"], "left_semi").distinct()
    return explode_link_combinations(unique_id_rows).unionByName(
        explode_link_combinations(duplicate_id_rows).distinct()
    )


def explode_aligned_links(formatted: DataFrame, suffixes: PublicSuffixes) -> DataFrame:
    """Return one row per mail and distinct URL, with the host and base domain of that URL."""
    links = formatted.select(
        *MAIL_KEY, F.explode(text.distinct_values(F.col("list_urls"))).alias("url")
    ).distinct()
    with_hosts = links.withColumn("host", urls.url_host(F.col("url")))
    return suffixes.split(with_hosts).drop("public_suffix")
