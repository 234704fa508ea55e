"""Attachment hashing and matching against file hashes from threat feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import mime, text
from mailscope.functions.binding import let
from mailscope.scaling.joins import lookup
from mailscope.schemas import MAIL_KEY, MIME_DEPTH

HASH_TYPE = "sha256"


def compute_file_hashes(messages: DataFrame) -> DataFrame:
    """Return ``(source_mail, id, part_path, sha256, n_bytes)`` for each non-empty decoded part.

    A sender can give a file any MIME type and nest it at any depth, so every part is hashed.
    ``messages`` must be imported messages; their ``deep_parts`` may be null. Files are hashed
    during the scan, so their contents are never shuffled.
    """
    deep_parts = F.transform(
        "deep_parts", lambda part: _build_part_struct(part.part_path, part.data)
    )
    parts = F.concat(
        _flatten_nested_parts(F.col("payload"), F.lit(None), MIME_DEPTH),
        text.empty_array_if_null(deep_parts),
    )

    def compute_hash_and_size(content: Column) -> Column:
        size = F.octet_length(content).cast("long")
        return F.array(
            F.struct(F.sha2(content, 256).alias("sha256"), size.alias("n_bytes"))
        )

    return (
        messages.select(*MAIL_KEY, F.inline(parts))
        .select(
            *MAIL_KEY,
            "part_path",
            F.inline(let(mime.decode_base64(F.col("data")), compute_hash_and_size))
        )
        .filter(F.col("n_bytes") > 0)
    )


def match_file_hashes(messages: DataFrame, feed: DataFrame) -> DataFrame:
    """Return distinct ``compute_file_hashes`` rows matching the feed, with ``first_listed_at``."""
    feed_hashes = (
        feed.filter(F.col("type") == HASH_TYPE)
        .groupBy(F.lower(text.trim(F.col("value"))).alias("sha256"))
        .agg(F.min("listed_at").alias("first_listed_at"))
    )
    file_hashes = compute_file_hashes(messages)
    matches = lookup(file_hashes, feed_hashes, ["sha256"], costly=True)
    return matches.select(*file_hashes.columns, "first_listed_at").distinct()


def _flatten_nested_parts(parent: Column, path: Column, depth: int) -> Column:
    def flatten_part(part: Column, index: Column) -> Column:
        part_path = F.concat_ws(".", path, index + 1)
        current = F.array(_build_part_struct(part_path, part.body.data))
        return (
            current
            if depth == 1
            else F.concat(current, _flatten_nested_parts(part, part_path, depth - 1))
        )

    return F.flatten(F.transform(text.empty_array_if_null(parent.parts), flatten_part))


def _build_part_struct(path: Column, data: Column) -> Column:
    return F.struct(path.alias("part_path"), data.alias("data"))
