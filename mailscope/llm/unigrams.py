"""A word-level unigram model with add-one smoothing, used as a baseline for language models.

The vocabulary grows with the corpus, so it is kept in a DataFrame. Only the hashes of the most
frequent words, up to a fixed limit, are broadcast. This resolves most tokens and all hot keys
map-side, and the remaining words are joined to the full vocabulary.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm import arrays
from mailscope.llm.corpus import KEY, select_keyed_texts
from mailscope.llm.execution import map_batches, prepare_workers, stores_result
from mailscope.workspace import materialize

_BATCHES_PER_AGGREGATION = 8

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id
"""


@stores_result
def unigram_scores(
    docs: DataFrame, training: DataFrame, n_frequent: int = 2**19
) -> DataFrame:
    """Return ``(n_tokens, n_known, train_tokens, base_score)`` for each distinct key in ``docs``.

    A text's tokens are its ASCII-lowercased words plus one end token; a null or empty text has only
    the end token. ``base_score`` sums log10((c + 1) / (N + V + 1)), where c is the token's count in
    ``training``, N is the total training token count and V is the vocabulary size. Duplicate
    training rows all count, and an empty training set gives scores of 0. Words are compared by
    64-bit hashes.
    """
    prepare_workers(docs.sparkSession)
    partial_counts = (
        select_keyed_texts(training)
        .select("text")
        .mapInArrow(_count_words, "word long, count long")
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_end_tokens = training.count()
    # Safe to collect: N tokens have at most sqrt(2N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    n_words, n_distinct, max_rare_count = 0, 0, 0
    for count, n in histogram:
        n_words = n_words + count * n
        n_distinct = n_distinct + n
        if n_distinct > n_frequent:
            max_rare_count = max(max_rare_count, count)
    denominator = n_words + n_end_tokens + n_distinct + (n_end_tokens > 0) + 1

    top_words = counts.where(F.col("count") > max_rare_count).toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in top_words]
    )
    schema = "id long, version long, n_words long, n_known long, logs double, rare array<long>"
    scored = materialize(
        map_batches(
            select_keyed_texts(docs),
            lambda batch: _score_batch(frequent, batch),
            schema,
        ).dropDuplicates(KEY)
    )
    rare_scores = (
        scored.select(*KEY, F.explode("rare").alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_count_sum = (
        F.col("logs") + F.zeroifnull("rare_logs") + F.log10(F.lit(n_end_tokens + 1))
    )
    return scored.join(rare_scores, KEY, "left").select(
        *KEY,
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.zeroifnull("n_rare") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - n_tokens * F.log10(F.lit(denominator))).alias("base_score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        hashes, _ = arrays.word_hashes(pc.ascii_lower(batch["text"]))
        codes, words = pd.factorize(hashes, size_hint=len(hashes) // 8)
        return np.stack([words, np.bincount(codes)])

    for batch_counts in batched(map(count_batch, batches), _BATCHES_PER_AGGREGATION):
        hashes, counts = np.concatenate(batch_counts, axis=1)
        codes, words = pd.factorize(hashes)
        yield pa.record_batch(
            {"word": words, "count": np.bincount(codes, counts).astype(np.int64)}
        )


@lru_cache(maxsize=1)
def _log_counts(frequent: Broadcast) -> tuple[pd.Index, np.ndarray]:
    """Return the frequent words and their log10(count + 1), with a trailing 0 for other words."""
    words, counts = frequent.value
    return pd.Index(words), np.log10(np.append(counts, 0) + 1)


def _score_batch(frequent: Broadcast, batch: pa.RecordBatch) -> dict:
    """Compute each text's partial score from the frequent words, and list its remaining words."""
    hashes, offsets = arrays.word_hashes(pc.ascii_lower(batch["text"]))
    frequent_index, log_counts = _log_counts(frequent)
    token_log_counts = log_counts[frequent_index.get_indexer(hashes)]
    n_words = np.diff(offsets)
    rare_indices = np.flatnonzero(token_log_counts == 0)
    rare_offsets = rare_indices.searchsorted(offsets)
    return {
        **{name: batch[name] for name in KEY},
        "n_words": n_words,
        "n_known": n_words - np.diff(rare_offsets),
        "logs": np.bincount(
            arrays.offsets_to_row_indices(offsets), token_log_counts, len(n_words)
        ).astype(float),
        "rare": arrays.lists(hashes[rare_indices], rare_offsets),
    }
