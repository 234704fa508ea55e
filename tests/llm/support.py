"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Extra input columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "row",
    "spans",
    "score",
    "count",
    "set",
    "group",
    "_word",
    "a.b",
]

_SYLLABLES = "an ber co dé el fi gu ha in jo ka lu mi ñor os pe qui ra so tü".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    separators = (
        rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0] for _ in range(n_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with up to ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(99)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Word"),
    (9005, "İstanbul ẞ 😀😀 漢字 x  y\x00z é <|endoftext|> it's  \n\n 12"),
    (9006, generate_text(9006, 12_000)),
    (9007, generate_text(9007, 60)),
    (9007, generate_text(9007, 60)),
    (9008, generate_text(9008, 60)),
    (9008, generate_text(9009, 60)),
    (None, generate_text(9010, 60)),
    (None, None),
    (-(2**63), "a" * 20_000),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus conflicting columns."""
    doc_ids, texts, languages, sources = (
        [(*row, None, None)[i] for row in rows] for i in range(4)
    )
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def in_order(rows: list[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query: str, docs_df: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    return in_order(connection.sql(query).fetchall())
