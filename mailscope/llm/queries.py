"""Each operator as a job over ``<data_dir>/documents.parquet``, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm import (
    decontamination,
    language_model,
    personal_data,
    pieces,
    quality_classifier,
    quality_rules,
    repeats,
    similarity_join,
    token_counts,
    token_files,
    unigrams,
)
from mailscope.llm.corpus import KEY
from mailscope.llm.subwords import vocabulary_path
from mailscope.workspace import resolve_work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2_048
END_ID = 0
MIN_QUALITY = 0.5


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` of ``n_folds``. Deterministic and never null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a corpus model and a word unigram baseline.

    One seventh of the documents is held out from both models for evaluation.
    """
    docs = read(spark, data_dir)
    is_held_out = in_fold(7, 2)
    baseline_df = unigrams.unigram_scores(docs, docs.filter(~is_held_out))
    tokenized_df = language_model.tokenize_documents(
        docs, vocabulary_path(WORD_VOCABULARY)
    )
    model = language_model.fit_language_model(tokenized_df.filter(~is_held_out))
    scored_df = tokenized_df.withColumn("score", model.score()).join(baseline_df, KEY)
    baseline_cols = baseline_df.drop(*KEY).columns
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *baseline_cols, "score", "n_subwords"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return F.array_size(F.filter(rule_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return personal_data.find_personal_data(read(spark, data_dir)).select(
        "doc_id",
        *(
            count_rule_spans(kind).alias(f"n_{kind}")
            for kind in personal_data.SEED_RULES
        ),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.array_size("spans") - F.array_size(rule_spans))
        .cast("long")
        .alias("n_learned"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. One third of the labels is held out for evaluation."""
    docs = read(spark, data_dir)
    is_held_out = in_fold(3, 1)
    train_labels_df = read(spark, data_dir, "labels").filter(~is_held_out)
    model = quality_classifier.fit_quality_model(docs, train_labels_df)
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by word trigram Jaccard similarity of at least 90%."""
    return similarity_join.near_duplicate_groups(
        read(spark, data_dir), width=3, percent=90
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts_df = token_counts.count_tokens(
        read(spark, data_dir), vocabulary_path(WORD_VOCABULARY)
    )
    is_over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", is_over_limit, "n_chunks")


def token_file_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = resolve_work_dir(spark, "token_files", work_dir)
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    token_files.write_tokens(read(spark, data_dir), output_dir, vocab_path, END_ID)
    tokens_df = token_files.read_tokens(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics for each document.

    Every occurrence of a repeated 200-byte substring is removed, including the first.
    """
    deduplicated_df = repeats.remove_repeats(
        read(spark, data_dir), length=200, keep_first=False
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, failed rules and whether it passes the quality filter."""
    results_df = quality_rules.evaluate_quality_rules(read(spark, data_dir)).drop(*KEY)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed", ",").alias("failed_rules")
    return results_df.select(*leading_cols, "base_failed", "kept", failed_rules)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.encode_documents(read(spark, data_dir), vocabulary_path(PIECE_MODEL))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item and its overlap."""
    return decontamination.find_leaks(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
