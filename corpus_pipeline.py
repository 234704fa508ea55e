"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailscope.llm.decontamination import drop_contaminated
from mailscope.llm.personal_data import mask_personal_data
from mailscope.llm.pieces import encode_documents
from mailscope.llm.quality_classifier import fit_quality_model
from mailscope.llm.queries import MIN_QUALITY, PIECE_MODEL, read
from mailscope.llm.similarity_join import drop_near_duplicates
from mailscope.llm.subwords import vocabulary_path
from mailscope.session import build_session
from mailscope.workspace import materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled ``docs`` and drop rows scoring below 0.5.

    Scores depend only on the text, with null treated as empty. Without labels, all rows are kept.
    """
    model = fit_quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% 5-word shingle similarity and keep the lowest id in each.

    Duplicate rows are collapsed. Texts that are null or have no words are kept unclustered.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing 80% of a benchmark item's 5-word shingles. Null texts are kept."""
    return drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars`` for modified texts. No rows are dropped."""
    return mask_personal_data(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with a round-trip check. Null texts yield no ids."""
    return encode_documents(docs, vocabulary_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
