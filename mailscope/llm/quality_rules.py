"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

A mean word length that is normal in German is odd in French, and a forum has more symbols than a
newspaper. So each signal is summarized per language and source in a KLL quantile sketch, and a
document fails if it lies far outside its group's quartiles. Unlike a percentile cutoff, such a
fence removes nothing from a group that is clean. Sketches are merged, without reading documents
again, into those of the language and of the corpus, which stand in for groups that are too small.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.binding import let, once
from mailscope.llm.corpus import (
    KEY,
    SPACE,
    bloom_join,
    select_keyed_texts,
    pack_keyed_rows,
    ngrams,
    phrase,
    split_words,
)
from mailscope.scaling.joins import lookup
from mailscope.workspace import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SKETCH_SIZE = 2_048


@dataclass(frozen=True)
class Signal:
    """A ratio of counts, and on which sides it can be bad.

    ``least_spread`` replaces a smaller interquartile range, which is 0 for a rare feature.
    """

    formula: str
    least_spread: float
    bad_if_low: bool = False
    bad_if_high: bool = True


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.5, bad_if_low=True),
    "symbols": Signal("n_symbols / n_words", 0.03),
    "capitals": Signal("n_capitals / word_chars", 0.05),
    "non_letters": Signal("n_non_letters / word_chars", 0.08),
    "duplicate_lines": Signal("n_dup_lines / n_lines", 0.12),
    # Herdan's ratio, which unlike the share of distinct words hardly falls as a text grows.
    "vocabulary": Signal(
        "ln(n_distinct_words) / ln(n_words)", 0.04, bad_if_low=True, bad_if_high=False
    ),
}

TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS gram
    FROM placed
), covered AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (FROM windows WHERE len(gram) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use, for a text that is not null."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def counts(found: Column, filled: Column) -> Column:
        values = {
            "n_words": F.array_size(found),
            "word_chars": F.length(F.array_join(found, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.array_size(filled) - _n_distinct(filled),
            "n_repeat_words": let(
                ngrams(found, REPEAT_WINDOW, phrase), _count_words_in_repeats
            ),
            "n_lines": F.array_size(filled),
            "n_distinct_words": _n_distinct(found),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(rf"[^\p{{L}}\p{{M}}{SPACE}]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(
        split_words(text),
        lambda found: let(lines, lambda filled: counts(found, filled)),
    )


def evaluate_quality_rules(
    docs: DataFrame, fence: float = 3.0, min_group: int = 100
) -> DataFrame:
    """For each row its key, ``doc_id``, ``text_counts``, ``base_failed``, ``failed`` and ``kept``.

    ``base_failed`` marks texts with under 20 words, null and empty ones among them, or with over
    30% of their words in repeated 8-word windows. The others set the thresholds, and ``failed``
    names their ``SIGNALS`` that lie more than ``fence`` interquartile ranges beyond a quartile; a
    value on the threshold passes. A null ``lang`` or ``source`` is a value like any other. A group
    with under ``min_group`` texts takes its language's thresholds, or else the corpus's. Repeated
    rows and null ids each count, and each get a verdict.
    """
    group = F.struct("lang", "source").alias("group")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counted = materialize(
        select_keyed_texts(docs, group)
        .select(
            *KEY, "doc_id", "group", once(text_counts(F.col("text"))).alias("counts")
        )
        .select(*KEY, "doc_id", "group", "counts.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )
    limits = materialize(
        compute_thresholds(counted.filter(~F.col("base_failed")), fence, min_group)
    )
    breaches = [
        F.when(
            ~F.expr(signal.formula).between(limits[name].low, limits[name].high), name
        )
        for name, signal in SIGNALS.items()
    ]
    failed = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array_compact(F.array(*breaches))
    )
    return (
        lookup(counted, limits, ["group"], "left")
        .withColumn("failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.array_size("failed") == 0))
        .drop("group", *SIGNALS)
    )


def filter_documents(
    docs: DataFrame, fence: float = 3.0, min_group: int = 100
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged."""
    rejected = (
        evaluate_quality_rules(docs, fence, min_group)
        .filter(~F.col("kept"))
        .select(*KEY)
        .distinct()
    )
    return bloom_join(pack_keyed_rows(docs), materialize(rejected), "left_anti").select(
        "row.*"
    )


def compute_thresholds(counted: DataFrame, fence: float, min_group: int) -> DataFrame:
    """Per ``group`` of the rows of text counts, a struct ``(low, high)`` for each signal."""
    sketches = [
        F.kll_sketch_agg_double(F.expr(signal.formula), _SKETCH_SIZE).alias(name)
        for name, signal in SIGNALS.items()
    ]
    merged = [
        F.kll_merge_agg_double(name, _SKETCH_SIZE).alias(name) for name in SIGNALS
    ]
    fences = F.struct(*(_iqr_bounds(name, fence).alias(name) for name in SIGNALS))
    if_large = F.when(F.col("n") >= min_group, fences)

    groups = materialize(
        counted.groupBy("group").agg(F.count("*").alias("n"), *sketches)
    )
    groups = groups.withColumn("language", F.struct("group.lang"))
    languages = materialize(
        groups.groupBy("language").agg(F.sum("n").alias("n"), *merged)
    )
    # Grouping by a constant gives no row for no input; an empty sketch has no quantiles.
    of_corpus = languages.groupBy(F.lit(True)).agg(*merged).select(fences).scalar()
    inherited = languages.select(
        "language", F.coalesce(if_large, of_corpus).alias("inherited")
    )
    return (
        groups.select("group", "language", if_large.alias("own"))
        .join(inherited, "language")
        .select("group", F.coalesce("own", "inherited").alias("limits"))
        .select("group", "limits.*")
    )


def _iqr_bounds(name: str, fence: float) -> Column:
    signal = SIGNALS[name]
    lower, upper = (
        F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75)
    )
    reach = fence * F.greatest(upper - lower, F.lit(signal.least_spread))
    return F.struct(
        (lower - reach if signal.bad_if_low else F.lit(float("-inf"))).alias("low"),
        (upper + reach if signal.bad_if_high else F.lit(float("inf"))).alias("high"),
    )


def _n_distinct(items: Column) -> Column:
    return F.array_size(F.array_distinct(items))


def _count_words_in_repeats(windows: Column) -> Column:
    """How many words are covered by the windows that occur more than once."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry.text.isin(
                F.get(ordered, at - 1).text, F.get(ordered, at + 1).text
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    placed = F.transform(
        windows, lambda text, at: F.struct(text.alias("text"), at.alias("start"))
    )
    return F.when(_n_distinct(windows) == F.array_size(windows), 0).otherwise(
        let(let(F.sort_array(placed), repeated_starts), covered)
    )
