"""Finding and masking personal data by bootstrapped patterns. Built-in functions only.

Strict rules find the seeds: e-mail addresses, IP addresses, card numbers and international phone
numbers. Every other identifier-like string is a candidate. Each mention ties its string to a few
lexical patterns, made of the words around it and of its shape. On that graph, patterns are scored
by the known strings that they match, and confident patterns make their other strings known, in
turns. So "call me on" learned from international numbers also finds local ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailscope.functions.binding import let, once
from mailscope.functions.text import empty_array_if_null
from mailscope.llm.corpus import (
    KEY,
    bloom_join,
    select_keyed_texts,
    pack_keyed_rows,
    phrase,
)
from mailscope.llm.execution import stores_result
from mailscope.scaling.joins import lookup
from mailscope.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A regular expression, and the test that its matches must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    from_right = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = F.transform(from_right, lambda digit, place: digit * (1 + place % 2))
    luhn_sum = F.aggregate(
        weighted,
        F.lit(0),
        lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
    )
    return F.array_size(from_right).between(14, 19) & (luhn_sum % 10 == 0)


# The seed rules, in the order that breaks ties. Look-behinds and possessive repeats change no
# match; they keep the search linear and its stack flat on long runs of letters or digits.
SEED_RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": Rule(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": Rule(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": Rule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
    ),
}
_TOKEN_CHAR = r"[\p{L}\p{N}._%+@/-]"
_NUMBER = r"[0-9]++(?![\p{L}_@])"
# Groups of digits, or one token that has a digit or an at sign; six characters or more.
CANDIDATE_RULE = Rule(
    rf"(?<!{_TOKEN_CHAR})(?:\+?\(?{_NUMBER}(?:[\x20()./-]{{1,2}}+{_NUMBER})++"
    rf"|(?={_TOKEN_CHAR}*?[0-9@]){_TOKEN_CHAR}*[\p{{L}}\p{{N}}])",
    lambda value: F.length(value) >= 6,
)

_CONTEXT_CHARS = 48
# An unknown string may be personal data too, so it counts against a pattern only by this much.
# Having the very shape of known strings is better evidence than standing beside the same word.
_CONTEXT_UNCERTAINTY = 0.25
_SHAPE_UNCERTAINTY = 0.02
# The share of a pattern's confidence that its discoveries inherit, which limits drift.
_DAMPING = 0.8


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    turns: int = 3,
    min_confidence: float = 0.75,
) -> DataFrame:
    """``(doc_id, spans)`` for each row, repeated ones and null ids included.

    A span is a struct of ``start`` and exclusive ``end`` in code points, ``kind``, ``confidence``,
    and ``by_rule``, which is true for matches of ``SEED_RULES``. Those may overlap one another;
    learned spans overlap nothing. Spans are sorted by start, then in the order of the rules, and
    a null or empty text has none. ``seeds`` may add known strings as ``(value, kind)``. A string
    supports a pattern once, however often it is repeated.
    """
    spans = _find_spans(docs, seeds, turns, min_confidence)
    fields = ("start", "end", "kind", "confidence", "by_rule")
    public = F.transform(
        "spans", lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    ids = select_keyed_texts(docs).drop("text")
    return ids.join(spans, KEY, "left").select(
        "doc_id", empty_array_if_null(public).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    turns: int = 3,
    min_confidence: float = 0.75,
) -> DataFrame:
    """All rows of ``docs``, with each span of ``find_personal_data`` replaced, as by ``[EMAIL]``.

    Overlapping spans become one mask, named after the first. A null text stays null. If there is a
    column ``n_chars``, it follows a changed text.
    """

    def masked(content: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return content.substr(start + 1, end - start).cast("string")

        def up_to(span: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            shown = F.concat(between(span.masked_bytes, span.start_byte), mask)
            return F.when(span.start_byte >= span.masked_bytes, shown)

        rest = between(F.array_max("spans.end_byte"), F.octet_length(content))
        return F.concat(F.array_join(F.transform("spans", up_to), ""), rest)

    # Bytes are cut in constant time, where characters would be counted from the start each time.
    text = let(F.col("row.text").cast("binary"), masked)

    def changed(new_text: Column) -> Column:
        row = F.col("row").withField("text", new_text)
        if "n_chars" not in docs.columns:
            return row
        return row.withField(
            "n_chars", F.length(new_text).cast(docs.schema["n_chars"].dataType)
        )

    rows = bloom_join(
        pack_keyed_rows(docs), _find_spans(docs, seeds, turns, min_confidence), "left"
    )
    row = F.when(F.col("spans").isNull(), F.col("row")).otherwise(let(text, changed))
    return rows.select(once(row).alias("row")).select("row.*")


def bootstrap(
    edges: DataFrame, seeds: DataFrame, turns: int, min_confidence: float
) -> DataFrame:
    """``(value, kind, confidence)`` for the ``seeds`` and the strings that they lead to.

    ``edges`` has the distinct ``(value, pattern, doubt)``. A pattern's confidence is the support of
    its best kind, divided by all support, the doubt of its unknown strings, and one for chance.
    """
    trusted = seeds.select("value", "kind", F.lit(1.0).alias("confidence"))
    known = materialize(_select_most_confident(trusted))
    n_known = known.count()
    for _ in range(turns):
        support = F.col("support")
        unknown = F.col("n") - F.col("support")
        confidence = F.col("best.support") / (support + F.col("doubt") * unknown + 1)
        patterns = materialize(
            lookup(edges, known, ["value"], "left")
            .groupBy("pattern", "doubt", "kind")
            .agg(
                F.count("*").alias("n"),
                F.sum(F.zeroifnull("confidence")).alias("support"),
            )
            .groupBy("pattern", "doubt")
            .agg(
                F.max(F.struct("support", "kind")).alias("best"),
                F.sum("support").alias("support"),
                F.sum("n").alias("n"),
            )
            .select("pattern", "best.kind", F.round(confidence, 6).alias("confidence"))
            .filter(F.col("confidence") >= min_confidence)
        )
        inherited = (_DAMPING * F.col("confidence")).alias("confidence")
        found = lookup(edges, patterns, ["pattern"]).select("value", "kind", inherited)
        known = materialize(_select_most_confident(known.unionByName(found)))
        n_before, n_known = n_known, known.count()
        if n_known == n_before:
            break
    return known


@stores_result
def _find_spans(
    docs: DataFrame, seeds: DataFrame | None, turns: int, min_confidence: float
) -> DataFrame:
    """The sorted ``spans`` of each key that has any."""
    mentions = materialize(_find_mentions(select_keyed_texts(docs)))
    by_rule = F.col("kind").isNotNull()
    trusted = mentions.filter(by_rule).select("value", "kind")
    if seeds is not None:
        trusted = trusted.unionByName(seeds.select("value", "kind").dropna())
    edges = materialize(
        mentions.select("value", F.inline(_mention_patterns())).dropna().distinct()
    )
    known = bootstrap(edges, trusted, turns, min_confidence)

    placed = mentions.drop("before", "after").withColumn("by_rule", by_rule)
    learned = lookup(placed.filter(~by_rule).drop("kind"), known, ["value"])
    spans = (
        placed.filter(by_rule).withColumn("confidence", F.lit(1.0)).unionByName(learned)
    )
    masked_bytes = F.zeroifnull(
        F.max("end_byte").over(_preceding_rows_window(F.col("start"), F.col("rule")))
    )
    fields = [
        "start",
        "rule",
        "end",
        "kind",
        "confidence",
        "by_rule",
        "start_byte",
        "end_byte",
    ]
    return (
        spans.withColumn("masked_bytes", masked_bytes)
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(*fields, "masked_bytes"))).alias(
                "spans"
            )
        )
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """The valid matches of the seed rules with their ``kind``, and the candidates clear of them."""
    rules = [*SEED_RULES.values(), CANDIDATE_RULE]
    found = F.array(*(_find_matches(F.col("text"), rule) for rule in rules))
    matches = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select(*KEY, F.posexplode(found).alias("rule", "matches"))
        .select(*KEY, "rule", F.inline("matches"))
        .select(*KEY, "rule", "place", "step", "step_byte", "valid.*")
        .distinct()
    )
    so_far = Window.partitionBy(*KEY, "rule").orderBy("place")
    for unit, size in (("", F.length("value")), ("_byte", F.octet_length("value"))):
        end = F.sum(f"step{unit}").over(so_far).cast("int")
        matches = matches.withColumns({f"end{unit}": end, f"start{unit}": end - size})

    start = F.col("start")
    end = F.col("end")
    is_seed = F.col("rule") < len(SEED_RULES)
    seeds_reach = F.max(F.when(is_seed, end)).over(
        _preceding_rows_window(start, F.col("rule"))
    )
    next_seed = F.min(F.when(is_seed, start)).over(_preceding_rows_window(start.desc()))
    return (
        matches.dropna(subset="value")
        .withColumn("overlaps", (seeds_reach > start) | (next_seed < end))
        .filter(is_seed | ~F.col("overlaps").eqNullSafe(True))
        .withColumn("kind", F.get(F.lit(list(SEED_RULES)), "rule"))
        .drop("place", "step", "step_byte", "overlaps")
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """The matches in order, each with the distance of its end from that of the one before.

    Only a valid match takes its text and context along.
    """

    def describe(values: Column, gaps: Column) -> Column:
        def match(value: Column, place: Column) -> Column:
            in_context = F.struct(
                value.alias("value"),
                F.right(gaps[place], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[place + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )
            return F.struct(
                place.alias("place"),
                (F.length(gaps[place]) + F.length(value)).alias("step"),
                (F.octet_length(gaps[place]) + F.octet_length(value)).alias(
                    "step_byte"
                ),
                F.when(rule.is_valid(value), in_context).alias("valid"),
            )

        return F.transform(values, match)

    def if_any(values: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        return F.when(
            F.array_size(values) > 0, let(gaps, lambda bound: describe(values, bound))
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), if_any)


def _mention_patterns() -> Column:
    """A mention's ``(pattern, doubt)``; the pattern is null where it lacks the words for one."""
    value = F.col("value")
    word = r"\p{L}+"
    gap = r"[^\p{L}\p{N}\n]"

    def context(side: str, pattern: str) -> Column:
        found = F.nullif(F.regexp_extract(side, pattern, 1), F.lit(""))
        return F.lower(F.regexp_replace(found, f"{gap}+", " "))

    last = context("before", rf"({word}){gap}*\z")
    last_two = context("before", rf"({word}{gap}+{word}){gap}*\z")
    following = context("after", rf"\A{gap}*({word})")
    slot = (
        F.when(value.contains("@"), " <address> ")
        .when(value.rlike(r"\p{L}"), " <code> ")
        .otherwise(" <number> ")
    )
    shape = F.regexp_replace(F.regexp_replace(value, word, "a"), "[0-9]", "9")
    patterns = [
        (F.concat(last, slot), _CONTEXT_UNCERTAINTY),
        (F.concat(last_two, F.lit(" <any>")), _CONTEXT_UNCERTAINTY),
        (F.concat(last, F.lit(" <any> "), following), _CONTEXT_UNCERTAINTY),
        (phrase(F.lit("<shape>"), shape), _SHAPE_UNCERTAINTY),
    ]
    return F.array(
        *(
            F.struct(text.alias("pattern"), F.lit(doubt).alias("doubt"))
            for text, doubt in patterns
        )
    )


def _select_most_confident(strings: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        strings.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _preceding_rows_window(*order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
