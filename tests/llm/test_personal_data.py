"""Test PII seed rules against Python regexes, and pattern bootstrapping on synthetic contexts.

All addresses and numbers are synthetic.
"""

import random
import re

from mailscope.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, in_order, generate_text
from tests.support import collect_sorted_rows


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [*"@.-_+ (é😀\n07", "ab", "a@b.c", "1.2.3.4", "256"]
TEXT_FRAGMENTS += ["+1 555 010 0199", "4111 1111 1111 1111"]


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_seed_spans_match_reference_rules(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n % 590 or None, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 25)))
        for n in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, rows[20], (700, "1" * 20_000 + " x@" + "y." * 5_000)]
    actual = find_personal_data(make_documents_df(spark, rows), turns=1).collect()
    rule_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.by_rule]) for row in actual
    ]
    assert in_order(rule_spans) == in_order(
        [(n, find_reference_spans(text or "")) for n, text in rows]
    )
    for row in actual:
        for span in (span for span in row.spans if not span.by_rule):
            assert (
                sum(
                    other.start < span.end and span.start < other.end
                    for other in row.spans
                )
                == 1
            )


def test_bootstrapping_finds_new_identifiers_across_iterations(spark):
    texts = [f"Please call me on +44 20 7946 {n:04} today" for n in range(60)]
    texts += [
        f"Do call me on {n:03}-0100, or at my desk: {n:03}-0100" for n in range(30)
    ]
    texts += [
        "She has my desk: 77 12 34 now",
        "The invoice total was 1234567",
        generate_text(1, 50),
    ]
    texts += ["Ticket number +44 20 7946 0001"] * 30 + ["Ticket number 99-88-77"]
    docs_df = make_documents_df(spark, list(enumerate(texts)))

    def find_learned_identifiers(n_iterations: int) -> set[tuple]:
        return {
            (texts[row.doc_id][span.start : span.end], span.kind)
            for row in find_personal_data(docs_df, turns=n_iterations).collect()
            for span in row.spans
            if not span.by_rule
        }

    local_numbers = {(f"{n:03}-0100", "phone") for n in range(30)}
    assert find_learned_identifiers(1) == local_numbers
    assert find_learned_identifiers(3) == local_numbers | {("77 12 34", "phone")}


def test_masking_replaces_only_detected_spans(spark):
    masked_by_text = {
        "é a@b.example 😀 10.0.0.1": "é [EMAIL] 😀 [IP]",
        "1.2.3.4@b.example!": "[EMAIL]!",
        "4111 1111 1111 1111+1 555 010 0199 end": "[CARD][PHONE] end",
        "badge QX-4711, version 4.0": "badge [STAFF], version 4.0",
    }
    seeds_df = spark.createDataFrame(
        [("QX-4711", "staff"), (None, None)], "value string, kind string"
    )
    docs_df = make_documents_df(
        spark, [*enumerate(masked_by_text)] * 2 + EDGE_CASE_ROWS
    )
    masked_df = mask_personal_data(docs_df, seeds_df)
    expected = [*enumerate(masked_by_text.values())] * 2 + EDGE_CASE_ROWS
    assert masked_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == in_order(
        [(n, text, None if text is None else len(text)) for n, text in expected]
    )


def test_empty_table(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
