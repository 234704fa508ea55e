"""Hostname normalization and extraction of public suffixes and base domains."""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import text
from mailscope.functions.binding import once

# The public suffix list is independent of mail volume; the published list has under 10,000 rules.
MAX_SUFFIX_RULES = 100_000

_IPV4_PATTERN = r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def canonical_host(host: Column) -> Column:
    """Lowercase a hostname and strip trailing dots."""
    return text.trim_end(F.lower(host), ".")


def label_count(host: Column) -> Column:
    """Count the dot-separated labels in a hostname."""
    return text.count_occurrences(host, ".") + 1


def first_labels(host: Column, count: Column) -> Column:
    """Return the first ``count`` labels of a hostname, or all of them if it has fewer."""
    return F.call_function("substring_index", host, F.lit("."), count)


def last_labels(host: Column, count: Column) -> Column:
    """Return the last ``count`` labels of a hostname, or all of them if it has fewer."""
    return first_labels(host, -count)


class _RuleShape(NamedTuple):
    """Grouping key for rules that share a set lookup. Keys that sort higher take precedence."""

    is_exception: bool
    n_labels: int
    wildcards: tuple[int, ...]

    def spell(self, host: Column) -> Column:
        """Build the lookup key for matching ``host`` against rules of this shape."""
        if not self.wildcards:
            return F.substring_index(host, ".", -self.n_labels)
        labels = [
            (
                F.lit("*")
                if i in self.wildcards
                else _label_from_end(host, F.lit(self.n_labels - i))
            )
            for i in range(self.n_labels)
        ]
        return F.when(label_count(host) >= self.n_labels, F.concat_ws(".", *labels))


class PublicSuffixes:
    """Public suffix matcher that uses set lookups to split hosts without a join or shuffle."""

    def __init__(self, rules: Iterable[str]) -> None:
        self._rules: dict[_RuleShape, set[str]] = defaultdict(set)
        for rule in rules:
            pattern = rule.removeprefix("!")
            labels = pattern.split(".")
            wildcards = tuple(i for i, label in enumerate(labels) if label == "*")
            self._rules[_RuleShape(pattern != rule, len(labels), wildcards)].add(
                pattern
            )
        shapes_by_precedence = sorted(self._rules, reverse=True)
        self._shapes = {
            f"_spelling_{n}": shape for n, shape in enumerate(shapes_by_precedence)
        }

    @classmethod
    def from_table(cls, suffix_rules: DataFrame) -> Self:
        """Load registry rules from a ``(rule, is_private)`` table, excluding private domains."""
        rows = (
            suffix_rules.filter(~F.col("is_private"))
            .select("rule")
            .take(MAX_SUFFIX_RULES + 1)
        )
        if len(rows) > MAX_SUFFIX_RULES:
            raise ValueError(
                f"over {MAX_SUFFIX_RULES} rules: this is no public suffix list"
            )
        return cls(row.rule for row in rows)

    def split(self, rows: DataFrame, host: str = "host") -> DataFrame:
        """Add ``public_suffix`` and ``base_domain`` (the label preceding the suffix).

        A bare suffix has an empty base domain. If no rule matches, the suffix is empty and the
        base domain is the last label, or the full address for IPv4. Null hosts yield nulls.
        """
        hostname = F.col("_name")
        suffix_length = F.col("_suffix_labels")
        fallback = F.when(hostname.rlike(_IPV4_PATTERN), hostname).otherwise(
            text.after_last(hostname, ".")
        )
        domain_columns = {
            "public_suffix": last_labels(hostname, F.coalesce(suffix_length, F.lit(0))),
            "base_domain": F.when(suffix_length.isNull(), fallback).otherwise(
                _label_from_end(hostname, suffix_length + 1)
            ),
        }
        lookup_keys = {
            column: shape.spell(hostname) for column, shape in self._shapes.items()
        }
        return (
            rows.withColumn("_name", text.trim_end(F.col(host), "."))
            .withColumns(lookup_keys)
            .withColumn("_suffix_labels", self._suffix_labels())
            .withColumns(domain_columns)
            .drop("_name", "_suffix_labels", *lookup_keys)
        )

    def with_registered_domain(
        self, rows: DataFrame, host: str, output_col: str
    ) -> DataFrame:
        """Add the registered domain as ``output_col``; drop rows with no base domain or suffix."""
        base = F.col("base_domain")
        suffix = F.col("public_suffix")
        registered_domain = F.when(
            (base != "") & (suffix != ""), F.concat_ws(".", base, suffix)
        )
        domains_df = self.split(rows, host).select(
            *rows.columns, once(registered_domain).alias(output_col)
        )
        return domains_df.dropna(subset=output_col)

    def _suffix_labels(self) -> Column:
        """Return the number of labels in the host's public suffix, or null if no rule matches."""
        matches = [
            F.when(
                _is_in_set(key_col, self._rules[shape]),
                shape.n_labels - shape.is_exception,
            )
            for key_col, shape in self._shapes.items()
        ]
        return F.coalesce(*matches, F.lit(None).cast("int"))


def _is_in_set(column: str, values: set[str]) -> Column:
    """Build a SQL ``IN``; ``isin`` takes seconds to send thousands of values to the JVM singly."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(values)
    )
    return F.expr(f"{column} IN ({literals})")


def _label_from_end(host: Column, position_from_end: Column) -> Column:
    return F.split_part(host, F.lit("."), -position_from_end)
