"""Strict and lenient parsing of sender fields from address headers.

Strict parsing defines the published records. Lenient parsing is used for detection, so that a
sender cannot evade it with a malformed header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions import text
from mailscope.functions.binding import let


def is_from_header(header: Column) -> Column:
    """Check whether the header name is ``From`` (case-sensitive)."""
    return header["name"] == "From"


def first_header(headers: Column, name: str) -> Column:
    """Return the first non-null value of header ``name`` (case-insensitive)."""
    matches = F.filter(headers, lambda header: F.lower(header["name"]) == name.lower())
    return F.get(F.array_compact(matches["value"]), 0)


def is_bad_from(value: Column) -> Column:
    """Check whether a From value is null or contains more than one ``<``."""
    return value.isNull() | (text.count_occurrences(value, "<") > 1)


def is_bad_address(value: Column) -> Column:
    """Check whether a From value contains more than one ``@`` after its last ``<``."""
    return value.contains("<") & (
        text.count_occurrences(text.after_last(value, "<"), "@") > 1
    )


def strict_sender(value: Column) -> Column:
    """Parse a valid From value into ``struct(name, email_address, username, domain_name)``.

    Case is preserved, and the name keeps its quotes and trailing space. A value without ``<``
    is treated as a display name, even if it is a bare address.
    """
    has_bracket = value.contains("<")
    name = F.when(has_bracket, text.before_first(value, "<")).otherwise(
        text.trim(value, text.MAIL_SPACE)
    )
    bracketed_address = text.trim(
        text.remove_substring(text.after_last(value, "<"), ">"), text.MAIL_SPACE
    )
    return _build_sender_struct(
        name, F.when(has_bracket, bracketed_address).otherwise("")
    )


def parse_sender_lenient(value: Column) -> Column:
    """Parse any From value into the same fields as ``strict_sender``.

    The name is unquoted and the address lowercased. Bare addresses are accepted, and the value
    is split on the last ``<`` and ``@``.
    """
    has_bracket = value.contains("<")
    has_at = value.contains("@")
    name = (
        F.when(has_bracket, text.before_last(value, "<"))
        .when(has_at, "")
        .otherwise(value)
    )
    bracketed_address = text.before_first(text.after_last(value, "<"), ">")
    address = F.when(has_bracket, bracketed_address).when(has_at, value).otherwise("")
    return _build_sender_struct(unquote_name(name), F.lower(text.trim(address)))


def unquote_name(name: Column) -> Column:
    """Remove double quotes and surrounding whitespace from a display name."""
    return text.trim(text.remove_substring(name, '"'))


def sender_key(email_address: Column) -> Column:
    """Return the key identifying a sender: the lowercase address, or null if it is missing."""
    return F.lower(text.null_if_empty(email_address))


def _build_sender_struct(name: Column, email_address: Column) -> Column:
    def build_struct(address: Column) -> Column:
        domain = F.when(address.contains("@"), text.after_last(address, "@")).otherwise(
            ""
        )
        return F.struct(
            name.alias("name"),
            address.alias("email_address"),
            text.before_last(address, "@").alias("username"),
            domain.alias("domain_name"),
        )

    return let(email_address, build_struct)
