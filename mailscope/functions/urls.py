"""URL extraction and parsing.

Spark's ``parse_url`` is unsuitable because it rejects the underscores, non-ASCII letters and
invalid characters that are common in malicious links.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions import text
from mailscope.functions.binding import let

# URL shorteners whose links are resolved.
SHORTENERS = (
    "bit.ly",
    "goo.gl",
    "t.co",
    "amzn.to",
    "tinyurl.com",
    "youtu.be",
    "fkrt.it",
)

# A URL starts with http(s):// or "www." and ends before whitespace, <, >, comma or double quote.
_URL = r'(?:https?://|www\.)[^\p{IsWhite_Space}\x1c-\x1f<>,"]+'
_SENTENCE_PUNCTUATION = ".:;'!?)]"

_WEB_AUTHORITY = r"\A(?i:https?)://([^/?#]*)"
_ANY_SCHEME = r"\A[A-Za-z]+://"
_BRACKETED = r"\A[^\[]*+\[([^\]]*+)\]"

_ANCHOR = r"<[aA] [^<>]*+>[^<]*+</[aA]>"
_HREF = r"""(?<=[\s"'])(?i:href)=(?=")"""
_ATTRIBUTE_VALUE = r"""=(?:\s*+"[^">]*+"|\s*+'[^'>]*+'|[^\s>]*+)"""
# Skip entire attribute values, since a sender could embed href= inside one.
_ANCHOR_TARGET = rf'\A(?:(?!{_HREF})(?:{_ATTRIBUTE_VALUE}|[^>]))*+{_HREF}"([^">]*+)"'
_ANCHOR_TEXT = r">([^<]*+)"


def find_urls(body: Column) -> Column:
    """Extract all URLs verbatim and in order, including duplicates."""
    return F.regexp_extract_all(body, F.lit(_URL), 0)


def extract_normalized_urls(body: Column) -> Column:
    """Extract distinct URLs, unescaping ``&amp;`` and stripping trailing punctuation.

    The URL pattern is matched case-insensitively.
    """

    def normalize(url: Column) -> Column:
        return text.trim_end(
            F.replace(url, F.lit("&amp;"), F.lit("&")), _SENTENCE_PUNCTUATION
        )

    raw_urls = F.array_distinct(F.regexp_extract_all(body, F.lit(f"(?i){_URL}"), 0))
    return F.array_distinct(F.transform(raw_urls, normalize))


def remove_urls(body: Column) -> Column:
    """Replace each URL with a space."""
    return F.regexp_replace(body, f"(?i){_URL}", " ")


def is_short(url: Column, shorteners: Sequence[str] = SHORTENERS) -> Column:
    """Check whether a shortener domain appears anywhere in the URL."""
    return reduce(or_, (url.contains(domain) for domain in shorteners), F.lit(False))


def has_unpaired_bracket(url: Column) -> Column:
    """Check whether the URL authority has only one of ``[`` and ``]``, making it unparseable."""
    return (url.contains("[") | url.contains("]")) & _has_unmatched_bracket(
        _authority(url)
    )


def url_host(url: Column) -> Column:
    """Return the lowercase host of an http(s) URL without userinfo or port, or null if absent."""

    def extract_host(authority: Column) -> Column:
        host_and_port = text.after_last(authority, "@")
        is_bracketed = host_and_port.contains("[") & host_and_port.rlike(_BRACKETED)
        host = (
            F.when(_has_unmatched_bracket(authority), "")
            .when(is_bracketed, F.regexp_extract(host_and_port, _BRACKETED, 1))
            .otherwise(text.before_first(host_and_port, ":"))
        )
        return text.null_if_empty(host)

    return F.lower(let(_authority(url), extract_host))


def add_default_scheme(url: Column) -> Column:
    """Prepend ``http://`` to URLs starting with ``www.``, as mail clients do."""
    return F.regexp_replace(url, r"\A(?i)(?=www\.)", "http://")


def extract_indicator_host(url: Column) -> Column:
    """Extract the host from a threat feed URL, which may have any scheme or none."""
    authority = text.before_first(F.regexp_replace(url, _ANY_SCHEME, ""), "/?#")
    return text.before_first(text.after_last(authority, "@"), ":")


def url_page_key(url: Column) -> Column:
    """Build a page key from the lowercased authority and the path, without trailing slashes."""
    authority_and_path = text.before_first(
        F.regexp_replace(text.trim(url), _ANY_SCHEME, ""), "?#"
    )
    authority = text.before_first(authority_and_path, "/")
    path = F.substr(authority_and_path, F.length(authority) + 1)
    return text.trim_end(F.concat(F.lower(authority), path), "/")


def find_anchors(html: Column) -> Column:
    """Extract all complete HTML anchor elements that contain only plain text, in order."""
    return F.regexp_extract_all(html, F.lit(_ANCHOR), 0)


def anchor_target(anchor: Column) -> Column:
    """Return an anchor's first double-quoted ``href``, trimmed, or an empty string if absent."""
    return text.trim(F.regexp_extract(anchor, _ANCHOR_TARGET, 1))


def anchor_text(anchor: Column) -> Column:
    """Return the trimmed display text of an anchor."""
    return text.trim(F.regexp_extract(anchor, _ANCHOR_TEXT, 1))


def _authority(url: Column) -> Column:
    return F.regexp_extract(url, _WEB_AUTHORITY, 1)


def _has_unmatched_bracket(authority: Column) -> Column:
    return authority.contains("[") != authority.contains("]")
