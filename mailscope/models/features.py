"""Token feature extraction for mail, message text and host names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions import text, urls
from mailscope.functions.domains import label_count
from mailscope.operators.messages import decode_message_body

_WORD = r"\p{L}+"
_MARKUP = r"<[^<>]*+>"
_GRAM_LENGTHS = (2, 3, 4)


def distinct_words(value: Column) -> Column:
    """Extract the distinct lowercased words (runs of letters). Null gives an empty array."""
    lowercased = F.lower(F.coalesce(value, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowercased, F.lit(_WORD), 0))


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix each token, so that the same word in different fields gives distinct features."""
    return F.transform(tokens, lambda token: F.concat_ws(":", F.lit(prefix), token))


def message_text() -> Column:
    """Concatenate a raw message's subject and body. Missing or malformed parts count as empty."""
    subjects = F.filter(
        "payload.headers", lambda header: F.lower(header["name"]) == "subject"
    )
    return F.concat_ws("\n", subjects["value"], decode_message_body()["body"])


def strip_links_and_html(value: Column) -> Column:
    """Remove links and HTML tags from a text."""
    return urls.remove_urls(F.regexp_replace(value, _MARKUP, " "))


def name_shape(host: Column) -> Column:
    """Collapse each run of ASCII letters, digits or non-ASCII characters to one placeholder."""
    for pattern, placeholder in (
        ("[a-z]+", "a"),
        ("[0-9]+", "9"),
        (r"[^\x00-\x7f]+", "U"),
    ):
        host = F.regexp_replace(host, pattern, placeholder)
    return host


def host_tokens(host: Column) -> Column:
    """Tokenize a lowercase host name into character n-grams, words, shape and label lengths."""
    padded = F.concat(F.lit("^"), host, F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(padded) - 1)

    def extract_ngrams(length: int) -> Column:
        return F.transform(starts, lambda start: F.substr(padded, start, F.lit(length)))

    def build_length_token(label: Column, index: Column) -> Column:
        return F.concat_ws(":", index, F.length(label))

    labels = F.split(host, r"\.")
    return F.concat(
        *map(extract_ngrams, _GRAM_LENGTHS),
        prefix_tokens("word", distinct_words(host)),
        prefix_tokens("label", F.transform(labels, name_shape)),
        prefix_tokens("size", F.transform(labels, build_length_token)),
        prefix_tokens(
            "shape", F.array(name_shape(host), label_count(host).cast("string"))
        ),
    )


def mail_tokens() -> Column:
    """Build tokens for a formatted row's sender, its links and the consistency between them."""
    domain = F.lower(F.coalesce("domain_name", F.lit("")))
    hosts = text.distinct_values(text.empty_array_if_null(F.col("list_url_domains")))
    links = text.join_list(text.empty_array_if_null(F.col("list_urls")))
    name_words = distinct_words(F.col("name"))
    consistency_flags = F.struct(
        F.arrays_overlap(name_words, distinct_words(domain)).alias("name_in_domain"),
        F.arrays_overlap(name_words, distinct_words(F.col("username"))).alias(
            "name_in_user"
        ),
        F.exists(hosts, lambda host: host.endswith(domain)).alias("links_home"),
        (domain != "").alias("has_domain"),
    )
    return F.concat(
        prefix_tokens("name", name_words),
        prefix_tokens("user", distinct_words(F.col("username"))),
        prefix_tokens(
            "domain",
            F.concat(F.array(domain, name_shape(domain)), distinct_words(domain)),
        ),
        prefix_tokens("host", F.concat(hosts, F.transform(hosts, name_shape))),
        prefix_tokens("link", distinct_words(links)),
        prefix_tokens("fit", F.array(consistency_flags.cast("string"))),
    )
