"""Helpers for string and array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, including non-breaking spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# In mail headers and bodies, the four ASCII separator control characters are also whitespace.
MAIL_SPACE = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

LIST_SEPARATOR = ", "


def trim(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip leading and trailing ``characters`` from ``text``."""
    return F.btrim(text, F.lit(characters))


def trim_end(text: Column, characters: str) -> Column:
    """Strip trailing ``characters`` from ``text``."""
    return F.rtrim(text, F.lit(characters))


def remove_substring(text: Column, substring: str) -> Column:
    """Remove all occurrences of ``substring`` from ``text``."""
    return F.replace(text, F.lit(substring), F.lit(""))


def count_occurrences(text: Column, char: str) -> Column:
    """Count occurrences of the ASCII character ``char`` in ``text``."""
    return F.octet_length(text) - F.octet_length(remove_substring(text, char))


def before_first(text: Column, delimiters: str) -> Column:
    """Return the text before the first character in ``delimiters``, or all of it if none occur."""
    for delimiter in delimiters:
        text = F.substring_index(text, delimiter, 1)
    return text


def after_last(text: Column, delimiter: str) -> Column:
    """Return the text after the last ``delimiter``, or the whole string if not found."""
    return F.substring_index(text, delimiter, -1)


def before_last(text: Column, delimiter: str) -> Column:
    """Return the text before the last ``delimiter``, or an empty string if not found."""
    return F.left(
        text, F.length(text) - F.length(after_last(text, delimiter)) - len(delimiter)
    )


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or empty. Never returns null."""
    return text.isNull() | (text == "")


def has_elements(items: Column) -> Column:
    """Check whether an array is neither null nor empty. Never returns null."""
    return F.coalesce(F.array_size(items) > 0, F.lit(False))


def empty_array_if_null(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def distinct_values(items: Column) -> Column:
    """Return the distinct non-null elements of an array in order of first occurrence."""
    return F.array_except(items, F.array(F.lit(None)))


def join_list(items: Column) -> Column:
    """Join the non-null elements of an array with ``LIST_SEPARATOR``."""
    return F.array_join(items, LIST_SEPARATOR)


def digest(*columns: Column | str) -> Column:
    """Hash the columns together with SHA-256, to compare or identify values without moving them."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    )
