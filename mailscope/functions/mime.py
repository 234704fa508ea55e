"""MIME part selection and URL-safe base64 decoding for message bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions import text
from mailscope.functions.binding import let
from mailscope.schemas import MIME_DEPTH

TEXT_TYPES = ("text/plain", "text/html")

# \w matches ASCII letters, digits and "_", and is much faster in Java than the explicit ranges.
_BASE64 = r"\A[\w-]*=*\z"


def decode_base64(data: Column) -> Column:
    """Decode padded or unpadded URL-safe base64 to bytes, returning null for invalid input."""

    def decode(unpadded: Column) -> Column:
        standard_b64 = F.replace(
            F.replace(unpadded, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")
        )
        return F.when(F.octet_length(unpadded) % 4 != 1, F.unbase64(standard_b64))

    return F.when(data.rlike(_BASE64), let(text.before_first(data, "="), decode))


def top_level_text_parts(payload: Column) -> Column:
    """Return the encoded top-level text parts, or the payload body if ``parts`` is null."""
    parts = payload["parts"]
    # Select only the two leaf fields so the Parquet reader can prune the nested levels.
    text_parts = F.zip_with(
        parts["mime_type"],
        parts["body"]["data"],
        lambda mime_type, data: F.when(mime_type.isin(*TEXT_TYPES), data),
    )
    return F.array_compact(F.coalesce(text_parts, F.array(payload["body"]["data"])))


def all_text_parts(payload: Column) -> Column:
    """Return the encoded payload body and text parts at every depth, ignoring MIME type case."""

    def get_text_data(part: Column) -> Column:
        return F.when(
            F.lower(part["mime_type"]).isin(*TEXT_TYPES), part["body"]["data"]
        )

    levels = [text.empty_array_if_null(payload["parts"])]
    while len(levels) < MIME_DEPTH:
        levels.append(F.flatten(F.array_compact(levels[-1]["parts"])))
    nested_data = (F.transform(parts, get_text_data) for parts in levels)
    return F.array_compact(F.concat(F.array(payload["body"]["data"]), *nested_data))


def decode_body_strict(encoded_parts: Column) -> Column:
    """Decode and concatenate the parts, returning ``struct(body, fault)``.

    On failure, ``fault`` is ``bad_base64`` or ``bad_utf8`` and ``body`` is null. On success,
    ``fault`` is null.
    """

    def build_result(decoded_parts: Column) -> Column:
        error_expr = F.when(F.exists(decoded_parts, F.isnull), "bad_base64").when(
            ~F.forall(decoded_parts, F.is_valid_utf8), "bad_utf8"
        )
        return let(
            error_expr,
            lambda error: F.struct(
                F.when(error.isNull(), F.array_join(decoded_parts, "")).alias("body"),
                error.alias("fault"),
            ),
        )

    return let(F.transform(encoded_parts, _decode_text_unchecked), build_result)


def decode_body_lenient(payload: Column) -> Column:
    """Decode the text parts at every depth and join them with newlines.

    Parts with invalid base64 are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    encoded_parts = all_text_parts(payload)
    decoded_parts = F.transform(
        encoded_parts, lambda data: F.make_valid_utf8(_decode_text_unchecked(data))
    )
    return F.array_join(decoded_parts, "\n")


def _decode_text_unchecked(data: Column) -> Column:
    return decode_base64(data).cast("string")
