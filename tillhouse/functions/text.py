"""Text encoding, decoding and normalisation helpers."""

import re
import string
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName


def percent_decode(text: ColumnOrName) -> Column:
    """Decode %XX escapes once as UTF-8. Unlike form decoding, keep ``+`` and malformed escapes."""
    escaped_text = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(escaped_text, F.lit("+"), F.lit("%2B")))


def percent_encode_name(name: str, allow_uppercase: bool = True) -> str:
    """Percent-encode a string for use as a directory or column name. Empty input becomes ``%``."""
    unsafe_pattern = r"\A_|[^A-Za-z0-9_-]" if allow_uppercase else r"\A_|[^a-z0-9_-]"
    return (
        re.sub(
            unsafe_pattern, lambda match: "%" + match[0].encode().hex("%").upper(), name
        )
        or "%"
    )


def original_name(stored: str) -> str:
    """Decode a name encoded by :func:`percent_encode_name`."""
    return "" if stored == "%" else unquote(stored)


def folded(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def choice_index(text: ColumnOrName, choices: Sequence[str]) -> Column:
    """Return the 1-based index of the trimmed text in ``choices``, ignoring case; 0 if absent."""
    position = F.array_position(
        F.lit([choice.upper() for choice in choices]), folded(text)
    )
    return F.coalesce(position, F.lit(0)).cast("int")
