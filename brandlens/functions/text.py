"""Decoding, JSON checks and tokenisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as letters or digits: Unicode categories L and N.
ALNUM = r"\p{L}\p{N}"

# White space below is the Unicode White_Space property ((?U)\s) plus the
# four information separators U+001C..U+001F, which text splitting also
# treats as white space.

# One token: a run of non-white-space characters, trimmed so that it starts
# and ends with a letter or digit.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}](?:[^\s\x1c-\x1f]*[\p{L}\p{N}])?"

# Leading or trailing white space.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def decode_utf8(col: Column | str) -> Column:
    """UTF-8 bytes to text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def is_empty_bytes(col: Column | str) -> Column:
    """True for a null value or one with zero bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(c) == 0)


def is_json_text(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON text.

    JSON readers stop after the first complete value.  As the only element of
    an array and the only field of an object, a text with anything after that
    value is no longer valid.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return as_element.isNotNull() & as_field.isNotNull()


# JSON allows only these four characters as white space between tokens.
JSON_SPACE = " \t\n\r"


def trim_json(text: Column) -> Column:
    """``text`` without JSON white space around it."""
    return F.trim(text, F.lit(JSON_SPACE))


def looks_like_object(trimmed: Column) -> Column:
    """True when ``trimmed`` opens with '{' and closes with '}' and holds nothing after that object.

    Together with a successful ``from_json`` this identifies one JSON object.
    Only a text with another closing brace before the last can hold a second
    value, so only those are parsed once more.
    """
    single = (F.instr(trimmed, "}") == F.length(trimmed)) | is_json_text(trimmed)
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & single, F.lit(False))


def tokens(text: Column, lower: bool = True) -> Column:
    """Array of tokens of ``text``.

    The text is split on Unicode white space, each piece is stripped of
    leading and trailing characters that are not letters or digits, and
    empty pieces are dropped.  With ``lower`` the tokens are lower-cased.
    One regular expression does all of it in a single pass.
    """
    source = F.lower(text) if lower else text
    return F.regexp_extract_all(source, F.lit(TOKEN_PATTERN), 0)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def name_key(col: Column) -> Column:
    """Company name folded for loose matching: trimmed and lower-cased."""
    return F.lower(strip_space(col))
