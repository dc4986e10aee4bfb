r"""Convert the Python dict reprs from legacy loads to JSON using only column expressions.

The format matches JSON except that strings may be single- or double-quoted and may use the escapes
\' \xNN and \UNNNNNNNN, and the constants are None, True and False.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    decode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    try_parse_json,
    unhex,
    when,
)

_PUNCTUATION = "{}[]:, "

# Most inputs match as a single run of punctuation and strings that only need their quotes replaced.
_PLAIN_RUN = r"""[{}\[\]:, ](?:[{}\[\]:, ]++|'[^'"\\]*+')*+"""
_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+["]"""
_TOKEN = rf"(?s){_PLAIN_RUN}|{_STRING}|\w++|."

_CONSTANTS = {"None": "null", "True": "true", "False": "false"}

# Applied in this order. Escaped backslashes go first, so that they cannot start another escape.
_ESCAPES = {
    r"\\": r"\u005c",
    r"\'": "'",
    r"\"": '"',
    '"': r"\"",
    r"\x": r"\u00",
    r"\U0000": r"\u",
}

# JSON has no single escape for code points above U+FFFF, so these are decoded.
_WIDE_ESCAPE = r"\\U00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4}"


def python_repr_to_json(text: str) -> Column:
    """Convert the column `text` to JSON without validating it. JSON input keeps its meaning."""

    def convert_token(token: Column) -> Column:
        first_char = substring(token, 1, 1)
        body = token.substr(lit(2), length(token) - 2)
        json_string = concat(lit('"'), _apply_replacements(body, _ESCAPES), lit('"'))
        return (
            when(
                lit(_PUNCTUATION).contains(first_char),
                _apply_replacements(token, {"'": '"'}),
            )
            .when(first_char.isin("'", '"') & (length(token) > 1), json_string)
            .otherwise(_apply_replacements(token, _CONSTANTS))
        )

    def decode_wide_escape(segment: Column) -> Column:
        character = decode(unhex(substring(segment, 3, 8)), "UTF-32")
        decoded = concat(character, substr(segment, lit(11)))
        return when(segment.rlike(rf"\A{_WIDE_ESCAPE}"), decoded).otherwise(segment)

    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    json_text = array_join(transform(tokens, convert_token), "")
    segments = transform(split(json_text, f"(?={_WIDE_ESCAPE})"), decode_wide_escape)
    return when(col(text).contains(r"\U"), array_join(segments, "")).otherwise(
        json_text
    )


def is_json_object(text: str) -> Column:
    """Check whether the column `text` is exactly one JSON object; false for null."""
    # Spark stops parsing after the first value, so use a sentinel field to detect trailing content.
    wrapped = try_parse_json(concat(lit('{"value":['), text, lit('],"closed":true}')))
    parsed = wrapped.try_cast(
        "struct<value array<map<string, variant>>, closed boolean>"
    )
    values = when(parsed["closed"], parsed["value"])
    return transform(values, lambda value: value.isNotNull()).eqNullSafe(
        array(lit(True))
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
