"""Strict JSON parsing that requires the entire input to be a single valid object.

``from_json`` alone is too permissive for dirty feeds: it accepts single quotes, ignores trailing
content after the first value, and returns the leading fields of truncated input.
"""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"


def with_json_object(
    df: DataFrame, json_col: str, output_col: str, schema: str
) -> DataFrame:
    """Parse ``json_col`` into the struct column ``output_col`` using the DDL ``schema``.

    The struct is null unless the input is exactly one JSON object. A field that does not match its
    declared type is null and does not affect the other fields.

    The input is parsed as the first element of a two-element array. The parser only reaches the
    second element, a sentinel, if the first is complete and has no trailing content. The sentinel
    holds a random nonce generated per call, so the input cannot spoof it.
    """
    nonce = secrets.randbits(62)
    wrapped = F.concat(
        F.lit("["), F.col(json_col), F.lit(f',{{"{_END_SENTINEL}":"{nonce}"}}]')
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{schema}, {_END_SENTINEL} string>>",
        _STRICT_JSON_OPTIONS,
    )
    items = F.col(output_col)
    is_complete = (F.size(items) == 2) & (F.get(items, 1)[_END_SENTINEL] == str(nonce))
    # Filters are not pushed down through a generator, so each value is parsed only once.
    parsed_df = df.withColumn(output_col, F.explode(F.array(parsed)))
    return parsed_df.withColumn(output_col, F.when(is_complete, F.get(items, 0)))
