"""Strict parsing of one JSON object per line."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_error"
# Randomly generated per process so it cannot collide with input data.
_END_SENTINEL = f"_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object(line: Column | str, fields: str) -> Column:
    """Return a struct of `fields` (DDL), or null if the line is not exactly one JSON object.

    A type mismatch also returns null, except that string fields accept any value as text.

    `from_json` stops at the end of the first object and ignores trailing content. To detect it,
    the line is parsed as the first element of an array whose second element must be a sentinel.

    Returns a single-row generator, which must be a top-level expression in `select` or
    `withColumn`. This prevents Catalyst from re-parsing the line in every filter on a field.
    """
    document = F.concat(
        F.lit('{"items":['), line, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = f"items array<struct<{fields}, {_END_SENTINEL} boolean>>, {_CORRUPT_RECORD_COLUMN} string"
    return F.explode(
        F.transform(
            F.array(F.from_json(document, schema, _STRICT_JSON_OPTIONS)),
            _parse_first_item,
        )
    )


def _parse_first_item(document: Column) -> Column:
    items = document["items"]
    is_valid = (
        document[_CORRUPT_RECORD_COLUMN].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_END_SENTINEL]
    )
    return F.when(is_valid, F.get(items, 0).dropFields(_END_SENTINEL))


def is_blank_line(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""
