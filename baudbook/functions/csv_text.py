"""CSV line parsing, shared by the reader and the validator to keep them consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baudbook.functions.text import all_matches, matches

# Matches a field and its trailing comma. An unmatched quote is treated as a literal character.
_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'


def csv_fields(line: Column | str) -> Column:
    """Split on commas outside double quotes and unquote the fields, without trimming."""
    return F.transform(
        all_matches(F.concat(line, F.lit(",")), _FIELD_PATTERN), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(matches(field, r'(?s)".*"'), unquoted).otherwise(field)
