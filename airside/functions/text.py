"""String expressions, including helpers for parsing CSV lines with an unknown number of fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

# Matches one field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def has_text(text: Column) -> Column:
    """Return whether the string is non-null and non-empty. Whitespace-only strings return true."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(r"\S")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line. Commas inside quotes are not treated as delimiters."""
    return regexp_count(concat(line, lit(",")), lit(_CSV_FIELD))


def csv_header_names(line: Column) -> Column:
    """Parse a header line into unquoted, lowercase column names. Strips the BOM but does not trim whitespace."""
    normalized = lower(regexp_replace(line, "^\ufeff", ""))
    return transform(
        regexp_extract_all(concat(normalized, lit(",")), lit(_CSV_FIELD), 1), _unquote
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
