"""Column expressions for parsing numeric strings and computing the ratios used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

# Casting also accepts Java literals such as "1d", "1f" and "0x1p3", which are not plain decimal strings.
_NOT_DECIMAL = "[dDfFxX]"

# Fast path: nearly all source values have this suffix. Those within the length limit are decimal and finite.
_USUAL_ENDING, _USUAL_LENGTH = ".00", 20


def parse_number(col_name: str) -> Column:
    """Parse decimal strings as doubles, normalizing -0 to 0. Invalid strings, NaN and overflow return null.

    The lambda avoids parsing slow-path values twice. It also excludes the expression from whole-stage codegen,
    which would inline the parsing of every numeric flight column into one method too large to JIT-compile.
    """
    cast_expr = f"try_cast({col_name} AS DOUBLE) + 0D"
    finite_expr = f"get(filter(array({cast_expr}), parsed -> abs(parsed) < double('Infinity')), 0)"
    is_fast_path = f"endswith({col_name}, '{_USUAL_ENDING}') AND octet_length({col_name}) <= {_USUAL_LENGTH}"
    return expr(
        f"CASE WHEN {is_fast_path} THEN {cast_expr} WHEN {col_name} NOT RLIKE '{_NOT_DECIMAL}' THEN {finite_expr} END"
    )


def rounded(number: Column) -> Column:
    """Round half up to two decimal places, the precision used in published summaries."""
    return F.round(number, 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or 0 if ``total`` is null or not positive."""
    return rounded(when(total > 0, part / total * 100).otherwise(0.0))


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def clamp(number: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range ``[lower, upper]``, preserving nulls."""
    return when(number < lower, lower).when(number > upper, upper).otherwise(number)
