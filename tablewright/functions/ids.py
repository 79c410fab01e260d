"""Parse ids that spreadsheets have converted to strings such as ``41.0`` or ``4.1E+01``."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from tablewright.functions.columns import accepts_name
from tablewright.functions.text import strip, anchor_pattern

_PLAIN_INTEGER = anchor_pattern(r"\d{1,18}+(?:\.0*+)?")
_ZERO = anchor_pattern(r"[+-]?(?=\.?0)0*+\.?0*+(?:[eE][+-]?\d++)?")

# A 64-bit integer has at most 19 significant digits. This decimal type represents numbers of that
# precision exactly unless they are below 1, whereas a double would lose precision.
_BOUNDED_PRECISION_NUMBER = anchor_pattern(
    r"[+-]?(?!\d*+\.\d*+\.)[0.]*+[1-9](?:\.?\d){0,18}+[0.]*+(?:[eE][+-]?0*\d{1,5})?"
)
_EXACT_DECIMAL_TYPE = "decimal(38,19)"


@accepts_name
def parse_id(text: Column) -> Column:
    """Parse text as an exact 64-bit integer, returning null for invalid or fractional values."""
    trimmed = strip(text)
    decimal_value = trimmed.try_cast(_EXACT_DECIMAL_TYPE)
    long_value = when(
        (decimal_value % 1 == 0) & (decimal_value != 0), decimal_value.try_cast("long")
    )
    return (
        when(text.rlike(_PLAIN_INTEGER), substring_index(text, ".", 1).try_cast("long"))
        .when(trimmed.rlike(_BOUNDED_PRECISION_NUMBER), long_value)
        .when(trimmed.rlike(_ZERO), 0)
    )
