"""Strict CSV parsing and formatting for loan deliveries.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``1e3`` or ``NaN``. Malformed deliveries must be
quarantined instead, so these expressions are used to split lines and cast fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from loanlens.functions.columns import ColumnOrName, column

# Possessive quantifiers keep matching linear in time and prevent stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_VALID_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'

VALUE_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields and strip their enclosing quotes. Returns null if the quoting is malformed."""
    text = column(line)
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(_NEXT_FIELD_PATTERN), 1
    )
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def unescape(field: ColumnOrName) -> Column:
    """Unescape doubled quotes in a field."""
    return replace(field, lit('""'), lit('"'))


def parse_value(field: Column, type_name: str) -> Column:
    """Parse a field as ``string``, ``int``, ``bigint``, ``double`` or ``date``. Returns null if empty or invalid."""
    if type_name == "string":
        return when(field != "", unescape(field))
    return when(
        field.rlike(rf"\A{VALUE_PATTERNS[type_name]}\z"), field.try_cast(type_name)
    )


def format_plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as a string that round-trips exactly, without scientific notation."""
    text = column(value).cast("string")
    fixed_point = call_function("format_number", column(value), lit("0.0" + "#" * 339))
    return when(text.contains("E"), fixed_point).otherwise(text)
