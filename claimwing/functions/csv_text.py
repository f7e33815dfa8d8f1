"""Column expressions for parsing individual CSV lines.

Spark's CSV reader applies one schema to a whole directory. These expressions allow each line to be parsed using
its own file's header, and distinguish malformed lines from lines that only omit trailing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard CSV: embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_FIELD_AND_COMMA = r'\G((?:[^,"]++|"[^"]*+")*+),'
_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_NON_NUMERIC_CHAR = r"[^0-9+\-.eE ]"

# A newline cannot occur within a single line, so it is a safe end-of-fields sentinel.
_END_SENTINEL = "\n"


def header_names(line: Column) -> Column:
    """Parse a header line with any number of fields into an array of column names."""
    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1),
        _unquote,
    )


def parse_padded_fields(line: Column, max_fields: int) -> Column:
    """Parse a line into a struct of unquoted fields (null if empty), followed by the end sentinel and padding."""
    schema = ", ".join(f"slot_{i} string" for i in range(max_fields + 1))
    return F.from_csv(F.concat(line, F.lit(f",{_END_SENTINEL}")), schema, CSV_DIALECT)


def strip_field_padding(padded_fields: Column) -> Column:
    """Strip the sentinel and padding from an array of `parse_padded_fields` values; null if it had too many fields."""
    sentinel_pos = F.array_position(padded_fields, _END_SENTINEL).cast("int")
    return F.when(sentinel_pos > 0, F.slice(padded_fields, 1, sentinel_pos - 1))


def has_open_quote(line: Column) -> Column:
    """Return whether a line has an odd number of double quotes, as when it is truncated inside a quoted field."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation. Anything else is null, even values a cast accepts such as NaN or 1d."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_numbers(values: Column) -> Column:
    """Apply `parse_number` to an array. If it has only numeric characters, a direct cast is equally strict."""
    has_non_numeric = F.array_join(values, "").rlike(_NON_NUMERIC_CHAR)
    return F.when(has_non_numeric, F.transform(values, parse_number)).otherwise(
        values.try_cast("array<double>")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
