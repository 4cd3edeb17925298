"""Strict parsing of CSV records and field values.

Spark's built-in CSV parser is too permissive for an all-or-nothing load: it parses the amount
`12,50` as 1250, and extends a field with an unclosed quote to the end of the file.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nanvl,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

from orderscope.sources.schemas import (
    BIGINT,
    DOUBLE,
    HUGE_INTEGER,
    INTEGER,
    MONEY,
    TEXT,
    TIMESTAMP,
)

# A field is either fully quoted, with inner quotes doubled, or has no quote, comma or line break.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

# Maps each data type to the regex that its raw values must match.
TypePatterns = Mapping[DataType, str]

_STRICT_NUMBER_PATTERN = r"-?\d+(\.\d+)?"
_LENIENT_NUMBER_PATTERN = r" *[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)? *"

# A single accepted format per type.
CANONICAL_PATTERNS: TypePatterns = {
    INTEGER: r"-?\d+",
    MONEY: _STRICT_NUMBER_PATTERN,
    DOUBLE: _STRICT_NUMBER_PATTERN,
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# Unambiguous formats found in database and spreadsheet exports.
LENIENT_PATTERNS: TypePatterns = {
    INTEGER: r" *[-+]?\d+ *",
    BIGINT: r" *[-+]?\d+ *",
    HUGE_INTEGER: r" *[-+]?\d+ *",
    MONEY: _LENIENT_NUMBER_PATTERN,
    DOUBLE: _LENIENT_NUMBER_PATTERN,
    TIMESTAMP: r" *(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)? *",
}


def is_valid_record(text: Column, num_fields: int | None = None) -> Column:
    """Check whether `text` is one well-formed CSV record, with `num_fields` fields if specified."""
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z")


def split_record(text: Column) -> Column:
    """Split a well-formed record into field values. Only unquoted empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).when(field != "", field)

    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return transform(fields, unquote)


def parse_value(text: Column, data_type: DataType, patterns: TypePatterns) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    value = text.try_cast(data_type)
    if data_type == DOUBLE:
        # Overflow casts to infinity. The modulo turns that into NaN and preserves finite values.
        value = nanvl(value % float("inf"), lit(None))
    return when(text.rlike(rf"\A{patterns[data_type]}\z"), value)
