"""Format validation for numbers, dates and timestamps in landed files.

Spark's casts accept whitespace, exponents and partial dates. These indicate that a feed's format
has changed, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, TimestampType

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Ordered from the narrowest type to the widest.
FORMAT_PATTERNS = {
    "integer": r"^-?\d++\z",
    "decimal": r"^-?\d++(\.\d++)?\z",
    "date": rf"^{_DATE_PATTERN}\z",
    "timestamp": rf"^{_DATE_PATTERN}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z",
}
_FORMAT_BY_TYPE = {
    LongType: "integer",
    DecimalType: "decimal",
    DateType: "date",
    TimestampType: "timestamp",
}


def matches_format(text: Column, format_name: str) -> Column:
    """Check the text against a format. Numbers may be any size; dates and times must be valid."""
    is_match = text.rlike(FORMAT_PATTERNS[format_name])
    return (
        is_match & text.try_cast(format_name).isNotNull()
        if format_name in ("date", "timestamp")
        else is_match
    )


def is_parsable_as(text: Column, data_type: DataType) -> Column:
    """Check that the text matches a numeric, date or timestamp type's format and casts to it."""
    return (
        text.rlike(FORMAT_PATTERNS[_FORMAT_BY_TYPE[type(data_type)]])
        & text.try_cast(data_type).isNotNull()
    )


def has_type_mismatch(
    text: Column, type_name: Column, data_types: set[DataType]
) -> Column:
    """Flag non-null text that doesn't parse as the type in ``data_types`` named ``type_name``."""
    is_mismatch = when(text.isNull(), False)
    for data_type in sorted(data_types, key=str):
        if type(data_type) in _FORMAT_BY_TYPE:
            is_unparsable = ~is_parsable_as(text, data_type)
            is_mismatch = is_mismatch.when(
                type_name == data_type.simpleString(), is_unparsable
            )
    return is_mismatch.otherwise(False)
