"""Strict validation and parsing of the fields in a CSV record.

Spark's `from_csv` repairs stray quotes, accepts `1,5` and `1e3` as amounts and does not report
which field failed. Use these expressions for loads that must not alter or coerce values.

The patterns match exactly the values in each type's range, so a single regex match validates a
whole record. This is several times faster than splitting it and trying each cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ordermart.schemas.types import INT, MONEY, TEXT, TIMESTAMP


def _build_bounded_int_pattern(max_value: int) -> str:
    """Build a regex for integers from 0 to `max_value` inclusive, allowing leading zeros."""
    digits = str(max_value)
    below_max_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"(?=\d)0*+(?:\d{{0,{len(digits) - 1}}}+|{'|'.join(below_max_patterns)}|{digits})"


# Possessive quantifiers keep matching linear-time and prevent stack overflows on long input.
_ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

_INTEGER = (
    rf"{_build_bounded_int_pattern(2**31 - 1)}|-{_build_bounded_int_pattern(2**31)}"
)
# Allow up to ten integer digits, unless rounding to cents would carry into an eleventh.
_AMOUNT = r"-?(?=\d)0*+(?!9{10}\.99[5-9])\d{0,10}+(?:\.\d++)?"

_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def has_valid_quoting(record: Column) -> Column:
    """Check that every field in a record is either fully quoted or contains no quotes."""
    return record.rlike(rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z")


def fits(
    record: Column, types: Sequence[DataType], *, fractional_seconds: bool = False
) -> Column:
    """Check that a record has one field per type, each either null or valid for that type."""
    fraction_pattern = r"(?:\.\d{1,6})?" if fractional_seconds else ""
    value_patterns = {
        INT: _INTEGER,
        MONEY: _AMOUNT,
        TIMESTAMP: rf"{_DATE}(?: {_TIME}{fraction_pattern})?",
    }
    field_patterns = {
        dtype: rf'(?:{pattern}|"(?:{pattern})"|)'
        for dtype, pattern in value_patterns.items()
    }
    field_patterns[TEXT] = _ANY_FIELD
    return record.rlike(rf"\A{','.join(field_patterns[dtype] for dtype in types)}\z")


def split_fields(record: Column) -> Column:
    """Split a record that passes `has_valid_quoting` into fields, keeping quotes and whitespace."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_ANY_FIELD})"))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a raw field as `data_type`. The record must already have passed `fits`.

    An unquoted empty field is null and a quoted one is the empty string. Backslashes are not
    escape characters. Amounts are rounded to cents, with ties away from zero.
    """
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    unquoted = F.when(field.contains('""'), unescaped).otherwise(
        F.btrim(field, F.lit('"'))
    )
    text = F.when(field.startswith('"'), unquoted).when(field != "", field)
    return text.try_cast(data_type.simpleString())
