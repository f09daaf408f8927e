"""Safe casts from source column types to warehouse types.

Invalid values become null instead of raising. A column whose *type* cannot be cast safely, such
as a numeric column used as a date, is rejected before any job starts.

The functions return Spark SQL strings so that batch DataFrames, streams and catalog view
definitions can share one implementation.
"""

import re
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

# Accepted formats, as Java regexes. Spark's built-in casts are more lenient: they trim whitespace,
# accept "2024" as a date and ignore trailing text after the day.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z| UTC|[+-]\d\d:\d\d)"
_UNPADDED_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_INTEGER_PATTERN = r"[+-]?\d+"

# Placeholder for null surrogate key components. Existing keys were hashed with this value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Maps regexes over ``typeof`` results to a type wide enough for all matching types.
_TYPE_FAMILIES = {
    "string.*|(var)?char.*|void": StringType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "(tiny|small|big)?int": LongType(),
    "float|double": DoubleType(),
    "decimal.*,0.": DecimalType(38, 0),
    "decimal.*": DecimalType(38, 18),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


class SourceTypeError(TypeError):
    """Raised when a source column's type cannot be cast unambiguously."""


def text_sql(field: StructField) -> str:
    """Cast an ID or label to a string. Binary is decoded as UTF-8; whole numbers omit decimals."""
    column = _quote_identifier(field)
    match field.dataType:
        case BinaryType():
            return f"try_validate_utf8(CAST({column} AS STRING))"
        case FractionalType():
            integer_sql = (
                f"if({column} % 1 = 0, try_cast({column} AS DECIMAL(38, 0)), NULL)"
            )
            return f"coalesce(CAST({integer_sql} AS STRING), CAST({column} AS STRING))"
        case AtomicType() | NullType():
            return f"CAST({column} AS STRING)"
    raise _make_type_error(field, "text")


def instant_sql(field: StructField) -> str:
    """Cast to a timestamp. Values without a time zone are UTC, and dates become midnight UTC."""
    column = _quote_identifier(field)
    match field.dataType:
        case StringType() | BinaryType() | NullType():
            text = text_sql(field)
            return (
                f"try_cast(CASE WHEN {_full_match_sql(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN)} THEN {text}"
                f" WHEN {_full_match_sql(text, _DATE_PATTERN + _TIME_PATTERN)} THEN {text} || 'Z'"
                f" WHEN {_full_match_sql(text, _DATE_PATTERN)} THEN {text} || 'T00:00:00Z' END AS TIMESTAMP_LTZ)"
            )
        case TimestampType():
            return column
        case TimestampNTZType():
            since_epoch = f"({column} - TIMESTAMP_NTZ '1970-01-01')"
            return f"timestamp_micros({since_epoch} DIV INTERVAL '0.000001' SECOND)"
        case DateType():
            return f"timestamp_seconds(unix_date({column}) * 86400L)"
    raise _make_type_error(field, "a time")


def date_sql(field: StructField) -> str:
    """Cast to a date. Strings may omit leading zeros; timestamps use their UTC date."""
    column = _quote_identifier(field)
    match field.dataType:
        case StringType() | BinaryType() | NullType():
            text = text_sql(field)
            return f"CASE WHEN {_full_match_sql(text, _UNPADDED_DATE_PATTERN)} THEN try_cast({text} AS DATE) END"
        case DateType() | TimestampNTZType():
            return f"CAST({column} AS DATE)"
        case TimestampType():
            return f"date_from_unix_date(CAST(floor(unix_seconds({column}) / 86400) AS INT))"
    raise _make_type_error(field, "a date")


def count_sql(field: StructField) -> str:
    """Cast to BIGINT. Strings must be integers; fractional types round half away from zero."""
    column = _quote_identifier(field)
    match field.dataType:
        case StringType() | BinaryType() | NullType():
            text = text_sql(field)
            return f"CASE WHEN {_full_match_sql(text, _INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT) END"
        case IntegralType() | BooleanType():
            return f"CAST({column} AS BIGINT)"
        case FractionalType():
            return f"try_cast(round({column}) AS BIGINT)"
    raise _make_type_error(field, "a count")


def any_type_sql(name: str, to_sql: Callable[[StructField], str]) -> str:
    """Build SQL that applies ``to_sql`` based on the type of column ``name`` at query time.

    Every branch must be valid for every input type, so typed values are cast through VARIANT.
    Catalyst constant-folds ``typeof`` and keeps one branch. Unsupported types raise on read.
    """
    column = _quote_identifier(StructField(name, NullType()))
    branches = []
    typed_ref_pattern = re.compile(rf"{re.escape(column)}(?! AS STRING| IS NULL)")
    for type_pattern, data_type in _TYPE_FAMILIES.items():
        type_name = (
            "timestamp_ltz"
            if data_type == TimestampType()
            else data_type.simpleString()
        )
        value = f"try_cast(CAST({column} AS VARIANT) AS {type_name})"
        with suppress(SourceTypeError):
            converted = value.join(
                typed_ref_pattern.split(to_sql(StructField(name, data_type)))
            )
            branches.append(
                f"WHEN {_full_match_sql(f'typeof({column})', type_pattern)} THEN {converted}"
            )
    error_sql = (
        f"raise_error('{column} cannot be read from the type ' || typeof({column}))"
    )
    return f"CASE {' '.join(branches)} ELSE {error_sql} END"


def surrogate_key_sql(*parts: str) -> str:
    """Hash string expressions into a non-null MD5 surrogate key."""
    coalesced_parts = ", ".join(
        f"coalesce({part}, '{NULL_KEY_PLACEHOLDER}')" for part in parts
    )
    return f"md5(concat_ws('-', {coalesced_parts}))"


def _quote_identifier(field: StructField) -> str:
    return "`" + field.name.replace("`", "``") + "`"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def _make_type_error(field: StructField, target_type: str) -> SourceTypeError:
    type_label = (
        "the numeric type" if isinstance(field.dataType, NumericType) else "the type"
    )
    return SourceTypeError(
        f"column '{field.name}' has {type_label} {field.dataType.simpleString()}, which cannot be read "
        f"as {target_type} without guessing; convert it upstream"
    )
