"""Strict parsing and lossless serialization of JSON documents, entirely in the JVM.

A valid document is a single complete JSON object in UTF-8. A missing or mistyped field is parsed as
null and the other fields are kept. For duplicate keys, the last value is used.
"""

import secrets
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SENTINEL_FIELD = "_end_of_document_"
# Randomized per application so that input documents cannot spoof the sentinel.
_SENTINEL_VALUE = secrets.randbits(63)
_CORRUPT_RECORD_COLUMN = "flawed"

_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
# Matches a string and, if it is a key with a string value, that value too. The groups omit only the value's contents.
_STRINGS = rf'(")({_STRING_BODY}")(?:(\s*+:\s*+"){_STRING_BODY}("))?'
_STRING_OR_NUMBER = rf'"({_STRING_BODY})"|(-?[0-9][0-9.eE+-]*+)'
# Matches Spark's formatting of -0, a fraction or an exponent parsed into a string field.
_REFORMATTED_NUMBER = r'\A(0|-?[0-9]++\.[0-9]++(E-?[0-9]++)?|"-?Infinity")\z'
_TIMESTAMP_WITH_ZONE = (
    r"\A\+?\d{4,}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_YEAR_10000_MICROS = 253_402_300_800_000_000


def with_document(df: DataFrame, source_col: str, schema: StructType) -> DataFrame:
    """Parse the string or binary `source_col` with `schema` into a `document` column, null if invalid.

    `from_json` stops after the first value, so the text is parsed as the first element of an array whose
    second element is a sentinel. Truncated input or trailing content keeps the parser from reaching it.

    A single parse handles nearly every row. When a field fails to parse, however, Spark continues even past
    a syntax error and keeps the earlier value of a duplicate key, so those few rows are reparsed.
    Rows in which Spark may have reformatted a number in a string field are also reparsed.
    """
    text = F.col(source_col).cast("string")
    corrupt_field = StructField(_CORRUPT_RECORD_COLUMN, StringType())
    item_schema = StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
    wrapped_json = F.concat(
        F.lit('{"items":['),
        F.try_validate_utf8(text),
        F.lit(f',{{"{_SENTINEL_FIELD}":{_SENTINEL_VALUE}}}]}}'),
    )
    parsed = F.from_json(
        wrapped_json,
        StructType([StructField("items", ArrayType(item_schema)), corrupt_field]),
        _JSON_READ_OPTIONS,
    )

    def reparse(document: Column) -> Column:
        has_valid_syntax = F.from_json(
            text, StructType([corrupt_field]), _JSON_READ_OPTIONS
        )[_CORRUPT_RECORD_COLUMN].isNull()
        last_values = F.from_json(
            F.regexp_replace(text, _STRINGS, "$1$2$3$4"), _to_string_schema(item_schema)
        )
        raw_values = F.from_json(
            F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"'),
            _to_string_schema(item_schema),
        )
        reparsed = F.struct(last_values.alias("last"), raw_values.alias("written"))
        repaired = _evaluate_once(
            reparsed, lambda x: _repair_fields(document, x.last, x.written, item_schema)
        )
        return F.when(has_valid_syntax, repaired[0])

    def extract_document(result: Column) -> Column:
        items = result["items"]
        document = F.get(result["items"], 0)
        is_complete = (F.size(items) == 2) & (
            F.get(items, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE
        )
        needs_reparse = reduce(
            or_,
            _reformatted_number_checks(document, schema),
            result[_CORRUPT_RECORD_COLUMN].isNotNull(),
        )
        return F.when(
            is_complete, F.when(needs_reparse, reparse(document)).otherwise(document)
        )

    # Use explode to avoid repeated parsing: Catalyst inlines an expression into every filter that uses it, but never a generator.
    return df.withColumn(
        "document", F.explode(_evaluate_once(parsed, extract_document))
    )


def to_document(*fields: Column) -> Column:
    """Serialize `fields` as a UTF-8 JSON object, omitting nulls and writing UTC timestamps with microsecond precision."""
    return F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS).cast("binary")


def normalize_layout(text: Column) -> Column:
    """Empty the string fields in `text` and collapse digit runs to 1, so similarly structured documents compare equal.

    The result is a valid document if and only if `text` is, and has the same types. Every field name is prefixed with 1.
    """
    return F.regexp_replace(
        F.try_validate_utf8(text), f"{_STRINGS}|[1-9][0-9]*+", r"$1\1$2$3$4"
    )


def infer_field_types(layout: Column) -> Column:
    """Return an array of (field_name, json_type) for the top-level fields of a `normalize_layout` result."""
    return F.transform(
        F.map_entries(F.from_json(layout, "map<string, string>")),
        lambda field: F.struct(
            F.substr(field["key"], F.lit(2)).alias("field_name"),
            _infer_json_type(field["value"]).alias("json_type"),
        ),
    )


def epoch_time(text: Column) -> Column:
    """Parse a digit string of epoch microseconds as a timestamp; return null for other text or years after 9999."""
    micros = text.try_cast("long")
    return F.when(
        text.rlike(r"\A[0-9]+\z") & (micros < _YEAR_10000_MICROS),
        F.timestamp_micros(micros),
    )


def zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset; return null for other text."""
    return F.when(text.rlike(_TIMESTAMP_WITH_ZONE), text.try_cast("timestamp"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` in a single-element array, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _reformatted_number_checks(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield a predicate per string field that is true if it may hold a number reformatted by Spark."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _reformatted_number_checks(value[field.name], field.dataType)
    elif data_type == StringType():
        yield value.rlike(_REFORMATTED_NUMBER)


def _repair_fields(
    value: Column, last_value: Column, raw_value: Column, data_type: DataType
) -> Column:
    """Null out fields of `value` whose `last_value` is mistyped, and restore numbers in string fields from `raw_value`."""
    if isinstance(data_type, StructType):
        structs = value, last_value, raw_value
        fields = [
            _repair_fields(*(struct[f.name] for struct in structs), f.dataType).alias(
                f.name
            )
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if data_type == StringType():
        return F.when(value.rlike(_REFORMATTED_NUMBER), raw_value).otherwise(value)
    if data_type == BooleanType():
        return F.when(last_value.isNull() | last_value.isin("true", "false"), value)
    return F.when(
        last_value.isNull() | last_value.try_cast(data_type).isNotNull(), value
    )


def _infer_json_type(normalized_value: Column) -> Column:
    return (
        F.when(normalized_value.isNull(), "null")
        .when(normalized_value == "", "string")
        .when(normalized_value.startswith("{"), "object")
        .when(normalized_value.startswith("["), "array")
        .when(normalized_value.isin("true", "false"), "boolean")
        .when(normalized_value.isin("0", "1", "-0", "-1"), "integer")
        .otherwise("fraction")
    )
