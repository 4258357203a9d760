"""Conversion between typed rows and the keyed JSON records of the raw topic and the bar topic."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.documents import (
    epoch_time,
    to_document,
    with_document,
    zoned_time,
)

KEYED_SCHEMA = "record_key binary, record_value binary, position bigint"

_WIRE_TYPES = {
    "text": StringType(),
    "number": DoubleType(),
    "integer": LongType(),
    "flag": BooleanType(),
    "epoch_time": StringType(),
    "zoned_time": StringType(),
}
_PARSERS = {"epoch_time": epoch_time, "zoned_time": zoned_time}


class Field(NamedTuple):
    """A JSON field's name, value type and target column."""

    name: str
    kind: str
    column: str

    def read(self, document: Column) -> Column:
        value = document[self.name]
        return (_PARSERS[self.kind](value) if self.kind in _PARSERS else value).alias(
            self.column
        )

    def write(self) -> Column:
        return (
            F.unix_micros(self.column)
            if self.kind == "epoch_time"
            else F.col(self.column)
        ).alias(self.name)


@dataclass(frozen=True)
class DocumentFormat:
    """The fixed schema of a JSON document type."""

    fields: Sequence[Field]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def wire_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, _WIRE_TYPES[field.kind]) for field in self.fields]
        )

    def only(self, *columns: str) -> "DocumentFormat":
        """Return this format pruned to `columns`, so the parser skips the other fields."""
        fields_by_column = {field.column: field for field in self.fields}
        return DocumentFormat([fields_by_column[column] for column in columns])

    def read(self, document: Column) -> list[Column]:
        """Extract the typed columns from a parsed document."""
        return [field.read(document) for field in self.fields]

    def decode(self, records: DataFrame) -> DataFrame:
        """Add the typed columns parsed from `record_value` and an `is_document` flag. Malformed records yield nulls."""
        document = F.col("document")
        return with_document(records, "record_value", self.wire_schema).select(
            *records.columns,
            document.isNotNull().alias("is_document"),
            *self.read(document),
        )

    def encode(self, df: DataFrame, position: Column) -> DataFrame:
        """Serialize each row as a topic record keyed by symbol."""
        return to_keyed_records(
            df, to_document(*[field.write() for field in self.fields]), position
        )


def to_keyed_records(df: DataFrame, value: Column, position: Column) -> DataFrame:
    """Build topic records with the symbol as key, the given value, and a `position` that orders records within each key.

    If present, `received_at` is propagated as `appended_at`, so replayed rows do not appear later to streaming jobs than they were.
    """
    arrival_columns = (
        [F.col("received_at").alias("appended_at")]
        if "received_at" in df.columns
        else []
    )
    return df.select(
        F.col("symbol").cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
        position.cast("long").alias("position"),
        *arrival_columns,
    )


def decode_record_key() -> Column:
    """Decode `record_key` as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("record_key").cast("string")).alias("record_key")


# Tick schema as sent by the market feed.
TICK = DocumentFormat(
    [
        Field("symbol", "text", "symbol"),
        Field("type", "text", "security_type"),
        Field("exchange", "text", "exchange_code"),
        Field("market", "text", "market"),
        Field("price", "number", "price"),
        Field("size", "integer", "trade_size"),
        Field("bid", "number", "bid"),
        Field("ask", "number", "ask"),
        Field("volume", "integer", "volume"),
        Field("isContinuous", "flag", "is_continuous"),
        Field("time", "epoch_time", "trade_time"),
        Field("serial", "text", "serial"),
        Field("id", "text", "channel_id"),
        Field("channel", "text", "channel"),
    ]
)

# Bar schema expected by consumers of the bar topic.
BAR = DocumentFormat(
    [
        Field("symbol", "text", "symbol"),
        Field("vwap_price_per_sec", "number", "vwap_price_per_sec"),
        Field("volume_till_now", "integer", "volume_till_now"),
        Field("size_per_sec", "integer", "size_per_sec"),
        Field("last_data_time", "zoned_time", "last_data_time"),
        Field("isContinuous", "flag", "is_continuous"),
        Field("start", "zoned_time", "bar_start"),
        Field("end", "zoned_time", "bar_end"),
        Field("current_time", "zoned_time", "published_at"),
    ]
)


def decode_topic_ticks(records: DataFrame) -> DataFrame:
    """Decode raw topic records into the `ticks` table schema, so that any tick job can run on the topic.

    The record offset is used as `tick_id`. It is unique within a partition, and therefore within a symbol.
    """
    column_mapping = {"log_offset": "tick_id", "appended_at": "received_at"}
    return (
        TICK.decode(records)
        .withColumnsRenamed(column_mapping)
        .select("tick_id", *TICK.columns, "received_at")
    )
