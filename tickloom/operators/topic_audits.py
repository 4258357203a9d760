"""Topic-level audits: consumer lag, record keys and payload schema drift."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.documents import infer_field_types, normalize_layout
from tickloom.operators.codec import TICK
from tickloom.operators.ordered import OrderedGroups, max_before
from tickloom.sources.storage import materialize

_CONSUMER_KEYS = ["group_name", "topic_name"]


def get_latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest committed `next_offset` per partition, even if it was a rewind."""
    return commits.groupBy(*_CONSUMER_KEYS, "partition_id").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def get_consumer_offsets(commits: DataFrame, group: str, topic: str) -> dict[int, int]:
    """Return a consumer group's next offset for each partition of `topic` that has a commit."""
    group_commits = commits.filter(
        (F.col("group_name") == group) & (F.col("topic_name") == topic)
    )
    return {
        row.partition_id: row.next_offset
        for row in get_latest_committed_offsets(group_commits).collect()
    }


def compute_consumer_lag(
    commits: DataFrame, topics: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute lag in records and bytes per consumer group and topic partition."""
    topic_dfs = [
        records.withColumn("topic_name", F.lit(name))
        for name, records in topics.items()
    ]
    consumer_offsets = (
        get_latest_committed_offsets(commits)
        .groupBy(_CONSUMER_KEYS)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("partition_id", "next_offset"))
            ).alias("offsets")
        )
    )
    is_pending = F.col("log_offset") >= F.col("next_offset")
    return (
        reduce(DataFrame.unionByName, topic_dfs)
        .join(consumer_offsets, "topic_name")
        .withColumn("next_offset", F.try_element_at("offsets", "partition_id"))
        .groupBy(*_CONSUMER_KEYS, "partition_id", "next_offset")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_pending).alias("n_waiting"),
            F.zeroifnull(
                F.sum(F.when(is_pending, F.octet_length("record_value")))
            ).alias("bytes_waiting"),
            F.min(F.when(is_pending, F.col("appended_at"))).alias("oldest_waiting"),
        )
    )


def audit_keys(records: DataFrame) -> DataFrame:
    """Report key skew, key/symbol mismatches and out-of-order ticks per partition of the raw topic."""
    key, symbol = F.col("record_key"), F.col("symbol")
    # Parsing dominates the cost, so parse the few required columns once and materialize them.
    decoded = materialize(
        TICK.only("symbol", "trade_time")
        .decode(records)
        .select(
            "partition_id",
            "log_offset",
            "record_key",
            (key.isNotNull() & ~key.eqNullSafe(symbol.cast("binary"))).alias(
                "is_mismatched"
            ),
            F.coalesce(symbol, F.lit("")).alias("series"),
            F.when(symbol.isNotNull(), F.col("trade_time")).alias("time"),
        )
    )
    key_stats = (
        OrderedGroups.of(decoded, ["series", "partition_id"], F.col("log_offset"))
        .with_columns(latest_before=max_before(F.col("time")))
        .rows.groupBy("partition_id", "record_key")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_mismatched").alias("n_mismatched"),
            F.count_if(F.col("time") < F.col("latest_before")).alias("n_out_of_order"),
        )
    )
    return key_stats.groupBy("partition_id").agg(
        F.sum("n").alias("n_records"),
        F.sum(F.when(key.isNull(), F.col("n")).otherwise(0)).alias("n_keyless"),
        F.count(key).alias("n_keys"),
        F.max(F.when(key.isNotNull(), F.col("n")).otherwise(0)).alias(
            "top_key_records"
        ),
        F.sum("n_mismatched").alias("n_mismatched"),
        F.sum("n_out_of_order").alias("n_out_of_order"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count daily occurrences of each top-level field and JSON type in the raw topic.

    Most records share one of a few layouts, so records are grouped by layout first and only the layouts are parsed.
    """
    aggregates = [
        F.sum("n_records").alias("n_records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    layout_counts = (
        records.select(
            utc_date("appended_at").alias("append_date"),
            normalize_layout(F.col("record_value").cast("string")).alias(
                "record_value"
            ),
            F.lit(1).alias("n_records"),
            F.col("appended_at").alias("first_seen"),
            F.col("appended_at").alias("last_seen"),
        )
        .groupBy("append_date", "record_value")
        .agg(*aggregates)
    )
    layouts = (
        TICK.only("symbol").decode(materialize(layout_counts)).filter("is_document")
    )
    daily_totals = layouts.groupBy("append_date").agg(
        F.sum("n_records").alias("day_records")
    )
    return (
        layouts.withColumn("fields", infer_field_types(F.col("record_value")))
        .select("*", F.inline(_deduplicate_fields(F.col("fields"))))
        .groupBy("append_date", "field_name", "json_type")
        .agg(*aggregates)
        .join(daily_totals, "append_date")
        .select(
            "append_date",
            "field_name",
            "json_type",
            "n_records",
            (F.col("n_records") / F.col("day_records")).alias("record_share"),
            "first_seen",
            "last_seen",
            F.col("field_name")
            .isin([field.name for field in TICK.fields])
            .alias("in_schema"),
        )
    )


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["field_name"]
    last_occurrences = F.filter(
        fields,
        lambda f, i: ~F.array_contains(
            F.slice(names, i + 2, F.size(names)), f["field_name"]
        ),
    )
    return F.when(
        F.size(F.array_distinct(names)) < F.size(names), last_occurrences
    ).otherwise(fields)
