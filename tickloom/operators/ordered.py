"""Skew-tolerant window functions over ordered groups of any size.

A window partitioned by symbol and day sorts each group in one task, and one symbol may account for a third
of all ticks. This module range-partitions oversized groups into slices at sampled sort key boundaries,
evaluates the window within each slice, and uses one summary row per slice to carry state across
boundaries. Boundaries can fall between rows with the same timestamp, so bursts of duplicates are split too.
Sliced rows and summaries are materialized, so chained calculations never recompute the input.
If no group is oversized, Catalyst prunes the summaries, leaving a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.sources.storage import materialize

SLICE_ROWS_SETTING = "spark.tickloom.sliceRows"
DEFAULT_SLICE_ROWS = 200_000

# The slice size grows to stay within this count, which limits the size of the broadcast boundaries and summaries.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 20

ORDER = "_order"
SLICE = "_slice"
IS_SPLIT = "_is_split"

EARLIER_ROWS = (Window.unboundedPreceding, -1)
ROWS_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


class TwoLevelAggregate(NamedTuple):
    """A window calculation that can be evaluated in two levels: within slices and across slices.

    `over` is applied to `value` within each slice and to the per-slice `summary` across the
    group; `combine` merges the two results, in that order.
    """

    value: Column
    summary: Column
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> TwoLevelAggregate:
    """Return the last non-null `value` in the preceding rows."""
    last_non_null = F.max_by(value, F.when(value.isNotNull(), F.col(ORDER)))
    return TwoLevelAggregate(
        value,
        last_non_null,
        lambda c, w: F.last(c, True).over(w.rowsBetween(*EARLIER_ROWS)),
        F.coalesce,
    )


def following(value: Column) -> TwoLevelAggregate:
    """Return the next row's `value`, which must not be null."""
    return TwoLevelAggregate(
        value, F.min_by(value, ORDER), lambda c, w: F.lead(c).over(w), F.coalesce
    )


def sum_before(value: Column) -> TwoLevelAggregate:
    """Return the sum of `value` over the preceding rows, or 0 if there are none."""
    return TwoLevelAggregate(
        value,
        F.sum(value),
        lambda c, w: F.sum(c).over(w.rowsBetween(*EARLIER_ROWS)),
        lambda within_slice, across_slices: F.zeroifnull(within_slice)
        + F.zeroifnull(across_slices),
    )


def max_before(value: Column) -> TwoLevelAggregate:
    """Return the maximum `value` over the preceding rows."""
    return TwoLevelAggregate(
        value,
        F.max(value),
        lambda c, w: F.max(c).over(w.rowsBetween(*EARLIER_ROWS)),
        F.greatest,
    )


def group_aggregate(
    agg_fn: Callable[[Column], Column], value: Column
) -> TwoLevelAggregate:
    """Aggregate `value` over the whole group with `F.sum`, `F.min` or `F.max`."""
    return TwoLevelAggregate(
        value,
        agg_fn(value),
        lambda c, w: agg_fn(c).over(w.rowsBetween(*ALL_ROWS)),
        lambda within_slice, across_slices: F.coalesce(across_slices, within_slice),
    )


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows from one group to process in a single task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys`, each with its sort key and slice index."""

    rows: DataFrame
    keys: Sequence[str]
    has_cuts: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        sort_key: Column,
        source: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Eagerly count rows per group and split groups larger than a slice. Pass only the required columns.

        If `rows` is an aggregate, pass its unaggregated input as `source`, which is cheaper to count and sample.
        """
        rows = rows.withColumns(
            {ORDER: sort_key, SLICE: F.lit(0), IS_SPLIT: F.lit(False)}
        )
        source = rows if source is None else source.withColumn(ORDER, sort_key)
        total_rows, max_group_size = (
            source.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        rows_per_slice = max(
            get_rows_per_slice(rows.sparkSession), (total_rows or 0) // MAX_SLICES + 1
        )
        if (max_group_size or 0) > rows_per_slice:
            return cls(
                materialize(
                    _with_slices(
                        rows,
                        keys,
                        _compute_slice_boundaries(source, keys, rows_per_slice),
                    )
                ),
                keys,
                has_cuts=True,
            )
        return cls(rows, keys)

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, IS_SPLIT, SLICE]

    @property
    def split_rows(self) -> DataFrame:
        """Rows belonging to groups that were split into slices."""
        return self.rows.filter(IS_SPLIT)

    def with_columns(self, **columns: TwoLevelAggregate) -> "OrderedGroups":
        """Add window aggregate columns. Columns in one call share a pass; later calls can reference their results."""
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        summaries, carry_columns, results = [], {}, {}
        for name, aggregate in columns.items():
            carry_name = f"_carry_{name}"
            summaries.append(aggregate.summary.alias(carry_name))
            carry_columns[carry_name] = aggregate.over(F.col(carry_name), group_window)
            results[name] = aggregate.combine(
                aggregate.over(aggregate.value, self._inside), F.col(carry_name)
            )
        per_slice = (
            self.split_rows.groupBy(self.slice_keys)
            .agg(*summaries)
            .withColumns(carry_columns)
        )
        rows = self.rows.join(
            F.broadcast(materialize(per_slice) if self.has_cuts else per_slice),
            self.slice_keys,
            "left",
        )
        return replace(self, rows=rows.withColumns(results).drop(*carry_columns))

    def with_neighbours(self, name: str, value: str, radius: int) -> "OrderedGroups":
        """Add an array of `value` from `radius` rows before to `radius` rows after, null-padded at group boundaries."""
        rows = self.rows.withColumn("_is_own", F.lit(True))
        # Replicate boundary rows to `radius` adjacent slices, which is enough even if each slice has only one row.
        for order_by, direction in ((F.asc(ORDER), -1), (F.desc(ORDER), 1)):
            rank = F.row_number().over(
                Window.partitionBy(*self.slice_keys).orderBy(order_by)
            )
            boundary_rows = (
                self.split_rows.withColumn("_depth", rank)
                .filter(F.col("_depth") <= radius)
                .drop("_depth")
            )
            target_slices = F.sequence(
                F.col(SLICE) + direction, F.col(SLICE) + direction * radius
            )
            rows = rows.unionByName(
                boundary_rows.withColumn(SLICE, F.explode(target_slices)).withColumn(
                    "_is_own", F.lit(False)
                )
            )
        neighbours = [
            F.lead(value, offset).over(self._inside)
            for offset in range(-radius, radius + 1)
        ]
        return replace(
            self,
            rows=rows.withColumn(name, F.array(*neighbours))
            .filter("_is_own")
            .drop("_is_own"),
        )

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(ORDER)


def _compute_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return, for each large group, a sorted array of the sort keys at which new slices start."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = rows.select(*keys, ORDER).sample(stride / rows_per_slice, seed=1)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(ORDER))
    boundaries = sample.withColumn("_rank", rank).filter(F.col("_rank") % stride == 0)
    # Materialize the boundaries, because resampling after an executor loss could change them.
    return materialize(
        boundaries.groupBy(*keys).agg(F.sort_array(F.collect_set(ORDER)).alias("_cuts"))
    )


def _with_slices(
    rows: DataFrame, keys: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    """Assign each row a slice index, using binary search to count the boundaries at or before its sort key."""
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 0
    rows = rows.join(F.broadcast(boundaries), list(keys), "left").withColumn(
        IS_SPLIT, F.col("_cuts").isNotNull()
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        at_or_after_boundary = F.get("_cuts", F.col(SLICE) + (step - 1)) <= F.col(ORDER)
        rows = rows.withColumn(
            SLICE, F.col(SLICE) + F.when(at_or_after_boundary, step).otherwise(0)
        )
    return rows.drop("_cuts")
