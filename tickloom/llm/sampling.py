"""Bounded, deterministic sampling for fitting small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OVERSAMPLING = 5


def bounded_sample(
    df: DataFrame, max_rows: int, condition: Column | None = None
) -> DataFrame:
    """Sample up to `max_rows` distinct rows matching `condition`, taking the lowest hashes regardless of partitioning.

    Rows are prefiltered by a hash threshold. Otherwise, every partition would send its top `max_rows` rows to one task.
    """
    normalised_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**53)) / 2**53
    candidates = df.filter(normalised_hash * df.count() < _OVERSAMPLING * max_rows)
    return (
        (candidates if condition is None else candidates.filter(condition))
        .distinct()
        .orderBy(normalised_hash)
        .limit(max_rows)
    )
