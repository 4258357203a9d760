"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.storage import materialize


def merge_labels(members: DataFrame, label_edges: DataFrame) -> DataFrame:
    """Relabel `members` with one `label` per connected component of the (`label`, `other`) edges.

    Each iteration maps every label to the neighbour with the smallest hash, including itself. Reseeding the
    hash per iteration shrinks any graph by a constant fraction, so even long chains converge quickly.
    """
    edges = label_edges
    for seed in count():
        edges = materialize(edges.filter(F.col("label") != F.col("other")).distinct())
        if edges.isEmpty():
            return members
        endpoints = F.array("label", "other")
        min_endpoint = F.least(
            *[
                F.struct(F.xxhash64(column, F.lit(seed)), F.col(column).alias("to"))
                for column in edges.columns
            ]
        )
        label_mapping = materialize(
            edges.select(
                F.explode(endpoints).alias("node"), min_endpoint.alias("lesser")
            )
            .groupBy("node")
            .agg(F.min("lesser")["to"].alias("to"))
        )
        edges = _remap_labels(
            _remap_labels(edges, "label", label_mapping), "other", label_mapping
        )
        members = _remap_labels(members, "label", label_mapping)


def _remap_labels(rows: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = rows.join(label_mapping.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("to", column)).select(rows.columns)
