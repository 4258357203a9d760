"""Extract the highest-scoring conversations from reply trees using pointer jumping.

Each self-join doubles the distance to a message's known ancestor, so trees of depth d need about log2(d) joins, and
a message is resolved once it reaches its root. Root-to-leaf path scores are accumulated in the same joins. The pointers
are then reused to expand the selected paths into messages. Rows stay narrow and never store a full path, so even
very deep or wide trees are never collected in one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.storage import materialize, scratch_tables

_MESSAGE_KEY = ["conv_id", "message_id"]


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert a log (`conv_id`, `turn`, `role`, `text`) to `best_branches` input; each turn replies to the prior one.

    All rows are preserved, including duplicates. Null turns sort last, and role and text break ties. Scores are null.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *(F.asc_nulls_last(name) for name in ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", F.row_number().over(window).alias("message_id"), "role", "text"
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return numbered.withColumns(
        {"parent_id": parent_id, "score": F.lit(None).cast("double")}
    )


def best_branches(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on the top `max_branches` root-to-leaf paths of each conversation, or all paths if None.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored.
    Paths are ranked by descending mean score (null counts as 0), then descending length, then ascending leaf id.
    The result has `conv_id`, `branch` (from 0), `branch_score`, `position` (from 0 at the root), `role` and `text`.

    A message whose parent is null or unknown is a root. Messages in or below a cycle are excluded. A null id is
    valid, but cannot be referenced as a parent. Messages are deduplicated by key, keeping the highest-scoring row.
    """
    content = F.max(F.struct("score", "parent_id", "role", "text")).alias("content")
    # Wrap the join keys in structs to make the joins null-safe.
    null_safe_keys = [
        F.struct(F.col(name).alias("id")).alias(name) for name in _MESSAGE_KEY
    ]
    nodes = materialize(
        messages.groupBy(_MESSAGE_KEY).agg(content).select(*null_safe_keys, "content.*")
    )
    with scratch_tables(messages.sparkSession) as checkpoint:
        pointers = [checkpoint(_build_parent_pointers(nodes))]
        resolved, n_unresolved, n_previous = (
            _filter_resolved(pointers[0]),
            _open(pointers[0]).count(),
            None,
        )
        # Each iteration resolves at least one message, unless only cycles remain.
        while n_unresolved and n_unresolved != n_previous:
            pointers.append(checkpoint(_double_pointers(_open(pointers[-1]), resolved)))
            resolved, n_unresolved, n_previous = (
                resolved.union(_filter_resolved(pointers[-1])),
                _open(pointers[-1]).count(),
                n_unresolved,
            )

        leaves = checkpoint(_rank_leaves(pointers[0], resolved, max_branches))
        path = leaves.limit(0)
        for level, level_pointers in reversed(list(enumerate(pointers[:-1]))):
            path = path.unionByName(
                leaves.filter(F.col("position").between(2**level, 2 ** (level + 1) - 1))
            )
            path = _with_ancestors(path, _open(level_pointers), 2**level)
        path = materialize(path.unionByName(leaves.filter(F.col("position") == 0)))
    branch_messages = path.join(nodes, _MESSAGE_KEY).withColumn(
        "conv_id", F.col("conv_id.id")
    )
    return branch_messages.select(
        "conv_id", "branch", "branch_score", "position", "role", "text"
    )


def _build_parent_pointers(nodes: DataFrame) -> DataFrame:
    """Build pointers: `above` is an ancestor (null past the root); `length` and `total` cover the path up to it."""
    scored = nodes.select(
        *_MESSAGE_KEY,
        "parent_id",
        F.coalesce(F.nanvl("score", F.lit(0.0)), F.lit(0.0)).alias("total"),
    )
    parents = nodes.select(
        "conv_id",
        F.col("message_id.id").alias("parent_id"),
        F.col("message_id").alias("above"),
    )
    joined = scored.join(parents, ["conv_id", "parent_id"], "left")
    return joined.select(
        *_MESSAGE_KEY, "above", F.lit(1).cast("long").alias("length"), "total"
    )


def _open(pointers: DataFrame) -> DataFrame:
    return pointers.filter(F.col("above").isNotNull())


def _filter_resolved(pointers: DataFrame) -> DataFrame:
    return pointers.filter(F.col("above").isNull())


def _double_pointers(unresolved: DataFrame, resolved: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its ancestor's target, accumulating path length and score."""
    ancestors = unresolved.union(resolved).toDF(
        "conv_id", "above", "beyond", "further_length", "further_total"
    )
    return unresolved.join(ancestors, ["conv_id", "above"]).select(
        *_MESSAGE_KEY,
        F.col("beyond").alias("above"),
        (F.col("length") + F.col("further_length")).alias("length"),
        (F.col("total") + F.col("further_total")).alias("total"),
    )


def _rank_leaves(
    parent_pointers: DataFrame, resolved: DataFrame, max_branches: int | None
) -> DataFrame:
    parents = parent_pointers.select(
        "conv_id", F.col("above").alias("message_id")
    ).distinct()
    leaves = resolved.join(parents, _MESSAGE_KEY, "anti").withColumn(
        "branch_score", F.col("total") / F.col("length")
    )
    window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    ranked = leaves.withColumn("rank", F.row_number().over(window))
    top_leaves = (
        ranked if max_branches is None else ranked.filter(F.col("rank") <= max_branches)
    )
    leaf_position = (F.col("length") - 1).alias("position")
    return top_leaves.select(
        *_MESSAGE_KEY,
        leaf_position,
        (F.col("rank") - 1).alias("branch"),
        "branch_score",
    )


def _with_ancestors(path: DataFrame, pointers: DataFrame, distance: int) -> DataFrame:
    """Return each message in `path` along with its ancestor `distance` levels up, if one exists."""
    current = F.struct("message_id", "position")
    ancestor = F.struct(
        F.col("above").alias("message_id"),
        (F.col("position") - distance).alias("position"),
    )
    entries = F.when(F.col("above").isNull(), F.array(current)).otherwise(
        F.array(current, ancestor)
    )
    return path.join(pointers, _MESSAGE_KEY, "left").select(
        "conv_id", F.inline(entries), "branch", "branch_score"
    )
