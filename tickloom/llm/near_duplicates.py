"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Identical shingle sets are first deduplicated to one node. Each tree then sorts the nodes by MinHash signature. A node's
region is its shortest signature prefix shared by at most `region_size` nodes, so the depth adapts to the density of
that part of the tree. Its neighbours in the region, which share the longest prefixes with it, are its candidates. In
each oversized prefix bucket above that region, it is also compared with the bucket's most central node. Even a group
of a million duplicates therefore needs only a linear number of comparisons, and is never collected in one task. The
remaining pairs in oversized buckets are resolved exactly by `crowds`. A link is missed only if its two sets share no
root (7 pairs in a million at 85% similarity), or if their sketches differ by five standard deviations.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.crowds import Store, remaining_links
from tickloom.llm.shingles import PATH_DIGITS, is_similar, sketch
from tickloom.operators.components import merge_labels
from tickloom.sources.storage import materialize, scratch_tables


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    n_trees: int = 16,
    region_size: int = 32,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    Documents are linked if the Jaccard similarity of their `width`-word shingle sets is at least `percent`; each link
    is verified on the full sets. `component_id` is the smallest id in the connected component, and that document is
    `kept`.

    A null text or one without words has an empty set and no links. Long texts are not truncated. Rows that share
    an id are one document, linked through any of their texts. A row with a null id has no links and a null
    `component_id`, and is kept. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select("doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            texts.select("doc_id", sketch("text", width, n_trees).alias("s")).select(
                "doc_id", "s.*"
            )
        )
        linkable = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        duplicates = store(_find_duplicate_sets(linkable, store))
        nodes = linkable.join(
            _hint_shuffle_hash(duplicates), ["doc_id", "digest"], "anti"
        ).withColumnRenamed("doc_id", "node")

        prefixes = store(_find_shared_prefixes(nodes, region_size, store))
        profiles = store(_build_node_profiles(linkable, prefixes, duplicates))
        pairs = _pair_within_regions(prefixes, region_size).union(
            _pair_with_centres(prefixes, profiles, region_size, store)
        )
        candidates = store(_plausible(pairs, profiles, percent))

        oversized = prefixes.filter(
            (F.col("depth") == 0) & (F.col("size") > region_size)
        ).select("root", "node")
        node_ids = (
            candidates.select(F.explode(F.array("node", "partner")))
            .union(oversized.select("node"))
            .distinct()
        )
        node_texts = store(
            texts.toDF("node", "text").join(
                _hint_shuffle_hash(node_ids.toDF("node")), "node", "semi"
            )
        )

        def verify_pairs(unverified: DataFrame) -> DataFrame:
            pair_texts = unverified.join(
                node_texts.toDF("partner", "other_text"), "partner"
            ).join(node_texts, "node")
            return pair_texts.filter(
                is_similar("text", "other_text", width, percent)
            ).select(unverified.columns)

        # Most nodes match their most central candidate. Pairs already connected this way can skip verification.
        top_candidates = candidates.groupBy("node").agg(
            F.max_by("partner", "partner_rank").alias("partner")
        )
        anchors = store(verify_pairs(top_candidates).distinct())
        unmerged_pairs = _with_pair_labels(candidates, anchors).filter(
            F.col("label") != F.col("other")
        )
        links = verify_pairs(unmerged_pairs).union(
            _with_pair_labels(_link_multi_text_ids(duplicates, sketches), anchors)
        )
        members = store(
            merge_labels(
                _assign_initial_labels(sketches, duplicates, anchors),
                links.select("label", "other"),
            )
        )

        oversized = store(
            oversized.join(
                members.withColumnRenamed("doc_id", "node").filter("n_shingles > 0"),
                "node",
            )
        )
        members = merge_labels(
            members, remaining_links(oversized, node_texts, width, percent, store)
        )
        min_ids = members.groupBy("label").agg(F.min("doc_id").alias("first"))
        grouped = members.join(
            store(min_ids.filter(F.col("first") != F.col("label"))), "label", "left"
        )
        component = F.coalesce("first", "label")
        is_kept = component.eqNullSafe(F.col("doc_id"))
        return materialize(
            grouped.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the rows `near_duplicate_groups` keeps, unchanged. For a duplicate id, keep the text that sorts first."""
    dropped_ids = (
        near_duplicate_groups(docs, percent, width)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.join(dropped_ids, "doc_id", "anti")
        .withColumn("nth", row_number)
        .filter(F.col("nth") == 1)
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting. `df` is the smaller side, not broadcast as it grows with the corpus."""
    return df.hint("shuffle_hash")


def _find_duplicate_sets(sketches: DataFrame, store: Store) -> DataFrame:
    """Return `doc_id`, `digest` and `original` for each document with the same shingle set as one with a smaller id.

    Here and below, aggregates are materialized before being joined back, so that Spark can split skewed join keys.
    """
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("size")
    )
    members = sketches.select("doc_id", "digest").join(
        store(groups.filter(F.col("size") > 1)), "digest"
    )
    return members.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "digest", "original"
    )


def _link_multi_text_ids(duplicates: DataFrame, sketches: DataFrame) -> DataFrame:
    """Link each id that has several texts to the original of each text, since such an id connects their groups."""
    repeated_ids = sketches.groupBy("doc_id").count().filter(F.col("count") > 1)
    return (
        duplicates.join(repeated_ids, "doc_id", "semi")
        .select("doc_id", "original")
        .toDF("node", "partner")
    )


def _find_shared_prefixes(
    nodes: DataFrame, region_size: int, store: Store
) -> DataFrame:
    """Return `node`, `root`, `path`, `depth`, `prefix` and bucket `size` for each prefix a node shares with others.

    Longer prefixes are counted only under roots with more than `region_size` nodes.
    """
    signatures = store(nodes.select("node", "roots", "paths"))
    signatures = signatures.select(
        "node", F.inline(F.arrays_zip("roots", "paths")).alias("root", "path")
    )
    root_counts = store(signatures.groupBy("root").count().filter(F.col("count") > 1))
    depths = F.sequence(
        F.lit(0), F.when(F.col("count") > region_size, PATH_DIGITS).otherwise(0)
    )
    prefix_digits = F.call_function(
        "shiftright", F.col("path"), 8 * (PATH_DIGITS - F.col("depth"))
    )
    collisions = store(signatures.join(_hint_shuffle_hash(root_counts), "root"))
    prefixes = collisions.select(
        "node", "root", "path", F.explode(depths).alias("depth")
    )
    prefixes = prefixes.withColumn("prefix", F.xxhash64("root", "depth", prefix_digits))
    bucket_sizes = (
        prefixes.groupBy("prefix")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return prefixes.join(store(bucket_sizes), "prefix")


def _build_node_profiles(
    sketches: DataFrame, prefixes: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the sketch of each node with shared prefixes or duplicates, and a `rank` based on its collision count."""
    collision_counts = prefixes.select("node", "size").union(
        duplicates.select("original", F.lit(1))
    )
    collision_counts = collision_counts.groupBy("node").agg(
        F.sum("size").alias("company")
    )
    nodes = sketches.withColumnRenamed("doc_id", "node").join(
        _hint_shuffle_hash(collision_counts), "node"
    )
    return nodes.select(
        "node", F.struct("company", "node").alias("rank"), "n_shingles", "paths"
    )


def _pair_within_regions(prefixes: DataFrame, region_size: int) -> DataFrame:
    """Pair each node with the preceding nodes in its region. Buckets still oversized at full depth are salted."""
    eligible = prefixes.filter(
        (F.col("size") <= region_size) | (F.col("depth") == PATH_DIGITS)
    )
    salt = F.pmod(F.xxhash64("node", "root"), F.ceil(F.col("size") / region_size))
    region_key = F.min_by(F.xxhash64("prefix", salt), "depth")
    regions = eligible.groupBy("node", "root", "path").agg(region_key.alias("region"))
    window = (
        Window.partitionBy("region")
        .orderBy("path", "node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    neighbours = regions.select(
        "node", F.collect_list("node").over(window).alias("before")
    )
    return neighbours.select("node", F.explode("before").alias("partner"))


def _pair_with_centres(
    prefixes: DataFrame, profiles: DataFrame, region_size: int, store: Store
) -> DataFrame:
    """Pair each node with the highest-ranked node of every oversized prefix bucket it belongs to."""
    oversized = prefixes.filter(F.col("size") > region_size).select("prefix", "node")
    centres = (
        oversized.join(profiles, "node")
        .groupBy("prefix")
        .agg(F.max("rank")["node"].alias("partner"))
    )
    return oversized.join(store(centres), "prefix").select("node", "partner")


def _plausible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs that pass the size and sketch filters, with the higher-ranked node as `partner`."""
    ordered_pairs = pairs.select(
        F.least("node", "partner").alias("one"),
        F.greatest("node", "partner").alias("two"),
    )
    candidates = ordered_pairs.filter(F.col("one") != F.col("two")).distinct()
    for id_col, alias in (("one", "a"), ("two", "b")):
        candidates = candidates.join(
            profiles.select(F.col("node").alias(id_col), F.struct("*").alias(alias)),
            id_col,
        )
    size_filter = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest(
        "a.n_shingles", "b.n_shingles"
    )
    min_rank = F.least("a.rank", "b.rank")
    max_rank = F.greatest("a.rank", "b.rank")
    return candidates.filter(
        size_filter & _passes_sketch_filter(F.col("a.paths"), F.col("b.paths"), percent)
    ).select(
        min_rank["node"].alias("node"),
        max_rank["node"].alias("partner"),
        max_rank.alias("partner_rank"),
    )


def _passes_sketch_filter(paths: Column, other_paths: Column, percent: int) -> Column:
    """Check that the Hamming distance is at most five standard deviations above the mean for a pair at the threshold.

    Each digit of such a pair is resampled with probability `p_resample`; its differing bit count then has mean 4 and
    mean square 18.
    """
    p_resample = 1 - percent / 100
    n_digits = F.size(paths) * PATH_DIGITS
    distances = F.zip_with(
        paths, other_paths, lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    stddev = math.sqrt(18 * p_resample - (4 * p_resample) ** 2)
    return F.aggregate(
        distances, F.lit(0), lambda acc, x: acc + x
    ) <= 4 * p_resample * n_digits + 5 * stddev * F.sqrt(n_digits)


def _assign_initial_labels(
    sketches: DataFrame, duplicates: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and an initial `label` for every row. Duplicates inherit their original's label."""
    originals = duplicates.groupBy("doc_id").agg(F.min("original").alias("original"))
    rows = sketches.select("doc_id", "n_shingles").join(originals, "doc_id", "left")
    labelled = _with_node_label(
        rows.withColumn("node", F.coalesce("original", "doc_id")),
        "node",
        "label",
        anchors,
    )
    return labelled.select("doc_id", "n_shingles", "label")


def _with_pair_labels(pairs: DataFrame, anchors: DataFrame) -> DataFrame:
    labelled = _with_node_label(
        _with_node_label(pairs, "partner", "other", anchors), "node", "label", anchors
    )
    return labelled.select("node", "partner", "label", "other")


def _with_node_label(
    rows: DataFrame, node_col: str, label: str, anchors: DataFrame
) -> DataFrame:
    """Add the column `label` with the anchor of the node in `node_col`, falling back to the node itself."""
    return rows.join(anchors.toDF(node_col, label), node_col, "left").withColumn(
        label, F.coalesce(label, node_col)
    )
