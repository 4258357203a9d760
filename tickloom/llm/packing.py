"""Bin-pack pieces into training sequences, trying exact fits first and falling back to best fit.

Pieces of equal length are interchangeable, so the plan is built from a length histogram with at most `capacity`
entries, regardless of corpus size. The plan is a list of layouts with repeat counts. Spark then numbers the
pieces of each length, and that row number determines each piece's sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.numbering import with_row_numbers
from tickloom.sources.storage import materialize

MAX_CAPACITY = 2**16
Layout = tuple[int, ...]


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`, as returned by `tokenize_documents`.

    No sequence exceeds `capacity`, and its pieces are contiguous from offset 0. Every row gets its own position,
    including duplicates and rows with a null id. Empty input returns an empty DataFrame. A null or out-of-range length
    raises ValueError. Existing `sequence_id` and `offset` columns are replaced and all others are preserved.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = dict(
        pieces.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    # Each layout exhausts a length, so the number of ranges depends on the capacity, not the corpus size.
    ranges = pieces.sparkSession.createDataFrame(
        list(_iter_placement_ranges(plan_layouts(counts, capacity))),
        "length long, first_piece long, end_piece long, per_sequence long, first_sequence long, first_offset long",
    )
    numbered = with_row_numbers(pieces, "length", ("doc_id", "piece"), "sequence_id")
    numbered = numbered.select(
        F.struct("*").alias("row"), F.col("sequence_id").alias("number")
    )
    in_range = (F.col("row.length") == ranges.length) & F.col("number").between(
        ranges.first_piece, ranges.end_piece - 1
    )
    index_in_range = F.col("number") - ranges.first_piece
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            ranges.first_sequence
            + F.call_function("div", index_in_range, ranges.per_sequence),
        )
        .withField(
            "offset",
            ranges.first_offset + index_in_range % ranges.per_sequence * ranges.length,
        )
    )
    return (
        numbered.join(F.broadcast(ranges), in_range)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with `input_ids`, plus its pieces' `doc_ids` and `offsets` for the attention mask."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[tuple[Layout, int]]:
    """Return (layout, repeat count) pairs that pack exactly `counts[length]` pieces of each length.

    Each sequence starts with the longest remaining piece, followed by up to three pieces that fill it exactly. If there
    is no exact fit, the best-fitting piece is added and the search repeats. Exact fits can exhaust short pieces and
    leave only long ones, so a second plan starts each sequence with two pieces; the plan with fewer sequences is used.
    """
    plans = [
        list(_generate_layouts(counts, capacity, n_initial_pieces))
        for n_initial_pieces in (1, 2)
    ]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _generate_layouts(
    counts: Mapping[int, int], capacity: int, n_initial_pieces: int
) -> Iterator[tuple[Layout, int]]:
    inventory = _PieceInventory(counts)
    for max_length in sorted(counts, reverse=True):
        while inventory.copies_of((max_length,)):
            layout = _fill_layout(inventory, max_length, capacity, n_initial_pieces)
            yield layout, inventory.take_all(layout)


class _PieceInventory:
    """Counts of unassigned pieces, with a hash index from (number of pieces, total length) to matching combinations.

    Counts only decrease, so an exhausted combination never needs rechecking: each index entry caches its current
    combination and an iterator over the remaining ones.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(counts)
        self._index: dict[tuple[int, int], tuple[Layout | None, Iterator[Layout]]] = {}

    def copies_of(self, layout: Layout) -> int:
        return min(
            self.counts[length] // layout.count(length) for length in set(layout)
        )

    def take_all(self, layout: Layout) -> int:
        repeats = self.copies_of(layout)
        for length in layout:
            self.counts[length] -= repeats
        return repeats

    def complement(self, prefix: Layout, n_pieces: int, gap: int) -> Layout | None:
        """Return `n_pieces` lengths that sum to `gap` and are available in addition to those in `prefix`, or None."""
        match, candidates = self._index.get((n_pieces, gap)) or (
            (),
            self._combinations(n_pieces, gap),
        )
        while match is not None and not (match and self.copies_of(match)):
            match = next(candidates, None)
        self._index[n_pieces, gap] = match, candidates
        if match is None or self.copies_of(prefix + match):
            return match
        return next(
            (
                other
                for other in self._combinations(n_pieces, gap)
                if self.copies_of(prefix + other)
            ),
            None,
        )

    def _combinations(self, n_pieces: int, total: int) -> Iterator[Layout]:
        """Yield available combinations, most balanced first, to save short pieces for gaps that nothing else fills."""
        if n_pieces == 1:
            if self.counts.get(total):
                yield (total,)
            return
        for min_length in range(total // n_pieces, 0, -1):
            if self.counts.get(min_length) and self.complement(
                (), n_pieces - 1, total - min_length
            ):
                for rest in self._combinations(n_pieces - 1, total - min_length):
                    if rest[-1] < min_length or not self.counts[min_length]:
                        break
                    yield (*rest, min_length)


def _fill_layout(
    inventory: _PieceInventory, max_length: int, capacity: int, n_initial_pieces: int
) -> Layout:
    layout, gap = (max_length,), capacity - max_length
    while gap:
        piece_counts = (
            range(-(-gap // max_length), 4) if len(layout) >= n_initial_pieces else ()
        )
        for n_pieces in piece_counts:
            if exact_fit := inventory.complement(layout, n_pieces, gap):
                return layout + exact_fit
        candidates = range(min(gap, layout[-1]), 0, -1)
        best_fit = next(
            (
                length
                for length in candidates
                if inventory.counts[length] > layout.count(length)
            ),
            None,
        )
        if best_fit is None:
            break
        layout, gap = (*layout, best_fit), gap - best_fit
    return layout


def _iter_placement_ranges(
    plan: list[tuple[Layout, int]],
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For each length in each layout, yield its range of piece numbers and their starting sequence and offset."""
    n_assigned, first_sequence = Counter(), 0
    for layout, repeats in plan:
        offset = 0
        for length, count in Counter(layout).items():
            yield length, n_assigned[length], n_assigned[
                length
            ] + count * repeats, count, first_sequence, offset
            n_assigned[length] += count * repeats
            offset += count * length
        first_sequence += repeats
