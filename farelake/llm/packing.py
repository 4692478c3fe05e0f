"""Pack documents into training sequences, using minimum bin slack packing to minimize padding.

Pieces of equal length are interchangeable, so the packing plan is computed from the corpus's length histogram.
The histogram has at most one entry per possible length, regardless of corpus size, and allows any pieces to be
packed together. Each piece is then assigned a position from its rank by length. Ranks are computed over range
partitions, which spreads frequent lengths across many tasks and avoids skew.

See Gupta and Ho (1999), and Fleszar and Hindi (2002) for starting each bin with the longest piece.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.support.keys import KeyedTable
from farelake.llm.support.tasks import materialize_to_scratch
from farelake.llm.tokenizing import TOKEN_ID_DTYPE
from farelake.operators.joins import join_lookup
from farelake.operators.ordered import rank_within_group
from farelake.runtime.session import create_local_dataframe

_PLAN_SCHEMA = "length long, runs array<struct<end_rank: long, rank: long, sequence_id: long, offset: long, copies: long>>"


def split_into_pieces(tokenized_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Explode ``ids`` into one row per ``piece``, with that piece's ``ids``, ``start`` and ``length``.

    Only documents longer than ``capacity`` are split, and every piece but the last has ``capacity`` tokens.
    Rows with null or empty ``ids`` are dropped.
    """
    n_tokens = F.length("ids").cast("long") / TOKEN_ID_DTYPE.itemsize
    first_byte = (F.col("start") * TOKEN_ID_DTYPE.itemsize + 1).cast("int")
    return (
        tokenized_df.filter(n_tokens > 0)
        .withColumn(
            "piece",
            F.explode(
                F.sequence(F.lit(0), F.ceil(n_tokens / capacity).cast("int") - 1)
            ),
        )
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn(
            "ids", F.substring("ids", first_byte, capacity * TOKEN_ID_DTYPE.itemsize)
        )
        .withColumn("length", n_tokens.cast("long"))
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces of equal length are assigned in ``doc_id`` and ``piece`` order, null ids first. Duplicate rows are
    packed like any others. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``.
    """
    keyed = KeyedTable.numbered(pieces_df)
    lengths_df = keyed.select(
        length=F.col("length").cast("long"),
        doc_id=F.col("doc_id"),
        piece=F.col("piece"),
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan_df = create_local_dataframe(
        pieces_df.sparkSession, _runs_by_length(histogram, capacity), _PLAN_SCHEMA
    )

    ranked_df = materialize_to_scratch(
        rank_within_group(lengths_df, [], ["length", "doc_id", "piece", "key"], "rank")
    )
    matching_run = F.filter("runs", lambda run: run["end_rank"] > F.col("rank"))[0]
    assignments_df = (
        join_lookup(ranked_df.select("key", "length", "rank"), plan_df, ["length"])
        .withColumn("run", matching_run)
        .withColumn("place", F.col("rank") - F.col("run.rank"))
        .selectExpr(
            "key",
            "run.sequence_id + place div run.copies AS sequence_id",
            "run.offset + place % run.copies * length AS offset",
        )
    )
    return keyed.attach(assignments_df)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield length combinations and the number of bins each one fills, until the histogram is exhausted.

    Each bin gets the longest remaining piece plus the combination that best fills the remaining capacity.
    Removing pieces cannot produce a better fit, so the combination is reused as often as the counts allow.
    """
    remaining = Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        combination[longest] += 1
        n_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= n_bins * copies
            if not remaining[length]:
                lengths.remove(length)
        yield combination, n_bins


def _solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Solve bounded subset sum with a bitset, where bit ``s`` is set if some subset of pieces sums to ``s``.

    Long pieces are tried first, which saves the short ones for the bins that need them.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        # Binary decomposition: groups of 1, 2, 4, ... copies can represent any count.
        available = min(counts[length], capacity // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((length, group_size, reachable))
            reachable = (reachable | reachable << length * group_size) & capacity_mask
            available = available - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            combination[length] += group_size
            total -= length * group_size
    return combination


def _runs_by_length(histogram: Mapping[int, int], capacity: int) -> list[dict]:
    """Map each length's rank ranges to sequences, with ``copies`` pieces per sequence starting at ``offset``."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    runs, sequence_id = defaultdict(list), 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            run = {
                "rank": next_rank[length],
                "sequence_id": sequence_id,
                "offset": offset,
                "copies": copies,
            }
            next_rank[length] += n_bins * copies
            runs[length].append(run | {"end_rank": next_rank[length]})
            offset += length * copies
        sequence_id += n_bins
    return [
        {"length": length, "runs": length_runs} for length, length_runs in runs.items()
    ]
