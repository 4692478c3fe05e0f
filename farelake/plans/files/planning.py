"""Plan and simulate the compaction of each folder from file sizes alone.

A pass processes a folder's files in path order. Files within the size band are kept, large files are split in
half, and small files are merged in pairs, adjacent or not. A pair is emitted at the position of its second file,
and an unpaired small file is emitted last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.sizes import DEFAULT_BAND, SizeBand
from farelake.operators.joins import join_lookup
from farelake.operators.ordered import rank_within_group, add_running_sums
from farelake.operators.unions import union_all
from farelake.runtime.scratch import materialize, materialize_with_count

# Maximum number of files collected into a single row, which amounts to a few MiB of paths and sizes.
MAX_SIZES_PER_ROW = 2**14


def plan_compaction_pass(files: DataFrame, band: SizeBand = DEFAULT_BAND) -> DataFrame:
    """Plan one pass from ``file_path`` and ``size_bytes``, returning one row per output, numbered as emitted.

    Each ``folder`` is planned independently. Output numbers are derived from two running
    sums, so no folder has to be processed by a single task. ``half`` is 1 for the second output of a split.
    """
    size = F.col("size_bytes")
    classified_files = files.select(
        "folder",
        "file_path",
        size,
        band.is_small(size).cast("int").alias("small"),
        F.when(band.is_large(size), 2)
        .when(band.is_small(size), 0)
        .otherwise(1)
        .alias("outputs"),
    )
    running_counts = add_running_sums(
        classified_files, ["folder"], ["file_path"], ["small", "outputs"]
    )

    keep_or_split_outputs = (
        running_counts.filter("small = 0")
        .selectExpr("*", "explode(sequence(0, outputs - 1)) AS half")
        .selectExpr(
            "folder",
            "outputs_before + small_before div 2 + half AS out_no",
            "if(outputs = 1, 'keep', 'split') AS action",
            "file_path AS first_source",
            "CAST(NULL AS string) AS second_source",
            "size_bytes div outputs + half * (size_bytes % 2) AS planned_bytes",
            "half",
        )
    )
    merge_outputs = (
        running_counts.filter("small = 1")
        .groupBy("folder", F.expr("small_before div 2 AS pair"))
        .agg(
            F.expr(
                "if(count(*) = 2, max(outputs_before), max(outputs_total)) AS other_outputs"
            ),
            F.expr("if(count(*) = 2, 'merge', 'leftover') AS action"),
            F.expr("min(file_path) AS first_source"),
            F.expr("if(count(*) = 2, max(file_path), NULL) AS second_source"),
            F.expr("sum(size_bytes) AS planned_bytes"),
        )
        .withColumns({"out_no": F.expr("other_outputs + pair"), "half": F.lit(0)})
    )
    return keep_or_split_outputs.union(
        merge_outputs.select(keep_or_split_outputs.columns)
    )


def simulate_compaction(
    files: DataFrame,
    band: SizeBand = DEFAULT_BAND,
    max_sizes_per_row: int = MAX_SIZES_PER_ROW,
) -> DataFrame:
    """Return each folder's pass count and file statistics once no file is large and at most one is small.

    Halves of a large file are never small and a merged pair is never large, so splits and merges
    can be simulated independently.
    """
    if band.max_bytes < 2 * band.min_bytes:
        raise ValueError(
            "passes need not settle unless the band's upper bound is at least twice the lower"
        )
    size = F.col("size_bytes")
    small_files = files.filter(band.is_small(size)).select("folder", "file_path", size)
    results = (
        files.select(
            "folder", F.lit(1).alias("files_before"), size.alias("total_bytes")
        )
        .unionByName(
            _simulate_splits(files.filter(~band.is_small(size)), band),
            allowMissingColumns=True,
        )
        .unionByName(
            _simulate_merges(small_files, band, max_sizes_per_row),
            allowMissingColumns=True,
        )
    )
    return results.groupBy("folder").agg(
        F.max("passes").alias("passes"),
        F.sum("files_before").alias("files_before"),
        F.sum("files").alias("files_after"),
        F.min(size).alias("smallest_bytes"),
        F.max(size).alias("largest_bytes"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def _simulate_splits(files: DataFrame, band: SizeBand) -> DataFrame:
    """Compute the final ``size_bytes`` and the number of ``files`` and ``passes`` for files that are not small.

    Halving a file ``depth`` times yields at most two sizes, one byte apart. At the first depth where
    the smaller size fits the band, the larger either fits too or needs one more split.
    """
    limit = band.max_bytes
    return (
        files.selectExpr(
            "*",
            f"if(size_bytes > {limit}, length(bin(size_bytes div {limit + 1})), 0) AS depth",
        )
        .selectExpr(
            "*",
            "shiftleft(1L, depth) AS pieces",
            "shiftright(size_bytes, depth) AS lesser",
        )
        .selectExpr(
            "folder",
            "depth",
            "stack(2, lesser, pieces - size_bytes % pieces, lesser + 1, size_bytes % pieces) AS (piece, files)",
        )
        .filter("files > 0")
        .selectExpr(
            "folder",
            f"explode(if(piece > {limit}, array(piece div 2, piece - piece div 2), array(piece))) AS size_bytes",
            "files",
            f"depth + int(piece > {limit}) AS passes",
        )
    )


def _simulate_merges(
    files: DataFrame, band: SizeBand, max_sizes_per_row: int
) -> DataFrame:
    """Compute the final ``size_bytes`` and the number of ``files`` and ``passes`` for small files.

    Folders with more than ``max_sizes_per_row`` small files run distributed passes until their sizes fit in one row.
    """
    results = []
    passes = 0
    while True:
        large_folders, large_folder_count = materialize_with_count(
            files.groupBy("folder")
            .count()
            .filter(F.col("count") > max_sizes_per_row)
            .select("folder")
        )
        collectable_files = (
            join_lookup(files, large_folders, ["folder"], "anti")
            if large_folder_count
            else files
        )
        results.append(_merge_size_arrays(collectable_files, band, passes))
        if not large_folder_count:
            return union_all(results)

        passes += 1
        ranked = rank_within_group(
            join_lookup(files, large_folders, ["folder"], "semi"),
            ["folder"],
            ["file_path"],
            "place",
        )
        merged = materialize(
            ranked.groupBy("folder", F.expr("place div 2 AS pair"))
            .agg(
                F.min("file_path").alias("file_path"),
                F.sum("size_bytes").alias("size_bytes"),
            )
            .drop("pair")
        )
        is_small = band.is_small(F.col("size_bytes"))
        in_band_files = merged.filter(~is_small)
        results.append(
            in_band_files.selectExpr(
                "folder", "size_bytes", "1L AS files", f"{passes} AS passes"
            )
        )
        files = merged.filter(is_small)


def _merge_size_arrays(
    small_files: DataFrame, band: SizeBand, prior_passes: int
) -> DataFrame:
    """Run all remaining passes on each folder's array of sizes. Every pass at least halves the array."""

    def merge_pairs(state: Column, _: Column) -> Column:
        pending = state.waiting
        pair_starts = F.sequence(F.lit(0), F.size(pending) - 1, F.lit(2))
        pair_sizes = F.transform(
            pair_starts,
            lambda i: F.get(pending, i) + F.coalesce(F.get(pending, i + 1), F.lit(0)),
        )
        next_state = F.struct(
            F.filter(pair_sizes, band.is_small).alias("waiting"),
            F.concat(
                state.done, F.filter(pair_sizes, lambda size: ~band.is_small(size))
            ).alias("done"),
            (state.passes + 1).alias("passes"),
        )
        return F.when(F.size(pending) > 1, next_state).otherwise(state)

    sizes_in_path_order = F.sort_array(
        F.collect_list(F.struct("file_path", "size_bytes"))
    ).size_bytes
    initial_state = F.expr(
        f"struct(sizes AS waiting, CAST(array() AS array<bigint>) AS done, {prior_passes} AS passes)"
    )
    pass_numbers = F.expr("sequence(1, length(bin(size(sizes))))")
    return (
        small_files.groupBy("folder")
        .agg(sizes_in_path_order.alias("sizes"))
        .select(
            "folder", F.aggregate(pass_numbers, initial_state, merge_pairs).alias("end")
        )
        .selectExpr(
            "folder",
            "explode(concat(end.done, end.waiting)) AS size_bytes",
            "1L AS files",
            "end.passes",
        )
    )
