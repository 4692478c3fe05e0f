"""Tests for file listing, compaction planning and rewriting Parquet folders on disk."""

import random
from collections import defaultdict
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.errors import NotConvergedError, VerificationError
from farelake.functions.sizes import DEFAULT_BAND, GIB, MIB, SizeBand
from farelake.plain_sql import get_statement
from farelake.plans.files import compaction, regrouping
from farelake.plans.files.compaction import compact_folder
from farelake.plans.files.inventory import build_manifest
from farelake.plans.files.planning import simulate_compaction, plan_compaction_pass
from farelake.plans.files.queries import compact_until_stable, resize_files_to_band
from farelake.plans.files.refiling import repartition_by_pickup_month
from farelake.plans.files.regrouping import compact_rows
from farelake.plans.files.resizing import resize_folder
from farelake.runtime.filesystem import Location
from farelake.sources.listing import list_files
from farelake.sources.parquet_folder import FILE_COLUMN, POSITION_COLUMN
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    get_file_stats,
    collect_rows,
    stopped_after_moves,
    make_stored_trips_df,
    make_df,
    make_trip,
)

FILES_SCHEMA = "folder string, file_path string, size_bytes long"
SMALL_BAND = SizeBand(10_000, 20_000)


def write_numbers(path, numbers):
    """Write the numbers to an uncompressed Parquet file, using about eight bytes per value."""
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.table({"n": pa.array(numbers, pa.int64())})
    pq.write_table(
        table, path, row_group_size=1700, compression="none", use_dictionary=False
    )


def read_parquet_values(folder):
    return {
        path.name: pq.read_table(path)["n"].to_pylist()
        for path in sorted(folder.glob("*.parquet"))
    }


def read_compaction_outputs(folder):
    """Return the values in each file, grouped by compaction output name."""
    return {
        path.name.removeprefix("out_name="): list(read_parquet_values(path).values())
        for path in folder.glob("out_name=*")
    }


def expected_forecast(files, band):
    sizes_by_folder = defaultdict(list)
    for folder, _, size in sorted(files):
        sizes_by_folder[folder].append(size)
    for folder, sizes in sizes_by_folder.items():
        passes, final_sizes = brute_force.compaction_passes(sizes, band)
        yield folder, passes, len(sizes), len(final_sizes), min(final_sizes), max(
            final_sizes
        ), sum(final_sizes)


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "source"
    files = {
        "a b%20é": [1, 2],
        "b": range(2000),
        "c": range(5001),
        "d": [3],
        "e": [],
        "f": [],
        "g": [4],
    }
    for name, numbers in files.items():
        write_numbers(folder / f"{name}.parquet", numbers)
    for ignored in ("archive/old.parquet", "h.PARQUET", "i.parquet._COPYING_"):
        write_numbers(folder / ignored, [-1])
    return folder


def test_compaction_plan_numbers_outputs_in_emission_order(spark):
    sizes = {
        "a": 50,
        "b": 128,
        "c": 300,
        "d": 60,
        "e": 256,
        "f": 600,
        "g": 127,
        "h": 100,
        "i": 10,
    }
    plan = plan_compaction_pass(
        make_df(
            spark,
            FILES_SCHEMA,
            [("/", name, size * MIB) for name, size in sizes.items()],
        )
    )
    outputs = sorted(
        collect_rows(plan, "out_no", "action", "first_source", "second_source")
    )
    assert [" ".join(filter(None, output[1:])) for output in outputs] == [
        *("keep b", "split c", "split c", "merge a d", "keep e"),
        *("split f", "split f", "merge g h", "leftover i"),
    ]


@pytest.mark.parametrize("sizes_per_row", [40, 10_000])
def test_compaction_simulation_matches_brute_force(spark, sizes_per_row):
    rng, band = random.Random(1), SizeBand(100, 200)
    files = [
        ("hot", f"{n:04d}", rng.choice([0, 0, 1, 5, 5, 30, 99, 150]))
        for n in range(501)
    ]
    files += [
        (f"single {size}", "f", size)
        for size in [*range(0, 1700, 3), 200, 400, 401, 402, 800, 803, 804]
    ]
    files += [
        (f"mixed {n % 40}", str(n), int(rng.expovariate(1 / 70))) for n in range(600)
    ]
    result = simulate_compaction(
        make_df(spark, FILES_SCHEMA, files), band, sizes_per_row
    )
    assert_same_rows(result, expected_forecast(files, band))


def test_compact_until_stable_matches_brute_force_on_lake_files(spark, data_dir):
    files = connect_duckdb(data_dir).sql(
        f"SELECT folder, file_path, size_bytes FROM ({get_statement('lake_parquet_files')})"
    )
    assert_same_rows(
        compact_until_stable(spark, data_dir),
        expected_forecast(files.fetchall(), DEFAULT_BAND),
    )


def test_build_manifest_does_not_read_file_contents(spark, tmp_path):
    # The .parquet files contain dummy bytes, not valid Parquet data.
    sizes = {
        "part_2024_01 a+b%20é.parquet": MIB,
        "sub/empty.parquet": 0,
        "notes.txt": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    assert_same_rows(
        build_manifest(list_files(spark, str(tmp_path))).drop("file_path", "file_name"),
        [
            (str(tmp_path), "part_2024_01 a+b%20é", date(2024, 1, 1), 1.0, "small"),
            (f"{tmp_path}/sub", "empty", None, 0.0, "small"),
        ],
    )
    assert list_files(spark, str(tmp_path / "missing")).isEmpty()


def test_listing_includes_hidden_files_and_matches_folder_size(spark, tmp_path):
    names = [
        "a.parquet",
        "_b.parquet",
        ".c.parquet",
        ".a.parquet.crc",
        "_old/x/e.parquet",
        "d.parquet._COPYING_",
    ]
    for size, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    listing = list_files(spark, str(tmp_path)).dropna()
    assert_same_rows(
        listing.drop("modified_at"),
        [(f"{tmp_path}/{name}", size) for size, name in enumerate(names)],
    )
    assert Location(spark, str(tmp_path)).size_bytes() == sum(range(len(names)))


@pytest.mark.parametrize("moves", [0, 99])
def test_compaction_redistributes_rows_and_is_idempotent(
    spark, source, tmp_path, moves
):
    stats_before = get_file_stats(source)
    target = tmp_path / "target"
    with stopped_after_moves(moves):
        compact_folder(spark, str(source), str(target), SizeBand(10_000, 21_000))
    report = compact_folder(spark, str(source), str(target), SizeBand(10_000, 21_000))

    outputs = [
        row[1:]
        for row in sorted(collect_rows(report, "out_name", "action", "row_count"))
    ]
    assert outputs == [
        ("keep", 2000),
        ("split", 2500),
        ("split", 2501),
        ("merge", 3),
        ("merge", 0),
        ("leftover", 1),
    ]
    assert read_compaction_outputs(target) == {
        "part_0000.parquet": [list(range(2000))],
        "part_0001.parquet": [list(range(2500))],
        "part_0002.parquet": [list(range(2500, 5001))],
        "part_0003.parquet": [[1, 2, 3]],
        "part_0004.parquet": [[]],
        "part_0005.parquet": [[4]],
    }
    assert (target / "out_name=part_0000.parquet/b.parquet").read_bytes() == (
        source / "b.parquet"
    ).read_bytes()
    [merged_path] = target.glob("out_name=part_0003.parquet/*")
    assert (
        pq.ParquetFile(merged_path).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )
    assert spark.read.parquet(str(target)).count() == 7005
    assert get_file_stats(source) == stats_before


def test_compaction_splits_each_half_of_large_file_across_tasks(spark, tmp_path):
    write_numbers(tmp_path / "source/giant.parquet", range(9001))
    report = compact_folder(
        spark, str(tmp_path / "source"), str(tmp_path / "target"), SMALL_BAND
    )
    assert sorted(collect_rows(report, "out_no", "row_count")) == [(0, 4500), (1, 4501)]
    assert read_compaction_outputs(tmp_path / "target") == {
        "part_0000.parquet": [list(range(2250)), list(range(2250, 4500))],
        "part_0001.parquet": [list(range(4500, 6750)), list(range(6750, 9001))],
    }


def test_compact_rows_outputs_match_reported_row_counts(spark, tmp_path, as_if_large):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [("", "giant", 5 * GIB), ("", "healthy", 200 * MIB), ("", "hollow", 200 * MIB)],
    )
    rows = [(name, n, 1.0) for name in ("giant", "healthy") for n in range(101)]
    indexed_df = make_df(
        spark, f"{FILE_COLUMN} string, {POSITION_COLUMN} long, tip_amount double", rows
    )
    report = sorted(
        collect_rows(
            compact_rows(files_df, indexed_df, str(tmp_path / "target")),
            "out_name",
            "row_count",
        )
    )
    assert [count for _, count in report] == [50, 51, 101, 0]
    outputs = [
        spark.read.parquet(f"{tmp_path}/target/out_name={name}") for name, _ in report
    ]
    assert [output.count() for output in outputs] == [50, 51, 101, 0]
    assert [len(output.inputFiles()) > 1 for output in outputs] == [
        True,
        True,
        False,
        False,
    ]


def test_compaction_rejects_only_incompatible_or_corrupt_files(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    for name, columns in zip(
        "abcd",
        [{"n": [1]}, {"n": ["text"]}, {"n": [2], "x": [2]}, {"n": [3], "x": [3]}],
    ):
        pq.write_table(pa.table(columns), source / f"{name}.parquet")
    # Intentionally corrupt file.
    (source / "e.parquet").write_bytes(b"x" * 30_000)

    report = compact_folder(spark, str(source), str(target), SMALL_BAND)

    outputs = sorted(
        collect_rows(report, "out_no", "action", "row_count", "column_count", "reason")
    )
    expected = [
        (0, "refused", 1, 1),
        (1, "refused", 1, 1),
        (2, "merge", 2, 2),
        (3, "refused", None, None),
    ]
    assert [output[:4] for output in outputs] == expected
    assert (
        "schemas differ" in outputs[0][4]
        and "e.parquet cannot be read" in outputs[3][4]
    )
    for name in ("a.parquet", "b.parquet", "e.parquet"):
        assert (
            next(target.glob(f"*/{name}")).read_bytes() == (source / name).read_bytes()
        )


def test_compaction_preserves_partitions_and_edge_case_columns_across_two_passes(
    spark, tmp_path
):
    tags = pa.array([[("a", 1)]], pa.map_(pa.string(), pa.int64()))
    historical_timestamp = datetime(1600, 1, 1, tzinfo=UTC)
    for n, partition in enumerate([1, 1, 1, 2]):
        (tmp_path / f"source/part={partition}").mkdir(parents=True, exist_ok=True)
        table = pa.table(
            {
                "n": [n],
                "fee.net": pa.array([None], pa.string()),
                "tags": tags,
                "at": [historical_timestamp],
            }
        )
        pq.write_table(
            table,
            tmp_path / f"source/part={partition}/{n}.parquet",
            use_deprecated_int96_timestamps=True,
        )
    compact_folder(spark, str(tmp_path / "source"), str(tmp_path / "once"))
    report = compact_folder(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert sorted(collect_rows(report, "folder", "action")) == [
        ("part=1", "merge"),
        ("part=2", "leftover"),
    ]
    original_df, compacted_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("source", "twice")
    )
    assert_same_rows(compacted_df.drop("out_name"), original_df)


def test_outputs_with_missing_rows_are_not_published(
    spark, source, tmp_path, monkeypatch
):
    original_jobs = compaction._jobs
    original_routed = regrouping._routed
    monkeypatch.setattr(
        compaction,
        "_jobs",
        lambda outputs, band: original_jobs(
            outputs.filter("action != 'leftover'"), band
        ),
    )
    monkeypatch.setattr(
        regrouping,
        "_routed",
        lambda *args: original_routed(*args).filter("tip_amount > 1"),
    )
    indexed_df = make_df(
        spark,
        f"{FILE_COLUMN} string, {POSITION_COLUMN} long, tip_amount double",
        [("a", 1, 1.0), ("a", 2, 2.0)],
    )
    with pytest.raises(VerificationError):
        compact_folder(spark, str(source), str(tmp_path / "target"))
    with pytest.raises(VerificationError):
        compact_rows(
            make_df(spark, FILES_SCHEMA, [("", "a", 1)]),
            indexed_df,
            str(tmp_path / "target"),
        )
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize("job", [compact_folder, resize_folder])
def test_empty_folder_produces_no_output(spark, tmp_path, job):
    (tmp_path / "source").mkdir()
    assert job(spark, str(tmp_path / "source"), str(tmp_path / "target")).isEmpty()
    assert read_parquet_values(tmp_path / "target") == {}


def test_resize_repeats_until_file_sizes_are_within_band(spark, tmp_path):
    rng = random.Random(2)
    files = {
        "noise": [rng.getrandbits(62) for _ in range(12_000)],
        "copies": [7] * 12_000,
    }
    files |= {f"tiny{n}": [n] for n in range(9)}
    for name, numbers in files.items():
        write_numbers(tmp_path / f"source/{name}.parquet", numbers)
    target = tmp_path / "target"

    report = resize_folder(spark, str(tmp_path / "source"), str(target), SMALL_BAND)

    sizes = {path.name: path.stat().st_size for path in target.glob("*.parquet")}
    assert dict(collect_rows(report, "file_name", "size_bytes")) == sizes
    assert all(10_000 <= size <= 20_000 for size in sorted(sizes.values())[1:])
    assert max(collect_rows(report, "pass_no")) > (1,)
    assert sorted(sum(read_parquet_values(target).values(), [])) == sorted(
        sum(files.values(), [])
    )


def test_resize_copies_files_within_band_and_rewrites_the_rest(spark, tmp_path):
    for name, count in {"a": 1500, "b": 2000, "c": 2200, "d": 5, "e": 6}.items():
        write_numbers(tmp_path / f"source/{name}.parquet", range(count))
    report = resize_folder(
        spark, str(tmp_path / "source"), str(tmp_path / "target"), SMALL_BAND
    )
    assert sorted(collect_rows(report, "pass_no", "row_count")) == [
        (0, 1500),
        (0, 2000),
        (0, 2200),
        (1, 11),
    ]
    in_band_contents = {
        path.read_bytes() for path in tmp_path.glob("source/[abc].parquet")
    }
    assert in_band_contents < {path.read_bytes() for path in tmp_path.glob("target/*")}


def test_resize_raises_on_unsatisfiable_size_band(spark, tmp_path):
    write_numbers(tmp_path / "source/a.parquet", [1, 2])
    with pytest.raises(NotConvergedError):
        resize_folder(
            spark, str(tmp_path / "source"), str(tmp_path / "target"), SizeBand(10, 20)
        )


def test_sample_store_resizes_to_single_file(spark, sample_dir):
    [(trip_count,)] = (
        connect_duckdb(sample_dir).sql("SELECT count(*) FROM stored_trips").fetchall()
    )
    assert collect_rows(
        resize_files_to_band(spark, sample_dir), "size_class", "row_count"
    ) == [("small", trip_count)]


def test_repartition_by_pickup_month_overwrites_output_with_readable_partitions(
    spark, tmp_path
):
    target = tmp_path / "by-month"
    repartition_by_pickup_month(
        make_stored_trips_df(
            spark, [make_trip(), make_trip(pickup=datetime(2009, 1, 1))]
        ),
        str(target),
    )
    report = repartition_by_pickup_month(
        make_stored_trips_df(
            spark, [make_trip(), make_trip(), make_trip(pickup=datetime(2024, 5, 1))]
        ),
        str(target),
    )
    assert_same_rows(collect_rows(report, "months_late", "trips"), [(0, 2), (-2, 1)])
    assert spark.read.parquet(str(target / "pickup_month=2024-03-01")).count() == 2
