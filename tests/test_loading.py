"""Tests for loading monthly files into an on-disk store, including crash recovery and reruns."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake import schemas
from farelake.errors import (
    SPARK_ERRORS,
    MissingColumnsError,
    StoreLayoutError,
    UnfinishedChangeError,
)
from farelake.operators.cleaning import clean, conform
from farelake.plans.files.compaction import compact_folder, compact_store
from farelake.plans.loading.corrections import apply_corrections
from farelake.plans.loading.end_to_end import load_and_rank_boroughs
from farelake.plans.loading.ingest import backfill, ingest
from farelake.plans.loading.inspection import (
    inspect_files,
    preview_kept,
    profile_columns,
)
from farelake.plans.tips.totals import TipTotals
from farelake.sources.landing import FolderLandingSource, TableLandingSource
from farelake.sources.store import ListedTripStore, TripStore
from farelake.sources.tables import LISTED_STORE_FOLDER, Tables
from tests.helpers import (
    INF,
    NAN,
    BASE_TIMESTAMP,
    SimulatedCrash,
    assert_same_rows,
    get_file_stats,
    write_landing_file,
    make_raw_trips_df,
    collect_rows,
    stopped_after_moves,
    make_stored_trips_df,
    make_df,
    make_trip,
    write_parquet_file,
)


def month(number):
    return date(2024, number, 1)


def collect_statuses_by_month(outcomes):
    return {
        source_month.month: status
        for source_month, status in collect_rows(outcomes, "source_month", "status")
    }


def collect_tips_by_month(store):
    return [
        (source_month.month, tip)
        for source_month, tip in collect_rows(
            store.trips(), "source_month", "tip_amount"
        )
    ]


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "store"))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


def test_cleaning_drops_only_incomplete_rows_and_is_idempotent(spark):
    complete_trips = [
        make_trip(),
        make_trip(),
        make_trip(tip_amount=-1.0),
        make_trip(trip_distance=INF),
        make_trip(dolocationid=999),
    ]
    incomplete_trips = [
        make_trip(passenger_count=None),
        make_trip(total_amount=NAN),
        make_trip(pulocationid=2**32 + 1),
        make_trip(dropoff=None),
    ]
    cleaned_df = clean(
        make_raw_trips_df(spark, complete_trips + incomplete_trips), carry=["row_id"]
    )
    assert sorted(collect_rows(cleaned_df, "row_id")) == [(1,), (2,), (3,), (4,), (5,)]
    assert cleaned_df.drop("row_id").dtypes == make_df(spark, schemas.TRIPS, []).dtypes
    assert_same_rows(clean(cleaned_df, carry=["row_id"]), cleaned_df)


@pytest.mark.parametrize("step", [conform, clean, preview_kept, profile_columns])
def test_missing_trip_column_raises(spark, step):
    with pytest.raises(MissingColumnsError, match="tip_amount"):
        step(
            make_raw_trips_df(spark, [make_trip()]).drop("tip_amount"), ["source_month"]
        )


def test_inspect_files_previews_rows_before_and_after_column_selection(spark, inbox):
    path = write_landing_file(
        inbox,
        month(1),
        [make_trip(tip_amount=float(n), airport_fee=NAN) for n in range(8)],
    )
    views = inspect_files(spark, str(path))
    assert collect_rows(views.first_rows_kept, "row_no", "tip_amount") == [
        (n + 1, n) for n in range(5)
    ]
    assert (
        "vendorid" in views.first_rows.columns
        and "vendorid" not in views.first_rows_kept.columns
    )
    profile = collect_rows(
        views.profile, "column_name", "data_type", "kept", "row_count", "non_null_count"
    )
    assert {
        ("airport_fee", "double", False, 8, 0),
        ("dolocationid", "bigint", True, 8, 8),
    } < set(profile)


def test_ingest_handles_schema_drift_and_isolates_failures_by_month(
    spark, inbox, store
):
    base_table = pq.read_table(
        write_landing_file(inbox, month(1), [make_trip(), make_trip(tip_amount=None)])
    )
    nanosecond_schema = base_table.schema.set(
        0, pa.field(schemas.PICKUP, pa.timestamp("ns"))
    )
    variants = {
        2: base_table.cast(
            pa.schema([(name, pa.string()) for name in base_table.column_names])
        ),
        3: base_table.rename_columns({"dolocationid": "DOLocationID"}).select(
            list(reversed(range(12)))
        ),
        4: base_table.drop_columns("dolocationid"),
        5: base_table.slice(0, 0),
        6: base_table.slice(1),
        9: base_table.cast(nanosecond_schema),
    }
    for number, variant in variants.items():
        pq.write_table(variant, inbox / f"trips_2024-{number:02d}.parquet")
    # Two intentionally corrupt files: one is not Parquet, the other fails partway through the read.
    (inbox / "trips_2024-07.parquet").write_text("not parquet")
    corrupt_path = write_landing_file(inbox, month(8), [make_trip()])
    corrupt_path.write_bytes(b"PAR1" + b"\xff" * 200 + corrupt_path.read_bytes()[204:])

    outcomes = ingest(
        FolderLandingSource(spark, str(inbox)),
        store,
        [month(number) for number in range(1, 11)],
    )

    written = ("written", 2, 1, 1, 2.0)
    failed = ("failed", None, None, None, None)
    no_rows = ("empty", 0, 0, 0, 0.0)
    all_dropped = ("empty", 1, 0, 1, 0.0)
    expected = [
        written,
        written,
        written,
        failed,
        no_rows,
        all_dropped,
        failed,
        failed,
        written,
        failed,
    ]
    assert (
        collect_rows(
            outcomes, "status", "rows_read", "rows_kept", "rows_dropped", "tip_sum"
        )
        == expected
    )
    reasons = [
        reason
        for (reason,) in collect_rows(outcomes.filter("status = 'failed'"), "reason")
    ]
    assert "dolocationid" in reasons[0] and all(reasons)
    assert_same_rows(
        collect_rows(store.trips(), "source_month", schemas.PICKUP),
        [(month(n), BASE_TIMESTAMP) for n in (1, 2, 3, 9)],
    )
    assert_same_rows(store.ledger(), outcomes)


def test_ingest_writes_snappy_parquet_with_canonical_schema(
    spark, inbox, store, tmp_path
):
    write_landing_file(inbox, month(1), [make_trip()])
    ingest(FolderLandingSource(spark, str(inbox)), store)
    [path] = (tmp_path / "store").glob("source_month=2024-01-01/*.parquet")
    assert spark.read.parquet(str(path)).schema == schemas.TRIPS
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "SNAPPY"


def test_rerun_skips_completed_months_and_retries_the_rest(
    spark, inbox, store, tmp_path
):
    write_parquet_file(
        tmp_path / "store/part_2024_01.parquet",
        [make_trip(tip_amount=9.0)],
        schemas.TRIPS,
    )
    for number, trips in {1: [make_trip()], 2: [make_trip()], 3: []}.items():
        write_landing_file(inbox, month(number), trips)
    assert collect_statuses_by_month(
        ingest(FolderLandingSource(spark, str(inbox)), store)
    ) == {1: "skipped", 2: "written", 3: "empty"}
    write_landing_file(inbox, month(3), [make_trip()])
    assert collect_statuses_by_month(
        ingest(FolderLandingSource(spark, str(inbox)), store)
    ) == {1: "skipped", 2: "skipped", 3: "written"}
    assert_same_rows(collect_tips_by_month(store), [(1, 9.0), (2, 2.0), (3, 2.0)])
    assert sorted(collect_rows(store.numbered_trips(), "row_id")) == [(0,), (1,), (2,)]

    (tmp_path / "store/part_2024_02.parquet").unlink()
    assert month(2) in store.finished_months()


@pytest.mark.parametrize("moves", [0, 3, 6, 99])
def test_backfill_stops_at_size_budget_and_recovers_from_crash(
    spark, inbox, store, moves
):
    for number in (8, 9, 11, 12):
        write_landing_file(inbox, month(number), [make_trip()])
    landing = FolderLandingSource(spark, str(inbox))
    assert store.size_bytes() == 0
    ingest(landing, store, [month(11)])
    budget_bytes = int(2.5 * store.size_bytes())

    with stopped_after_moves(moves):
        statuses = collect_statuses_by_month(
            backfill(landing, store, 2024, 2024, budget_bytes)
        )
        processed_statuses = {12: "written", 11: "skipped", 10: "failed", 9: "written"}
        assert statuses == processed_statuses | dict.fromkeys(
            range(1, 9), "not_reached"
        )
    backfill(landing, store, 2024, 2024, budget_bytes)

    assert_same_rows(collect_tips_by_month(store), [(9, 2.0), (11, 2.0), (12, 2.0)])
    assert store.ledger().filter("status = 'written'").count() == 3
    assert store.size_bytes() > budget_bytes


def test_rerun_skips_months_committed_before_crash(spark, inbox, store, monkeypatch):
    for number in (1, 2, 3, 4):
        write_landing_file(inbox, month(number), [make_trip()])
    original_put_months = store.put_months

    def crash_on_february(written, entries):
        if month(2) in written:
            raise SimulatedCrash
        original_put_months(written, entries)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store, "put_months", crash_on_february)
        ingest(FolderLandingSource(spark, str(inbox)), store)
    statuses = collect_statuses_by_month(
        ingest(FolderLandingSource(spark, str(inbox)), store)
    )
    assert statuses == {4: "skipped", 3: "skipped", 2: "written", 1: "written"}
    assert store.trips().count() == 4


def test_write_error_propagates_without_marking_month_failed(
    spark, inbox, store, monkeypatch
):
    def write_to_full_disk(df, folder):
        df.withColumn(
            "tip_amount", F.raise_error("no space left").cast("double")
        ).write.parquet(folder.uri)

    write_landing_file(inbox, month(1), [make_trip()])
    monkeypatch.setattr(
        "farelake.plans.loading.ingest.write_parquet", write_to_full_disk
    )
    with pytest.raises(SPARK_ERRORS, match="no space left"):
        ingest(FolderLandingSource(spark, str(inbox)), store)
    assert store.ledger().isEmpty()


def test_ingest_and_corrections_preserve_flat_store_layout(
    spark, inbox, store, tmp_path
):
    for name in (
        "part_2024_01",
        "part_2024_02",
        "part_2024_02_more",
        "part_2024_04_0001",
    ):
        write_parquet_file(
            tmp_path / f"store/{name}.parquet",
            [make_trip(tip_amount=9.0)],
            schemas.TRIPS,
        )
    january_stats = get_file_stats(tmp_path / "store")["part_2024_01.parquet"]
    for number in (3, 4):
        write_landing_file(inbox, month(number), [make_trip()])

    assert collect_statuses_by_month(
        ingest(FolderLandingSource(spark, str(inbox)), store)
    ) == {3: "written", 4: "skipped"}
    apply_corrections(
        store,
        make_raw_trips_df(spark, [make_trip(source_month=month(2), tip_amount=5.0)]),
    )

    stored_df = spark.read.parquet(str(tmp_path / "store"))
    assert stored_df.schema == schemas.TRIPS and stored_df.count() == 4
    assert_same_rows(
        collect_tips_by_month(store), [(1, 9.0), (2, 5.0), (3, 2.0), (4, 9.0)]
    )
    assert get_file_stats(tmp_path / "store")["part_2024_01.parquet"] == january_stats


def test_compacted_store_preserves_months_and_rejects_ingest(
    spark, inbox, store, tmp_path
):
    for number in (1, 2):
        write_landing_file(inbox, month(number), [make_trip()])
        write_parquet_file(
            tmp_path / f"store/part_2024_0{number}.parquet",
            [make_trip()],
            schemas.TRIPS,
        )
    compact_store(store, str(tmp_path / "by-month"))
    compact_folder(spark, str(tmp_path / "store"), str(tmp_path / "merged"))
    monthly_store, merged_store = (
        TripStore(spark, str(tmp_path / name)) for name in ("by-month", "merged")
    )
    for compacted_store in (monthly_store, merged_store):
        with pytest.raises(StoreLayoutError):
            ingest(FolderLandingSource(spark, str(inbox)), compacted_store)
        assert compacted_store.trips().count() == 2
    assert_same_rows(collect_tips_by_month(monthly_store), [(1, 2.0), (2, 2.0)])


def test_partially_committed_store_rejects_reads_until_recovered(spark, inbox, store):
    for number in (1, 2):
        write_landing_file(inbox, month(number), [make_trip()])
    ingest(FolderLandingSource(spark, str(inbox)), store)
    with stopped_after_moves(2):
        apply_corrections(
            store,
            make_raw_trips_df(
                spark, [make_trip(source_month=month(2), tip_amount=5.0)]
            ),
        )
    with pytest.raises(UnfinishedChangeError):
        store.trips()
    store.recover()
    assert_same_rows(collect_tips_by_month(store), [(1, 2.0), (2, 5.0)])


def test_backfill_enforces_budget_when_stored_size_exceeds_source_size(spark, store):
    columns = [{"column_name": name} for name in schemas.TRIP_COLUMNS]
    catalog = make_df(
        spark,
        schemas.LANDED_FILES,
        [(month(number), "", 1, columns) for number in (11, 12)],
    )
    landing = TableLandingSource(
        catalog,
        [
            make_raw_trips_df(
                spark,
                [make_trip(source_month=month(11)), make_trip(source_month=month(12))],
            )
        ],
    )
    assert (
        collect_statuses_by_month(
            backfill(landing, store, 2024, 2024, budget_bytes=100)
        )[11]
        == "not_reached"
    )
    assert collect_tips_by_month(store) == [(12, 2.0)]


def test_listed_store_counts_previous_runs_toward_budget(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    landing = TableLandingSource(
        tables.landed_files, [tables.raw_trips, tables.legacy_trips]
    )
    store = ListedTripStore(
        spark, str(tmp_path / "store"), tables.store_files, LISTED_STORE_FOLDER
    )
    budget_bytes = store.size_bytes() + 1
    written_counts = [
        backfill(landing, store, 2025, 2022, budget_bytes)
        .filter("status = 'written'")
        .count()
        for _ in range(2)
    ]
    assert written_counts == [1, 0]


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_corrections_overwrite_only_affected_month_partitions(
    spark, inbox, store, tmp_path, moves
):
    for number in (1, 2, 3):
        write_landing_file(inbox, month(number), [make_trip(), make_trip()])
    ingest(FolderLandingSource(spark, str(inbox)), store)
    january_stats = get_file_stats(tmp_path / "store/source_month=2024-01-01")
    tips = [(1, None), (2, 2.0), (3, 5.0), (4, 5.0)]
    corrections_df = make_raw_trips_df(
        spark,
        [make_trip(source_month=month(number), tip_amount=tip) for number, tip in tips],
    )

    with stopped_after_moves(moves):
        apply_corrections(store, corrections_df)
    apply_corrections(store, corrections_df)

    assert_same_rows(
        collect_tips_by_month(store), [(1, 2.0), (1, 2.0), (2, 2.0), (3, 5.0)]
    )
    assert get_file_stats(tmp_path / "store/source_month=2024-01-01") == january_stats
    corrected_stats = get_file_stats(tmp_path / "store")
    assert set(
        collect_rows(
            apply_corrections(store, corrections_df), "rows_added", "rows_removed"
        )
    ) == {(0, 0)}
    assert get_file_stats(tmp_path / "store") == corrected_stats


def test_tip_totals_do_not_double_count_reprocessed_months(spark, tmp_path):
    totals = TipTotals(spark, str(tmp_path / "totals"))
    january_df = make_stored_trips_df(spark, [make_trip(source_month=month(1))])
    february_df = make_stored_trips_df(
        spark,
        [
            make_trip(source_month=month(2), dolocationid=zone, tip_amount=4.0)
            for zone in (2, 3)
        ],
    )
    totals.build(january_df)
    with stopped_after_moves(1):
        totals.merge(february_df)
    totals.build(january_df)
    totals.merge(january_df.union(february_df))
    assert_same_rows(totals.read(), [(2, 2, 1, 6.0, 3.0), (3, 1, 1, 4.0, 4.0)])
    assert totals.months() == {month(1), month(2)}


@pytest.mark.parametrize("moves", [3, 6])
def test_end_to_end_run_produces_same_report_after_crash(spark, inbox, tmp_path, moves):
    write_landing_file(
        inbox, month(1), [make_trip(), make_trip(dolocationid=9, tip_amount=7.0)]
    )
    write_landing_file(
        inbox,
        month(2),
        [make_trip(tip_amount=4.0), make_trip(dolocationid=999, tip_amount=5.0)],
    )
    records = make_df(
        spark, schemas.CSV_RECORDS, enumerate(["2,,Two", "9,Old,Nine", "009,New,Nine"])
    )
    args = (
        FolderLandingSource(spark, str(inbox)),
        records,
        str(tmp_path / "warehouse"),
    )
    with stopped_after_moves(moves):
        load_and_rank_boroughs(*args)
    assert collect_rows(load_and_rank_boroughs(*args)) == [
        ("New", 1, 7.0),
        (None, 1, 5.0),
        ("", 2, 3.0),
    ]
    assert TripStore(spark, str(tmp_path / "warehouse/store")).finished_months() == {
        month(1),
        month(2),
    }

    compacted_stats = get_file_stats(tmp_path / "warehouse/compacted")
    load_and_rank_boroughs(*args)
    assert get_file_stats(tmp_path / "warehouse/compacted") == compacted_stats
