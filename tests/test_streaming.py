"""Tests for streaming jobs with restarts, replayed micro-batches and late data."""

from datetime import date, datetime, timedelta

import pytest

from farelake import schemas
from farelake.errors import StoreLayoutError
from farelake.functions.sizes import MIB
from farelake.runtime.session import session_settings
from farelake.sources.store import TripStore
from farelake.streaming import intake, live_demand, live_tips
from farelake.streaming.feeds import run_available_now, start_stream, read_file_stream
from farelake.streaming.sinks import read_table
from tests.helpers import (
    BASE_TIMESTAMP,
    assert_same_rows,
    timestamp_at,
    get_file_stats,
    numbered,
    make_raw_trips_df,
    collect_rows,
    make_stored_trips_df,
    make_df,
    make_trip,
    write_parquet_file,
)

APRIL = date(2024, 4, 1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one input file and runs the job twice, simulating a crash just before the batch commit."""
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "checkpoint"
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.shuffle.partitions": 2,
    }

    def run_with_replay(job, rows, schema=schemas.RAW_TRIPS):
        write_parquet_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            numbered(rows),
            schema,
        )
        with session_settings(spark, settings):
            run_available_now(
                job(read_file_stream(spark, str(input_dir), schema)),
                str(checkpoint_dir),
            )
            last_batch_id = max(
                int(path.name) for path in checkpoint_dir.glob("commits/[0-9]")
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (checkpoint_dir / "commits" / name).unlink()
            run_available_now(
                job(read_file_stream(spark, str(input_dir), schema)),
                str(checkpoint_dir),
            )

    return run_with_replay


def test_every_row_is_stored_or_rejected_exactly_once(spark, deliver, output):
    def job(stream):
        return intake.store_or_reject(stream, output, f"{output}-rejects")

    invalid_trip = make_trip(dolocationid=2**40, meter_note="kept as it came")
    deliver(job, [invalid_trip, make_trip(), make_trip()])
    deliver(job, [make_trip(), make_trip(source_month=APRIL)])
    assert TripStore(spark, output).trips().count() == 4
    assert_same_rows(
        spark.read.parquet(f"{output}-rejects"),
        make_raw_trips_df(spark, [invalid_trip]),
    )


def test_late_duplicates_are_dropped(spark, deliver, output):
    def job(stream):
        return intake.append_deduplicated_trips(stream, output)

    old_trip = make_trip(pickup=datetime(2009, 3, 8, 2, 30, 0, 1), tip_amount=0.0)
    deliver(job, [old_trip, old_trip, make_trip(pickup=datetime.min)])
    deliver(job, [make_trip(tip_amount=None)])
    deliver(
        job,
        [
            {**old_trip, "tip_amount": -0.0, "source_month": APRIL},
            {**old_trip, "total_amount": -12.0},
        ],
    )
    output_rows = collect_rows(spark.read.parquet(output), "tip_amount", "total_amount")
    assert_same_rows(output_rows, [(0.0, 12.0), (2.0, 12.0), (0.0, -12.0)])


def test_alert_clears_when_drop_rate_recovers(spark, deliver, output):
    def job(stream):
        return intake.monitor_drop_rates(stream, output)

    deliver(job, [make_trip(tip_amount=None)] * 3 + [make_trip()] * 17)
    assert collect_rows(spark.read.parquet(output), "rows_read", "is_alert") == [
        (20, True)
    ]
    deliver(job, [make_trip()] * 10)
    assert collect_rows(spark.read.parquet(output), "rows_read", "is_alert") == [
        (30, False)
    ]


def test_folder_is_due_for_compaction_after_second_small_file(spark, deliver, output):
    def ingest_listing(*paths):
        files = [
            {"file_path": path, "size_bytes": MIB, "modified_at": BASE_TIMESTAMP}
            for path in paths
        ]
        deliver(
            lambda stream: intake.monitor_folders(stream, output),
            files,
            schemas.FILE_LISTING,
        )
        return dict(
            collect_rows(
                read_table(spark, output, intake.FOLDERS_SCHEMA), "folder", "is_due"
            )
        )

    assert ingest_listing("/a/1.parquet", "/a/b/1.parquet", "/a/_SUCCESS") == {
        "/a": False,
        "/a/b": False,
    }
    assert ingest_listing("/a/2.parquet") == {"/a": True, "/a/b": False}


def test_ranking_is_published_after_each_batch(spark, deliver, output):
    def job(stream):
        return live_tips.maintain_borough_ranking(
            stream, make_df(spark, schemas.ZONES, [(2, "East", "Bay")]), output
        )

    deliver(job, [make_trip()])
    assert collect_rows(spark.read.parquet(output)) == [("East", 1, 2.0)]
    deliver(
        job, [make_trip(tip_amount=4.0), make_trip(dolocationid=999, tip_amount=9.0)]
    )
    assert_same_rows(spark.read.parquet(output), [(None, 1, 9.0), ("East", 2, 3.0)])


def test_older_or_misdated_trip_does_not_replace_latest(spark, deliver, output):
    def job(stream):
        return live_tips.keep_latest_trips(stream, output)

    deliver(
        job,
        [make_trip(row_id=5), make_trip(row_id=4), make_trip(row_id=3, dolocationid=7)],
    )
    deliver(
        job,
        [
            make_trip(row_id=6, pickup=timestamp_at(-60)),
            make_trip(row_id=7, pickup=datetime(2024, 4, 1)),
        ],
    )
    assert_same_rows(
        spark.read.parquet(output),
        [(2, 3, 5, timestamp_at(600), 2.0), (7, 1, 3, timestamp_at(600), 2.0)],
    )


def test_trip_at_max_lateness_updates_its_hour_without_rewriting_other_partitions(
    spark, deliver, output, tmp_path
):
    def job(stream):
        return live_demand.keep_hourly_demand(stream, output)

    august = date(2024, 8, 1)
    july_start = datetime(2024, 7, 1)
    august_end = datetime(2024, 8, 31, 23, 59, 59)
    deliver(
        job,
        [
            make_trip(source_month=august, pickup=time)
            for time in (july_start, august_end, datetime(2041, 1, 1))
        ],
    )
    stats_before = get_file_stats(tmp_path / "output/event_month=2024-08-01")
    for _ in range(2):
        deliver(
            job,
            [
                make_trip(
                    source_month=august, pickup=july_start - timedelta(seconds=offset)
                )
                for offset in (0, 1)
            ],
        )

    hourly_demand = read_table(spark, output, live_demand.HOURLY_DEMAND_SCHEMA)
    assert_same_rows(
        hourly_demand, [(1, july_start, 3, 3.0), (1, datetime(2024, 8, 31, 23), 1, 1.0)]
    )
    assert (
        stats_before
        and get_file_stats(tmp_path / "output/event_month=2024-08-01") == stats_before
    )


def test_sliding_windows_handle_out_of_order_months(spark, deliver, output):
    def job(stream):
        return live_tips.maintain_sliding_window_tips(
            stream, make_df(spark, schemas.ZONES, []), output
        )

    for year in (2024, 2026, 2025, 2024):
        deliver(
            job,
            [
                make_trip(
                    source_month=date(year, 3, 1),
                    pickup=BASE_TIMESTAMP.replace(year=year),
                )
            ],
        )
    windows = read_table(spark, output, live_tips.SLIDING_TIPS_SCHEMA).filter(
        "year(period_start) = 2024"
    )
    assert_same_rows(
        windows,
        [(None, timestamp_at(-hours * 3600), 2, 2.0) for hours in (0, 6, 12, 18)],
    )


def test_late_trip_merges_two_sessions_after_restart(spark, deliver, output):
    def job(stream):
        return live_demand.maintain_pickup_sessions(stream, output)

    deliver(
        job,
        [
            make_trip(pickup=timestamp_at(seconds))
            for seconds in (0, 0, 3600, 5400.000001)
        ],
    )
    assert spark.read.parquet(output).count() == 3
    deliver(job, [make_trip(pickup=timestamp_at(1800), source_month=APRIL)])
    sessions = read_table(spark, output, live_demand.SESSIONS_SCHEMA)
    assert_same_rows(
        sessions,
        [
            (1, timestamp_at(0), timestamp_at(3600), 4),
            (1, timestamp_at(5400.000001), timestamp_at(5400.000001), 1),
        ],
    )


def test_session_moves_to_end_month_partition_without_rewriting_other_partitions(
    spark, deliver, output, tmp_path
):
    def job(stream):
        return live_demand.maintain_pickup_sessions(stream, output)

    january = datetime(2024, 1, 9)
    march_end = datetime(2024, 3, 31, 23, 45)
    may = datetime(2024, 5, 9)
    deliver(
        job,
        [
            make_trip(pickup=time, source_month=time.date().replace(day=1))
            for time in (january, march_end, may)
        ],
    )
    other_partitions = [
        tmp_path / f"output/event_month=2024-0{month}-01" for month in (1, 5)
    ]
    stats_before = [get_file_stats(partition) for partition in other_partitions]
    deliver(job, [make_trip(pickup=datetime(2024, 4, 1, 0, 15), source_month=APRIL)])

    expected = [
        (1, january, january, 1),
        (1, march_end, datetime(2024, 4, 1, 0, 15), 2),
        (1, may, may, 1),
    ]
    assert_same_rows(read_table(spark, output, live_demand.SESSIONS_SCHEMA), expected)
    assert (
        all(stats_before)
        and [get_file_stats(partition) for partition in other_partitions]
        == stats_before
    )


def test_new_file_rewrites_only_one_folder_bucket(deliver, output, tmp_path):
    def ingest_listing(folders):
        files = [
            {
                "file_path": f"/{folder}/a.parquet",
                "size_bytes": 1,
                "modified_at": BASE_TIMESTAMP,
            }
            for folder in folders
        ]
        deliver(
            lambda stream: intake.monitor_folders(stream, output),
            files,
            schemas.FILE_LISTING,
        )
        return {
            bucket.name: get_file_stats(bucket)
            for bucket in tmp_path.glob("output/bucket=*")
        }

    before = ingest_listing(range(20))
    after = ingest_listing([7])
    assert len(before) > 10 and sum(before[name] != after[name] for name in after) == 1


def test_only_history_that_matches_the_batch_is_shuffled(spark):
    history = make_stored_trips_df(
        spark, [make_trip(pickup=timestamp_at(n)) for n in range(100)]
    )
    batch = make_stored_trips_df(spark, [make_trip(pickup=timestamp_at(7))])
    assert collect_rows(
        intake.find_duplicate_candidates(history, batch), schemas.PICKUP
    ) == [(timestamp_at(7),)]


@pytest.mark.parametrize(
    "job", [live_demand.keep_hourly_demand, live_tips.keep_latest_trips]
)
def test_stream_deletes_superseded_versions_from_current_run_only(
    spark, output, tmp_path, job
):
    def process_files(*names):
        for name in names:
            write_parquet_file(
                tmp_path / f"inbox/{name}.parquet",
                numbered([make_trip()]),
                schemas.RAW_TRIPS,
            )
        stream = read_file_stream(
            spark, str(tmp_path / "inbox"), schemas.RAW_TRIPS, files_per_batch=1
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            run_available_now(job(stream, output), str(tmp_path / "checkpoint"))
        return len(list(tmp_path.glob("_output.work/*/*")))

    assert [process_files("a", "b", "c"), process_files("d", "e")] == [0, 1]


def test_stream_rejects_unpartitioned_store(spark, output, tmp_path):
    write_parquet_file(
        tmp_path / "output/part_2024_01.parquet", [make_trip()], schemas.TRIPS
    )
    with pytest.raises(StoreLayoutError):
        intake.store_or_reject(
            read_file_stream(spark, output, schemas.RAW_TRIPS),
            output,
            f"{output}-rejects",
        )


def test_running_stream_picks_up_new_files(spark, output, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = read_file_stream(spark, str(tmp_path / "inbox"), schemas.RAW_TRIPS)
    query = start_stream(
        intake.monitor_drop_rates(stream, output),
        str(tmp_path / "checkpoint"),
        every="100 milliseconds",
    )
    try:
        write_parquet_file(
            tmp_path / "a.parquet", numbered([make_trip()]), schemas.RAW_TRIPS
        )
        (tmp_path / "a.parquet").rename(tmp_path / "inbox/a.parquet")
        # The first call may return after a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(spark.read.parquet(output), "rows_read") == [(1,)]
