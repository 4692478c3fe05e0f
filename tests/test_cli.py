"""End-to-end CLI tests using files on disk."""

from datetime import date

import pytest

from farelake import schemas
from farelake.cli import main
from farelake.cli.options import STREAM_JOBS
from tests.helpers import (
    BASE_TIMESTAMP,
    write_landing_file,
    numbered,
    collect_rows,
    make_trip,
    write_parquet_file,
)


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a directory with landing files, a zone lookup, a run log and the warehouse built by ``run-all``."""
    base_dir = tmp_path_factory.mktemp("home")
    write_landing_file(
        base_dir / "landed",
        date(2024, 2, 1),
        [make_trip(), make_trip(), make_trip(dolocationid=3, tip_amount=5.0)],
    )
    write_landing_file(
        base_dir / "landed",
        date(2024, 3, 1),
        [make_trip(trip_distance=0.0), make_trip(tip_amount=None)],
    )
    (base_dir / "zones.csv").write_text("id,borough,zone\n2,East,Bay\n3,West,Hill\n")
    (base_dir / "runs.csv").write_text(
        "workers,run,total_cores,time_seconds\n1,1,1,8.0\n1,1,2,5.0\n"
    )
    assert (
        main(
            f"run-all --landing {base_dir}/landed --zone-csv {base_dir}/zones.csv --target {base_dir}".split()
        )
        == 0
    )
    return base_dir


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("tips --store ~/compacted --zones ~/zones.json", "borough", ["East", "West"]),
        (
            "tips --store ~/store --zones ~/zones.json --by zone",
            "zone_name",
            ["Bay", "Hill"],
        ),
        ("tips --store ~/store --by location", "avg_tip", [2, 5]),
        ("inspect --source ~/landed/trips_2024-03.parquet", "row_count", [2] * 16),
        ("ingest --landing ~/landed --store OUT --months 2024-03", "rows_dropped", [1]),
        (
            "backfill --landing ~/landed --store OUT --latest-year 2024 --earliest-year 2024 --budget-gib 1e-7",
            "status",
            ["failed"] * 9 + ["not_reached"] * 2 + ["written"],
        ),
        (
            "correct --landing ~/landed --store ~/store --months 2024-02",
            "action",
            ["replaced", "untouched"],
        ),
        ("ledger --store ~/store", "rows_kept", [1, 3]),
        ("manifest --source ~/compacted", "size_class", ["small", "small"]),
        (
            "compact --source ~/store --target OUT --min-mib 0.0001",
            "action",
            ["keep", "keep"],
        ),
        (
            "compact-store --store ~/store --target OUT",
            "action",
            ["leftover", "leftover"],
        ),
        ("resize --source ~/store --target OUT", "row_count", [1, 3]),
        (
            "curate --store ~/store --target OUT --removals OUT-removals",
            "outcome",
            ["implausible", "repeat"],
        ),
        (
            "value-drift --landing ~/landed --store ~/store --months 2024-03",
            "month_values",
            [1] + [2] * 7,
        ),
        ("refile --store ~/store --target OUT", "months_late", [-1, 0]),
        ("deduplicate --store ~/store --target OUT", "copies", [1, 2]),
        ("quarantine --store ~/store --target OUT", "bad_distance", [True]),
        (
            "sample --store ~/store --zones ~/zones.json --target OUT",
            "sampled_trips",
            [1, 3],
        ),
        ("tip-totals --store ~/store --target OUT", "tip_sum", [5, 6]),
        (
            "zones-to-json --zone-csv ~/zones.csv --target OUT",
            "location_key",
            ["2", "3", "id"],
        ),
        (
            "update-zones --zone-csv ~/zones.csv --target OUT",
            "action",
            ["inserted"] * 2,
        ),
        ("stored-trips --store ~/store", "row_id", [0, 1, 2, 3]),
        ("lake-files --source ~/zones.csv", "size_bytes", [39]),
        ("scaling --log ~/runs.csv --experiment vertical", "ideal_seconds", [4, 8]),
    ],
)
def test_commands(spark, home, tmp_path, command, column, expected):
    args = command.replace("OUT", str(tmp_path / "out")).replace("~", str(home)).split()
    assert main([*args, "--save-to", str(tmp_path / "result")]) == 0
    assert (
        sorted(
            value
            for (value,) in collect_rows(
                spark.read.parquet(str(tmp_path / "result")), column
            )
        )
        == expected
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_jobs(spark, home, tmp_path, job):
    schema = schemas.FILE_LISTING if job == "compaction-triggers" else schemas.RAW_TRIPS
    write_parquet_file(
        tmp_path / "feed/a.parquet",
        numbered([make_trip(size_bytes=1, modified_at=BASE_TIMESTAMP)]),
        schema,
    )
    path_args = f"--source {tmp_path}/feed --target {tmp_path}/out --checkpoint {tmp_path}/state --zones {home}/zones.json"
    assert main(f"stream --job {job} {path_args}".split()) == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize(
    ("job", "rows_per_trip"),
    [("hourly-demand", 1), ("sliding-tips", 4), ("sessions", 1)],
)
def test_streaming_jobs_keep_all_trips_when_months_arrive_in_reverse_order(
    spark, home, tmp_path, job, rows_per_trip
):
    path_args = f"--source {tmp_path}/feed --target {tmp_path}/out --checkpoint {tmp_path}/state --zones {home}/zones.json"
    for month in (12, 11, 8, 7, 6):
        trip = make_trip(
            source_month=date(2024, month, 1),
            pickup=BASE_TIMESTAMP.replace(month=month),
        )
        write_parquet_file(
            tmp_path / f"feed/{month}.parquet", numbered([trip]), schemas.RAW_TRIPS
        )
        assert main(f"stream --job {job} {path_args}".split()) == 0
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "out")), "trips")
        == [(1,)] * 5 * rows_per_trip
    )


def test_scaling_report_includes_appended_runs(home, tmp_path, capsys):
    assert (
        main(f"append-runs --source {home}/runs.csv --log {tmp_path}/log".split()) == 0
    )
    assert main(f"scaling --log {tmp_path}/log --experiment horizontal".split()) == 0
    assert "6.5" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_named_query_prints_result(sample_dir, capsys):
    assert main(["query", "--name", "avg_tip_by_borough", "--tables", sample_dir]) == 0
    assert "avg_tip" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "ingest --landing ~/landed --store OUT --months 2020-01",
            "no file has landed",
        ),
        ("tips --store OUT --by location", "no trip store"),
        ("tips --store ~/store", "--zones"),
        ("compact --source ~/store --target ~/store/compacted", "separate"),
        ("tips --store ~/store --by location --save-to ~/store", "separate"),
        ("ingest --landing ~/landed --store ~/compacted", "compacted files"),
        (
            "backfill --landing ~/landed --store ~/zones.csv/store --latest-year 2024 --earliest-year 2024",
            "zones.csv",
        ),
    ],
)
def test_failures_print_error_and_return_nonzero_exit_code(
    home, tmp_path, capsys, command, complaint
):
    assert (
        main(
            command.replace("OUT", str(tmp_path / "out"))
            .replace("~", str(home))
            .split()
        )
        == 1
    )
    assert complaint in capsys.readouterr().err
