"""Tests for reading and appending to CSV run logs."""

import pytest

from farelake.errors import MissingColumnsError
from farelake.plans.scaling.reports import Experiment, log_runs, build_scaling_report
from farelake.schemas import RUN_LOG
from farelake.sources.run_logs import read_run_log
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    get_file_stats,
    collect_rows,
    make_df,
)


def test_four_column_log_name_defaults_to_file_name(spark, tmp_path):
    runs = ["2,0,4,99", "2,1,4,1", "2,2,4,2", "2,3,4,3", "2,3,4,10", "5,1,10,2"]
    (tmp_path / "results.csv").write_text(
        "\r\n".join(["workers,run,total_cores,time_seconds", *runs])
    )
    report = build_scaling_report(
        read_run_log(spark, str(tmp_path / "results.csv")), Experiment.horizontal
    )
    assert_same_rows(
        report, [("results.csv", 2, 4, 2.5, 2.5), ("results.csv", 5, 1, 2.0, 1.0)]
    )


def test_missing_time_column_raises(spark, tmp_path):
    (tmp_path / "results.csv").write_text("workers,run,total_cores\n1,1,2\n")
    with pytest.raises(MissingColumnsError, match="time_seconds"):
        read_run_log(spark, str(tmp_path / "results.csv"))


def test_append_leaves_existing_rows_unchanged(spark, tmp_path):
    log_dir = tmp_path / "log"

    def append(*runs):
        log_runs(
            make_df(
                spark,
                RUN_LOG,
                [("a", "vertical", None, run, 2, "2g", time) for run, time in runs],
            ),
            str(log_dir),
        )

    append()
    append((0, 9.0), (1, 1.234), (2, NAN), (None, 1.0))
    stats_before = get_file_stats(log_dir)
    append((1, 1.234), (3, INF))
    assert stats_before.items() < get_file_stats(log_dir).items()
    logged = collect_rows(
        read_run_log(spark, str(log_dir)), "workers", "run", "time_seconds"
    )
    assert_same_rows(logged, [(None, 1, 1.23), (None, 1, 1.23), (None, 3, INF)])
