"""Test report queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from farelake import schemas
from farelake.catalog import QUERIES
from farelake.functions.sizes import GIB
from tests.helpers import (
    INF,
    NAN,
    BASE_TIMESTAMP,
    assert_same_rows,
    timestamp_at,
    numbered,
    make_trip,
    write_parquet_file,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))

# Zone 4 has a null borough, and zone 9 has no match in any lookup table.
ZONES = [
    (1, "North", "Hill"),
    (2, "East", "Bay"),
    (3, "East", "Bay"),
    (4, None, "Moor"),
    (5, "East", "Dock"),
]
DOCUMENTS = {
    "zones.json": {
        "Id": {"borough": "Borough", "zone": "Zone"},
        "1": {"borough": "Old", "zone": "Old"},
        "2": {"borough": "n/a", "zone": ""},
        "001": {"borough": "North", "zone": "Hïll"},
        "+9": {"borough": "Signed", "zone": "Signed"},
    },
    "payment_types.json": {"1": "card", "2.0": "cash"},
    "rate_codes.json": {"1": "standard", "2": "airport"},
}
LEGACY_TRIPS = schemas.RAW_TRIPS[:2]
for column in schemas.TRIP_COLUMNS:
    LEGACY_TRIPS.add(column, "string")
SCHEMAS = {
    "stored_trips": schemas.STORED_TRIPS,
    "raw_trips": schemas.RAW_TRIPS,
    "legacy_trips": LEGACY_TRIPS,
    "landed_files": schemas.LANDED_FILES,
    "store_files": schemas.FILE_LISTING,
    "lake_files": schemas.FILE_LISTING,
    "run_log": schemas.RUN_LOG,
    "taxi_zones": schemas.ZONES,
    "lookup_docs": schemas.LOOKUP_DOCUMENTS,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows (dicts or tuples) and the default lookup tables."""

    def run_query(query_name, **tables):
        documents = [
            (doc_name, json.dumps(content)) for doc_name, content in DOCUMENTS.items()
        ]
        tables = {"taxi_zones": ZONES, "lookup_docs": documents} | tables
        for table_name, schema in SCHEMAS.items():
            input_rows = tables.get(table_name, [])
            rows = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in input_rows
            ]
            write_parquet_file(
                tmp_path / f"{table_name}.parquet", numbered(rows), schema
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_tipped_trips(dropoff_zone_id, *tips, **overrides):
    return [
        make_trip(dolocationid=dropoff_zone_id, tip_amount=tip, **overrides)
        for tip in tips
    ]


def make_legacy_trip(**overrides):
    return (
        {name: str(make_trip()[name]) for name in schemas.TRIP_COLUMNS}
        | {"source_month": MARCH}
        | overrides
    )


def make_benchmark_run(seconds, run=1, workers=1, memory="2g"):
    config = {
        "log_name": "a",
        "experiment": "horizontal",
        "workers": workers,
        "executor_memory": memory,
    }
    return config | {"run": run, "time_seconds": seconds}


def test_rollup_grain_distinguishes_null_borough_from_grand_total(run):
    report = run(
        "tip_rollup_borough_zone",
        stored_trips=make_tipped_trips(2, 1, 2)
        + make_tipped_trips(3, 6)
        + make_tipped_trips(4, -1)
        + make_tipped_trips(9, 2),
    )
    zone_rows = [
        ("East", 2, 2, 3.0, 1.5),
        ("East", 3, 1, 6.0, 6.0),
        (None, 4, 1, -1.0, -1.0),
        (None, 9, 1, 2.0, 2.0),
    ]
    borough_rows = [
        ("borough", "East", None, 3, 9.0, 3.0),
        ("borough", None, None, 2, 1.0, 0.5),
    ]
    assert_same_rows(
        report,
        [
            *(("zone", *row) for row in zone_rows),
            *borough_rows,
            ("all", None, None, 5, 10.0, 2.0),
        ],
    )


def test_zones_that_tie_at_six_decimals_rank_by_id(run):
    avg_tip_by_zone = {1: 2.0, 2: 3.0000001, 3: 3.0000004, 4: 3.000002}
    trips = [
        trip
        for zone, tip in avg_tip_by_zone.items()
        for trip in make_tipped_trips(zone, *[tip] * 10)
    ] + make_tipped_trips(5, *[99] * 9)
    report = run(
        "top_zones_per_borough",
        stored_trips=trips,
        taxi_zones=[(n, "East", "Bay") for n in range(1, 6)],
    )
    expected = [(1, 4, 3.000002), (2, 2, 3.0000001), (3, 3, 3.0000004)]
    assert_same_rows(report.select("place", "dolocationid", "avg_tip"), expected)


def test_fractional_rate_code_has_no_label(run):
    trips = make_tipped_trips(2, 4, 0, -1, 1) + make_tipped_trips(
        2, 3, payment_type=2, ratecodeid=1.5
    )
    expected = [
        (1, 1.0, "card", "standard", 4, 1.0, 0.5),
        (2, 1.5, None, None, 1, 3.0, 1.0),
    ]
    assert_same_rows(run("tip_by_payment_and_rate", stored_trips=trips), expected)


def test_tip_rate_is_ratio_of_sums(run):
    included_trips = (
        make_tipped_trips(2, 2)
        + make_tipped_trips(3, 4, total_amount=44.0, trip_distance=4.99)
        + make_tipped_trips(9, 0, trip_distance=INF)
    )
    excluded_trips = (
        make_tipped_trips(2, -1, 12)
        + make_tipped_trips(2, 2, payment_type=2)
        + make_tipped_trips(2, 2, trip_distance=0.0)
    )
    report = run(
        "card_tip_rate_by_distance", stored_trips=included_trips + excluded_trips
    )
    assert_same_rows(report, [("East", 2, 2, 3.0, 0.12), (None, 20, 1, 0.0, 0.0)])


def test_monthly_trend_comparison_is_null_when_prior_period_is_missing(run):
    tips_by_month = {
        (2023, 3): [1, 1, 1],
        (2024, 1): [5],
        (2024, 3): [2],
        (2024, 4): [8],
    }
    trips = [
        trip
        for month, tips in tips_by_month.items()
        for trip in make_tipped_trips(9, *tips, pickup=datetime(*month, 28))
    ]
    assert_same_rows(
        run("monthly_tip_trend", stored_trips=trips),
        [
            (None, date(2023, 3, 1), 3, 1.0, None, None, 1.0),
            (None, JANUARY, 1, 5.0, None, None, 2.0),
            (None, MARCH, 1, 2.0, None, 1.0, 2.0),
            (None, APRIL, 1, 8.0, 2.0, None, 3.0),
        ],
    )


def test_rolling_window_spans_seven_days_not_seven_rows(run):
    tips_by_day = {(2, 29): [99], (3, 1): [1, 2], (3, 7): [6]}
    trips = [
        trip
        for day, tips in tips_by_day.items()
        for trip in make_tipped_trips(2, *tips, pickup=datetime(2024, *day))
    ]
    report = run("rolling_daily_tips", stored_trips=trips)
    assert report.count() == 31
    assert_same_rows(
        report.filter("day(pickup_date) IN (1, 7, 8, 14)").selectExpr(
            "day(pickup_date)", *report.columns[2:]
        ),
        [
            (1, 2, 1.5, 2, 1.5),
            (7, 1, 6.0, 3, 3.0),
            (8, 0, None, 1, 6.0),
            (14, 0, None, 0, None),
        ],
    )


def test_hour_of_week_preserves_pickup_hour_in_dst_gap(run):
    trips = make_tipped_trips(
        2, 1, 2, 6, pickup=datetime(2024, 3, 10, 2, 30)
    ) + make_tipped_trips(3, 5, pickup=datetime(2024, 3, 11))
    expected = [("East", 7, 2, 3, 3.0, 0.75), ("East", 1, 0, 1, 5.0, 0.25)]
    assert_same_rows(run("tip_by_hour_of_week", stored_trips=trips), expected)


def test_tip_equal_to_iqr_threshold_is_not_an_outlier(run):
    # Zone 2 has 21 positive, finite tips with Q1 = 6 and Q3 = 16, so its outlier threshold is 46.
    # Zone 3 is one tip below the minimum sample size.
    trips = make_tipped_trips(
        2, 46.01, 46, *range(1, 20), 0, -5, INF
    ) + make_tipped_trips(3, 1000, *range(1, 19))
    assert_same_rows(
        run("tip_outlier_trips", stored_trips=trips), [(1, 2, 46.01, 46.0)]
    )


def test_schema_drift_skips_unreadable_months(run):
    files = [
        (JANUARY, "", 1, [("tip_amount", "string"), ("note", None), ("Fee", "double")]),
        (FEBRUARY, "", 1, None),
        (
            MARCH,
            "",
            1,
            [
                ("note", None),
                ("fee", "double"),
                ("tip_amount", "double"),
                ("fee", "int"),
                (None, "int"),
            ],
        ),
    ]
    changes = [
        ("tip_amount", "retyped", "string", "double", True),
        ("Fee", "removed", "double", None, False),
        ("fee", "added", None, "double", False),
    ]
    assert_same_rows(
        run("schema_drift_report", landed_files=files),
        [(MARCH, JANUARY, *change) for change in changes],
    )


def test_value_drift_reports_two_sided_ks_statistic(run):
    raw_trips = make_tipped_trips(
        2, 3, 4, NAN, INF, source_month=JANUARY
    ) + make_tipped_trips(2, -0.0, 0.0, 0.0, 9, source_month=FEBRUARY)
    tables = {
        "raw_trips": raw_trips,
        "legacy_trips": [make_legacy_trip(tip_amount="$3")],
        "stored_trips": make_tipped_trips(2, 0, 1, 2, 3, INF),
    }
    report = (
        run("value_drift_report", **tables)
        .filter("column_name = 'tip_amount'")
        .drop("column_name")
    )
    assert_same_rows(
        report, [(JANUARY, 2, 4, 0.75), (FEBRUARY, 4, 4, 0.5), (MARCH, 0, 4, None)]
    )


def test_dropped_row_with_two_invalid_columns_has_no_sole_cause(run):
    raw_trips = [
        make_trip(trip_distance=INF),
        make_trip(tip_amount=None),
        make_trip(tip_amount=NAN, pulocationid=2**31),
    ]
    legacy_trips = [
        make_legacy_trip(pulocationid=" 12.9 "),
        make_legacy_trip(tip_amount=""),
    ]
    failure_counts = {"tip_amount": (1, 2, 2), "pulocationid": (0, 1, 0)}
    expected = [
        (MARCH, name, 5, 3, *failure_counts.get(name, (0, 0, 0)))
        for name in schemas.TRIP_COLUMNS
    ]
    assert_same_rows(
        run("dropped_row_audit", raw_trips=raw_trips, legacy_trips=legacy_trips),
        expected,
    )


def test_cleaning_bias_ignores_rows_without_a_tip(run):
    raw_trips = (
        make_tipped_trips(2, 1, 2, None, NAN)
        + make_tipped_trips(3, 6, passenger_count=None)
        + make_tipped_trips(2**32 + 2, 7)
    )
    expected = [("East", 2, 1, 3.0, 1.5, 6.0), (None, 0, 1, 7.0, None, 7.0)]
    assert_same_rows(run("cleaning_bias_by_borough", raw_trips=raw_trips), expected)


def test_quarantine_bias(run):
    report = run(
        "quarantine_bias_by_borough",
        stored_trips=make_tipped_trips(2, 0, 12, 15)
        + make_tipped_trips(9, 1, trip_distance=0.0),
    )
    assert_same_rows(
        report, [("East", 3, 1, 9.0, 6.0, -3.0), (None, 1, 1, 1.0, None, None)]
    )


def test_folder_sizes_count_each_file_once_per_ancestor_folder(run):
    files = [
        ("/l/a/x.csv", 15 * GIB, 3),
        ("/l/a/b/.y.crc", 15 * GIB, 2),
        ("/l/A/_SUCCESS", 0, 1),
        ("/top", 5, 1),
    ]
    assert_same_rows(
        run("folder_sizes", lake_files=files).drop("logical_bytes"),
        [
            ("/l", 3, 30.0, True),
            ("/l/a", 2, 30.0, True),
            ("/l/a/b", 1, 15.0, False),
            ("/l/A", 1, 0.0, False),
        ],
    )


def test_pending_months_ignores_incomplete_uploads_and_subfolders(run):
    file_names = [
        f"part_2024_{month:02d}.parquet" for month in (1, 3, 4, 5, 6, 7, 8, 9)
    ] + ["part_2024_10_b.parquet"]
    file_names += ["part_2024_02.PARQUET", "part_2024_11.parquet._COPYING_"]
    file_names += ["old/part_2024_12.parquet", "part_2025_13.parquet"]
    report = run(
        "pending_months", lake_files=[(f"/a/{name}", 0) for name in file_names]
    ).filter("folder = '/a'")
    expected = [
        ("part_2024_12.parquet", 1),
        ("part_2024_11.parquet", 2),
        ("part_2024_02.parquet", 3),
    ]
    assert_same_rows(report.select("out_name", "load_order"), expected)


def test_first_month_to_reach_size_budget_is_last_included(run):
    sizes_gib = {"03": 20, "03_b": 9, "02": 1, "01": 4}
    files = [
        (f"/a/part_2024_{suffix}.parquet", size * GIB)
        for suffix, size in sizes_gib.items()
    ]
    report = run("months_within_budget", lake_files=files).select(
        "source_month", "newer_bytes", "within_budget"
    )
    assert_same_rows(
        report,
        [(MARCH, 0, True), (FEBRUARY, 29 * GIB, True), (JANUARY, 30 * GIB, False)],
    )


def test_listing_and_trips_are_reconciled_by_exact_path(run):
    listed_path, no_rows_path, unlisted_path = (
        f"/store/trips/{name}.parquet" for name in "abA"
    )
    files = [(listed_path, 7), (no_rows_path, 8), ("/store/trips/old/c.parquet", 9)]
    trips = [
        make_trip(file_path=listed_path),
        make_trip(file_path=listed_path, pickup=datetime(2023, 3, 5)),
        make_trip(file_path=unlisted_path),
    ]
    assert_same_rows(
        run("reconcile_store", store_files=files, stored_trips=trips),
        [
            (listed_path, "ok", 7, 2, 1, datetime(2023, 3, 5), BASE_TIMESTAMP),
            (no_rows_path, "no_rows", 8, 0, 0, None, None),
            (unlisted_path, "unlisted", None, 1, 0, BASE_TIMESTAMP, BASE_TIMESTAMP),
        ],
    )


def test_lookup_tables_require_digit_only_keys_and_keep_last_duplicate(run):
    zone_rows = [("zones.json", 1, "Hïll", "North"), ("zones.json", 2, "", "n/a")]
    rate_rows = [
        ("rate_codes.json", 1, "standard", None),
        ("rate_codes.json", 2, "airport", None),
    ]
    assert_same_rows(
        run("load_lookup_tables"),
        [*zone_rows, *rate_rows, ("payment_types.json", 1, "card", None)],
    )


def test_enrichment_returns_one_row_per_trip(run):
    trips = [
        make_trip(),
        make_trip(pulocationid=9, dolocationid=1, payment_type=2, ratecodeid=1.5),
    ]
    assert_same_rows(
        run("enrich_trips", stored_trips=trips),
        [
            (1, "North", "Hïll", "n/a", "", "card", "standard", 2.0),
            (2, None, None, "North", "Hïll", None, None, 2.0),
        ],
    )


def test_trip_is_counted_once_per_unmatched_code(run):
    trips = [
        make_trip(),
        make_trip(dolocationid=9, ratecodeid=1.5),
        make_trip(dolocationid=9, source_month=JANUARY),
    ]
    expected = [
        ("dolocationid", 9.0, 2, JANUARY, MARCH),
        ("ratecodeid", 1.5, 1, MARCH, MARCH),
    ]
    assert_same_rows(run("unmatched_code_report", stored_trips=trips), expected)


def test_mean_time_excludes_warmups_but_includes_duplicates_and_zeros(run):
    runs = [
        make_benchmark_run(99, run=0),
        make_benchmark_run(99, run=None),
        make_benchmark_run(NAN),
        make_benchmark_run(6),
        make_benchmark_run(6),
        make_benchmark_run(0),
    ]
    runs += [
        make_benchmark_run(5, memory="2G"),
        make_benchmark_run(7, workers=None),
        make_benchmark_run(None, workers=3),
    ]
    expected = [
        ("a", 1, None, "2g", 3, 4.0),
        ("a", 1, None, "2G", 1, 5.0),
        ("a", None, None, "2g", 1, 7.0),
    ]
    assert_same_rows(run("mean_time_by_config", run_log=runs), expected)


def test_scaling_efficiency_uses_smallest_config_as_baseline(run):
    runs = [
        make_benchmark_run(50, workers=2),
        make_benchmark_run(70, workers=2),
        make_benchmark_run(40, workers=4),
        make_benchmark_run(0, workers=8),
    ]
    report = run("scaling_efficiency", run_log=runs).drop("log_name", "experiment")
    assert_same_rows(report, [(2, 2, 1.0, 1.0), (4, 1, 1.5, 0.75), (8, 1, None, None)])


def test_warmup_overhead_requires_warmup_and_measured_runs(run):
    runs = [
        make_benchmark_run(10, run=0),
        make_benchmark_run(3),
        make_benchmark_run(5, run=2),
        make_benchmark_run(9, run=0, workers=2),
        make_benchmark_run(1, workers=3),
    ]
    assert_same_rows(
        run("warmup_overhead", run_log=runs), [("a", 1, None, "2g", 10.0, 4.0, 6.0)]
    )


def test_reversals_match_charges_one_to_one_in_order(run):
    trips = [
        make_trip(total_amount=total) for total in (-12, 12, 12, -12, -12, 12.01)
    ] + [make_trip(pickup=timestamp_at(1))]
    assert_same_rows(
        run("match_reversals", stored_trips=trips),
        [(1, -12.0, 2), (4, -12.0, 3), (5, -12.0, None)],
    )


def test_curation_stages_skip_rows_removed_by_earlier_stages(run):
    reversal = make_trip(total_amount=-12.0, tip_amount=-2.0)
    trips = [
        *make_tipped_trips(2, 0.0, -0.0, 3),
        reversal,
        reversal | {"source_month": APRIL},
        make_trip(total_amount=-5.0),
    ]
    assert_same_rows(
        run("curate_trip_store", stored_trips=trips).drop("source_month"),
        [
            (1, "cancelled", 4),
            (2, "repeat", 1),
            (3, "kept", None),
            (4, "reversal", 1),
            (5, "repeat", 4),
            (6, "implausible", None),
        ],
    )


def test_flow_shares_are_normalized_by_origin_borough(run):
    trips = (
        make_tipped_trips(2, 1, 2)
        + make_tipped_trips(3, 6)
        + make_tipped_trips(4, 5)
        + make_tipped_trips(1, -2, pulocationid=9, total_amount=-12.0)
    )
    expected = [
        ("North", "East", 3, 36.0, 3.0, 0.75),
        ("North", None, 1, 12.0, 5.0, 0.25),
    ]
    assert_same_rows(
        run("borough_flow_matrix", stored_trips=trips),
        [*expected, (None, "North", 1, -12.0, -2.0, 1.0)],
    )


def test_net_flow_counts_dropoff_after_midnight_in_hour_zero(run):
    report = run(
        "zone_net_flow",
        stored_trips=[
            make_trip(),
            make_trip(pickup=datetime(2024, 3, 5, 23, 55), dolocationid=1),
        ],
    )
    assert report.count() == 48
    assert_same_rows(
        report.filter("net_flow != 0 OR (location_id = 2 AND hour_of_day = 23)"),
        [
            (1, 0, 0, 1, 1, 1),
            (1, 12, 1, 0, -1, 0),
            (1, 23, 1, 0, -1, -1),
            (2, 12, 0, 1, 1, 1),
            (2, 23, 0, 0, 0, 1),
        ],
    )


def test_route_at_minimum_support_is_a_heavy_hitter(run):
    trips = (
        [make_trip()] * 1995
        + [make_trip(pulocationid=2, dolocationid=1)] * 4
        + [make_trip(dolocationid=9)]
    )
    assert_same_rows(
        run("approx_heavy_routes", stored_trips=trips), [(1, 2, 1995), (2, 1, 4)]
    )
