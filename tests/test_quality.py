"""Test that the data quality jobs preserve complete rows in their output tables."""

from farelake.plans.quality.curation import curate
from farelake.plans.quality.quarantine import build_quality_checks, quarantine
from farelake.plans.quality.repeats import write_distinct_trips
from farelake.sources.store import TripStore
from farelake.sources.tables import Tables
from tests.helpers import assert_same_rows, make_stored_trips_df, make_trip


def test_every_trip_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    trips = Tables(spark, awkward_dir).stored_trips
    accepted, quarantined = quarantine(trips, str(tmp_path / "screened"))
    assert not accepted.isEmpty() and not quarantined.isEmpty()
    assert_same_rows(accepted.union(quarantined.drop(*build_quality_checks())), trips)


def test_deduplication_keeps_first_record_with_all_columns(spark, tmp_path):
    first = make_trip(row_id=-4, file_path="/z")
    reversal = make_trip(row_id=2, total_amount=-12.0)
    trips = make_stored_trips_df(
        spark, [make_trip(row_id=9, file_path="/a"), first, reversal]
    )
    deduplicated = write_distinct_trips(trips, str(tmp_path / "distinct"))
    assert_same_rows(
        deduplicated.drop("copies"), make_stored_trips_df(spark, [first, reversal])
    )


def test_curation_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    trips = Tables(spark, awkward_dir).stored_trips
    store_path = str(tmp_path / "store")
    curated, removed = curate(trips, store_path, f"{store_path}-removals")
    assert_same_rows(trips, removed.select(trips.columns).unionByName(curated))
    assert 0 < TripStore(spark, store_path).trips().count() == curated.count()
    assert curate(
        curated, f"{store_path}-again", f"{store_path}-removals"
    ).removed.isEmpty()
