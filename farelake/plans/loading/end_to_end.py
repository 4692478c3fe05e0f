"""End-to-end pipeline from landed files to the borough ranking."""

from pyspark.sql import DataFrame

from farelake.functions.sizes import DEFAULT_BAND, SizeBand
from farelake.plans.files.compaction import refresh_compacted_store
from farelake.plans.loading.ingest import ingest
from farelake.plans.tips.rankings import rank_boroughs
from farelake.sources.landing import LandingSource
from farelake.sources.lookups import (
    ZONES_DOCUMENT,
    read_zones,
    write_zone_document,
    parse_zone_csv,
)
from farelake.sources.store import TripStore


def load_and_rank_boroughs(
    landing: LandingSource,
    zone_records: DataFrame,
    warehouse_dir: str,
    size_band: SizeBand = DEFAULT_BAND,
) -> DataFrame:
    """Load all landed months, compact them, publish the zone lookup and rank boroughs by mean tip.

    Writes ``store``, ``compacted`` and ``zones.json`` under ``warehouse_dir``. The store and its ledger
    are retained after compaction and every stage is idempotent, so an interrupted run is safe to rerun.
    Compaction is skipped when there are no new months.
    """
    spark = zone_records.sparkSession
    store = TripStore(spark, f"{warehouse_dir}/store")
    compacted_path = f"{warehouse_dir}/compacted"
    lookup_path = f"{warehouse_dir}/{ZONES_DOCUMENT}"

    ingest(landing, store)
    store.location.make_folder()
    refresh_compacted_store(store, compacted_path, size_band)
    write_zone_document(parse_zone_csv(zone_records), lookup_path)
    return rank_boroughs(
        TripStore(spark, compacted_path).trips(), read_zones(spark, lookup_path)
    )
