"""CLI subcommands that run the library's jobs on user-supplied paths."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.catalog import QUERIES
from farelake.errors import FarelakeError
from farelake.functions.sizes import (
    DEFAULT_BAND,
    DEFAULT_BUDGET_BYTES,
    GIB,
    MIB,
    SizeBand,
)
from farelake.operators.cleaning import conform
from farelake.operators.unions import union_all
from farelake.plans.files import compaction, inventory, refiling, resizing
from farelake.plans.loading import corrections, drift, end_to_end, inspection
from farelake.plans.loading import ingest as loading
from farelake.plans.lookups import zones as zone_jobs
from farelake.plans.quality import curation, repeats
from farelake.plans.quality import quarantine as screening
from farelake.plans.scaling import reports
from farelake.plans.tips import distribution, rankings
from farelake.plans.tips.totals import TipTotals
from farelake.runtime.filesystem import Location, require_disjoint_paths
from farelake.sources import publishing
from farelake.sources.landing import FolderLandingSource
from farelake.sources.listing import list_files
from farelake.sources.lookups import read_csv_records, read_zones
from farelake.sources.run_logs import read_run_log
from farelake.sources.store import TripStore
from farelake.streaming import feeds, intake, live_demand, live_tips

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}

_MIN_MIB = DEFAULT_BAND.min_bytes / MIB
_MAX_MIB = DEFAULT_BAND.max_bytes / MIB
_BUDGET_GIB = DEFAULT_BUDGET_BYTES / GIB


def _command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def tips(
    spark: SparkSession, store: str, zones: str | None = None, by: str = "borough"
) -> DataFrame:
    """Compute the mean tip per drop-off borough, zone or location id."""
    trips = TripStore(spark, store).trips()
    if by == "location":
        return rankings.compute_mean_tip_by_location(trips)
    rank_fn = rankings.rank_zones if by == "zone" else rankings.rank_boroughs
    return rank_fn(trips, _load_zones(spark, zones))


@_command
def inspect(spark: SparkSession, source: str) -> DataFrame:
    """Preview a landing file before and after column selection, and profile its columns."""
    views = inspection.inspect_files(spark, source)
    for preview in (views.first_rows, views.first_rows_kept):
        preview.orderBy("file_name", "row_no").show()
    return views.profile


@_command
def ingest(
    spark: SparkSession, landing: str, store: str, months: list[date] | None = None
) -> DataFrame:
    """Load monthly landing files into the store. Fails at the end if any month failed."""
    outcomes = loading.ingest(
        FolderLandingSource(spark, landing), TripStore(spark, store), months
    )
    if failed := outcomes.filter(
        outcomes.status == loading.Status.FAILED.value
    ).collect():
        outcomes.show(outcomes.count(), truncate=False)
        raise FarelakeError(
            "; ".join(
                f"{row.source_month:%Y-%m} failed: {row.reason}" for row in failed
            )
        )
    return outcomes


@_command
def backfill(
    spark: SparkSession,
    landing: str,
    store: str,
    latest_year: int,
    earliest_year: int,
    budget_gib: float = _BUDGET_GIB,
) -> DataFrame:
    """Load months newest first until the store reaches its storage budget."""
    source = FolderLandingSource(spark, landing)
    trip_store = TripStore(spark, store)
    return loading.backfill(
        source, trip_store, latest_year, earliest_year, int(budget_gib * GIB)
    )


@_command
def correct(
    spark: SparkSession, landing: str, store: str, months: list[date]
) -> DataFrame:
    """Overwrite stored months with their corrected versions from the landing directory."""
    corrected_trips = union_all(
        conform(df, carry=["source_month"])
        for df in _read_landing_months(spark, landing, months)
    )
    return corrections.apply_corrections(TripStore(spark, store), corrected_trips)


@_command
def value_drift(
    spark: SparkSession, landing: str, store: str, months: list[date]
) -> DataFrame:
    """Report value drift between landing data and the store before loading, largest KS distance first."""
    report = drift.compute_value_drift(
        _read_landing_months(spark, landing, months), TripStore(spark, store).trips()
    )
    return report.orderBy("ks_distance", ascending=False)


@_command
def ledger(spark: SparkSession, store: str) -> DataFrame:
    """Show the per-month outcome of every load, latest first."""
    return (
        TripStore(spark, store)
        .ledger()
        .orderBy("recorded_at", "source_month", ascending=False)
    )


@_command
def recover(spark: SparkSession, target: str) -> None:
    """Complete an interrupted commit to a store or table."""
    publishing.recover(Location(spark, target))


@_command
def manifest(
    spark: SparkSession,
    source: str,
    min_mib: float = _MIN_MIB,
    max_mib: float = _MAX_MIB,
) -> DataFrame:
    """List the Parquet files under a directory with their month, size and size class."""
    return inventory.build_manifest(
        list_files(spark, source), _size_band_from_mib(min_mib, max_mib)
    )


@_command
def compact(
    spark: SparkSession,
    source: str,
    target: str,
    min_mib: float = _MIN_MIB,
    max_mib: float = _MAX_MIB,
) -> DataFrame:
    """Run one compaction pass into a separate directory: split large files in two and merge small ones in pairs."""
    return compaction.compact_folder(
        spark, source, target, _size_band_from_mib(min_mib, max_mib)
    ).orderBy("folder", "out_no")


@_command
def compact_store(
    spark: SparkSession,
    store: str,
    target: str,
    min_mib: float = _MIN_MIB,
    max_mib: float = _MAX_MIB,
) -> DataFrame:
    """Like compact, but preserve each trip's source month, even if it is only recorded in the file name."""
    report = compaction.compact_store(
        TripStore(spark, store), target, _size_band_from_mib(min_mib, max_mib)
    )
    return report.orderBy("folder", "out_no")


@_command
def resize(
    spark: SparkSession,
    source: str,
    target: str,
    min_mib: float = _MIN_MIB,
    max_mib: float = _MAX_MIB,
) -> DataFrame:
    """Rewrite a table into a separate directory until at most one file is outside the target size range."""
    return resizing.resize_folder(
        spark, source, target, _size_band_from_mib(min_mib, max_mib)
    ).orderBy("file_name")


@_command
def refile(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Copy the store into a table partitioned by pickup month."""
    require_disjoint_paths(spark, store, target)
    return refiling.repartition_by_pickup_month(TripStore(spark, store).trips(), target)


@_command
def deduplicate(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Write a deduplicated copy of the store, and count trips by number of occurrences."""
    distinct_trips = repeats.write_distinct_trips(
        _read_numbered_trips(spark, store, target), target
    )
    return distinct_trips.groupBy("copies").count().orderBy("copies")


@_command
def quarantine(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Split the store into accepted and quarantined trips, and count the latter by failed quality checks."""
    result = screening.quarantine(_read_numbered_trips(spark, store, target), target)
    return result.quarantined.groupBy(*screening.build_quality_checks()).count()


@_command
def curate(spark: SparkSession, store: str, target: str, removals: str) -> DataFrame:
    """Copy the store without duplicates, cancelled charges or implausible trips, and count the removed rows."""
    require_disjoint_paths(spark, store, removals)
    curated = curation.curate(
        _read_numbered_trips(spark, store, target), target, removals
    )
    return (
        curated.removed.groupBy("source_month", "outcome")
        .count()
        .orderBy("source_month", "outcome")
    )


@_command
def sample(spark: SparkSession, store: str, zones: str, target: str) -> DataFrame:
    """Write a sample stratified by borough, and estimate the borough report from it."""
    trips = _read_numbered_trips(spark, store, target)
    return distribution.estimate_from_sample(
        distribution.write_borough_sample(trips, _load_zones(spark, zones), target)
    )


@_command
def tip_totals(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Incrementally update per-zone tip totals from the store, reading only the missing months."""
    require_disjoint_paths(spark, store, target)
    trips = TripStore(spark, store).trips()
    totals = TipTotals(spark, target)
    totals.build(trips)
    totals.merge(trips)
    return totals.read()


@_command
def zones_to_json(spark: SparkSession, zone_csv: str, target: str) -> DataFrame:
    """Convert the zone CSV to the id-keyed JSON lookup used by the reports."""
    require_disjoint_paths(spark, zone_csv, target)
    return zone_jobs.convert_zone_csv(read_csv_records(spark, zone_csv), target)


@_command
def update_zones(spark: SparkSession, zone_csv: str, target: str) -> DataFrame:
    """Merge a new version of the zone CSV into a Parquet zone table."""
    require_disjoint_paths(spark, zone_csv, target)
    return zone_jobs.update_zone_table(read_csv_records(spark, zone_csv), target)


@_command
def run_all(
    spark: SparkSession,
    landing: str,
    zone_csv: str,
    target: str,
    min_mib: float = _MIN_MIB,
    max_mib: float = _MAX_MIB,
) -> DataFrame:
    """Load all monthly landing files, compact them, build the zone lookup and rank the boroughs."""
    records = read_csv_records(spark, zone_csv)
    return end_to_end.load_and_rank_boroughs(
        FolderLandingSource(spark, landing),
        records,
        target,
        _size_band_from_mib(min_mib, max_mib),
    )


@_command
def scaling(spark: SparkSession, log: str, experiment: str) -> DataFrame:
    """Compare the median run times of a scaling experiment with ideal linear scaling."""
    experiment_type = reports.Experiment[experiment]
    return reports.build_scaling_report(
        read_run_log(spark, log), experiment_type
    ).orderBy("log_name", experiment_type.value)


@_command
def append_runs(spark: SparkSession, source: str, log: str) -> None:
    """Append benchmark runs from a CSV file to a log directory."""
    require_disjoint_paths(spark, source, log)
    reports.log_runs(read_run_log(spark, source), log)


@_command
def stream(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    checkpoint: str,
    zones: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job that updates a table as files arrive in a directory.

    The ingest job writes rejected rows to TARGET-rejects.
    """
    require_disjoint_paths(spark, source, target)
    target = target.rstrip("/")
    schema = schemas.FILE_LISTING if job == "compaction-triggers" else schemas.RAW_TRIPS
    stream_df = feeds.read_file_stream(spark, source, schema)
    writer = {
        "ingest": lambda: intake.store_or_reject(
            stream_df, target, f"{target}-rejects"
        ),
        "deduplicate": lambda: intake.append_deduplicated_trips(stream_df, target),
        "drop-rates": lambda: intake.monitor_drop_rates(stream_df, target),
        "compaction-triggers": lambda: intake.monitor_folders(stream_df, target),
        "borough-tips": lambda: live_tips.maintain_borough_ranking(
            stream_df, _load_zones(spark, zones), target
        ),
        "sliding-tips": lambda: live_tips.maintain_sliding_window_tips(
            stream_df, _load_zones(spark, zones), target
        ),
        "latest-trips": lambda: live_tips.keep_latest_trips(stream_df, target),
        "hourly-demand": lambda: live_demand.keep_hourly_demand(stream_df, target),
        "sessions": lambda: live_demand.maintain_pickup_sessions(stream_df, target),
    }[job]()
    if every:
        feeds.start_stream(writer, checkpoint, every).awaitTermination()
    else:
        feeds.run_available_now(writer, checkpoint)


@_command
def stored_trips(spark: SparkSession, store: str) -> DataFrame:
    """Build the stored_trips input table for queries: the store's trips with row ids and file paths."""
    return TripStore(spark, store).numbered_trips()


@_command
def lake_files(spark: SparkSession, source: str) -> DataFrame:
    """Build the lake_files input table for queries: a listing of the files under a directory."""
    return list_files(spark, source)


@_command
def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a catalog query on a directory of tables."""
    return QUERIES[name](spark, tables)


def _size_band_from_mib(min_mib: float, max_mib: float) -> SizeBand:
    return SizeBand(int(min_mib * MIB), int(max_mib * MIB))


def _read_landing_months(
    spark: SparkSession, landing: str, months: list[date]
) -> list[DataFrame]:
    source = FolderLandingSource(spark, landing)
    if missing_months := set(months) - set(source.months()):
        raise FileNotFoundError(f"no file has landed for {min(missing_months):%Y-%m}")
    return [df for month in sorted(set(months)) for df in source.read(month)]


def _load_zones(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        raise ValueError("--zones is needed to find boroughs")
    return read_zones(spark, path)


def _read_numbered_trips(spark: SparkSession, store: str, target: str) -> DataFrame:
    require_disjoint_paths(spark, store, target)
    return TripStore(spark, store).numbered_trips()
