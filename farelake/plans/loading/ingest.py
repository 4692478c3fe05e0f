"""Load landed months into the store, with an optional size budget.

Each month is cleaned and staged by a separate shuffle-free Spark job, and several jobs run concurrently.
Months are then checked against the size budget in the requested order and committed together with their ledger
entries. An interruption therefore loses only in-flight months, and a corrupt file fails only its own month.
"""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from enum import StrEnum
from itertools import islice
from operator import itemgetter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake import schemas
from farelake.errors import (
    SPARK_ERRORS,
    VerificationError,
    error_summary,
    is_unreadable_file,
)
from farelake.functions.sizes import DEFAULT_BUDGET_BYTES
from farelake.operators.cleaning import conform, missing_trip_columns
from farelake.operators.unions import union_all
from farelake.runtime.filesystem import Location
from farelake.runtime.session import create_local_dataframe
from farelake.sources.landing import LandingSource
from farelake.sources.publishing import working_beside, write_parquet
from farelake.sources.store import TripStore

MAX_CONCURRENT_MONTHS = 8

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in schemas.TRIP_COLUMNS)


class Status(StrEnum):
    """Load status of a month. Only written months count as finished; the rest are retried on the next run."""

    WRITTEN = "written"
    SKIPPED = "skipped"
    EMPTY = "empty"
    FAILED = "failed"
    NOT_REACHED = "not_reached"


@dataclass
class _LoadResult:
    source_month: date
    status: Status
    reason: str | None = None
    rows_read: int | None = None
    rows_kept: int | None = None
    rows_dropped: int | None = None
    tip_sum: float | None = None
    bytes_added: int = 0


def ingest(
    landing: LandingSource, store: TripStore, months: Sequence[date] | None = None
) -> DataFrame:
    """Load the given months (all landed months by default) and return their ledger entries.

    A month fails if its file is missing, unreadable or lacks a trip column. Any other error aborts the job.
    """
    return _LoadRun(landing, store, budget_bytes=None).run(
        landing.months() if months is None else months
    )


def backfill(
    landing: LandingSource,
    store: TripStore,
    latest_year: int,
    earliest_year: int,
    budget_bytes: int = DEFAULT_BUDGET_BYTES,
) -> DataFrame:
    """Load months newest first while the store is under budget, and return their ledger entries.

    The size is checked before each month, so the last one written may exceed the budget.
    """
    return _LoadRun(landing, store, budget_bytes).run(
        list_months_descending(latest_year, earliest_year)
    )


def list_months_descending(latest_year: int, earliest_year: int) -> list[date]:
    """List the months from December of ``latest_year`` back to January of ``earliest_year``."""
    years = range(latest_year, earliest_year - 1, -1)
    return [date(year, month, 1) for year in years for month in range(12, 0, -1)]


class _LoadRun:
    """A single ingestion run over a list of months."""

    def __init__(
        self, landing: LandingSource, store: TripStore, budget_bytes: int | None
    ) -> None:
        store.open_for_writing()
        self._landing = landing
        self._store = store
        self._budget = float("inf") if budget_bytes is None else budget_bytes
        self._started = datetime.now(UTC).replace(tzinfo=None)
        self._landed_bytes: dict[date, int] = {}
        self._not_loaded = {
            month: _LoadResult(month, Status.SKIPPED)
            for month in store.finished_months()
        }

    def run(self, months: Sequence[date]) -> DataFrame:
        months = list(dict.fromkeys(months))
        for month in set(months) - self._not_loaded.keys():
            self._check(month)

        store_bytes = self._store.size_bytes()
        entries = []
        committed_count = 0
        futures: dict[date, Future[_LoadResult]] = {}
        with working_beside(self._store.location) as staging_dir, ThreadPoolExecutor(
            MAX_CONCURRENT_MONTHS
        ) as pool:
            for index, month in enumerate(months):
                for upcoming_month in islice(
                    self._expected_to_fit(months[index:], store_bytes),
                    MAX_CONCURRENT_MONTHS,
                ):
                    if upcoming_month not in futures:
                        stage = inheritable_thread_target(self._store.spark)(
                            self._stage
                        )
                        futures[upcoming_month] = pool.submit(
                            stage, upcoming_month, staging_dir / str(upcoming_month)
                        )
                if store_bytes >= self._budget:
                    result = _LoadResult(month, Status.NOT_REACHED)
                else:
                    result = self._not_loaded.get(month) or futures[month].result()
                entries.append(
                    asdict(result)
                    | {"bytes_before": store_bytes, "recorded_at": self._started}
                )
                if result.status is Status.WRITTEN:
                    self._store.put_months(
                        {month: staging_dir / str(month)}, entries[committed_count:]
                    )
                    store_bytes, committed_count = (
                        store_bytes + result.bytes_added,
                        len(entries),
                    )
        if entries[committed_count:]:
            self._store.put_months({}, entries[committed_count:])
        self._read_back(
            {
                entry["source_month"]: entry["rows_kept"]
                for entry in entries
                if entry["rows_kept"]
            }
        )
        return create_local_dataframe(self._store.spark, entries, schemas.LEDGER)

    def _check(self, month: date) -> None:
        file_info = self._landing.describe(month)
        if file_info is None:
            reason = "no file has landed"
        elif file_info.columns is None:
            reason = file_info.error
        elif missing := missing_trip_columns(file_info.columns):
            reason = f"missing trip columns: {', '.join(missing)}"
        else:
            self._landed_bytes[month] = file_info.size_bytes
            return
        self._not_loaded[month] = _LoadResult(month, Status.FAILED, reason)

    def _expected_to_fit(
        self, months: Sequence[date], store_bytes: int
    ) -> Iterator[date]:
        """Yield loadable months expected to pass the budget check, using landed file sizes as estimates."""
        for month in months:
            if store_bytes < self._budget and month in self._landed_bytes:
                store_bytes += self._landed_bytes[month]
                yield month

    def _stage(self, month: date, output_dir: Location) -> _LoadResult:
        """Stage the month's complete rows, collecting input and output metrics during the write."""
        if not (landed_dfs := self._landing.read(month)):
            return _LoadResult(
                month,
                Status.EMPTY,
                rows_read=0,
                rows_kept=0,
                rows_dropped=0,
                tip_sum=0.0,
            )
        metrics = Observation()
        trips = union_all(map(conform, landed_dfs)).observe(
            metrics,
            F.expr("count(*) AS read"),
            F.expr(f"count_if({_IS_COMPLETE}) AS kept"),
            F.expr(f"sum(if({_IS_COMPLETE}, tip_amount, 0)) AS tips"),
        )
        try:
            write_parquet(trips.filter(_IS_COMPLETE), output_dir)
        except SPARK_ERRORS as error:
            if not is_unreadable_file(error):
                raise
            return _LoadResult(month, Status.FAILED, error_summary(error))
        rows_read, rows_kept, tip_sum = itemgetter("read", "kept", "tips")(metrics.get)
        return _LoadResult(
            month,
            Status.WRITTEN if rows_kept else Status.EMPTY,
            rows_read=rows_read,
            rows_kept=rows_kept,
            rows_dropped=rows_read - rows_kept,
            tip_sum=tip_sum or 0.0,
            bytes_added=(
                self._store.month_weight(output_dir, self._landed_bytes[month])
                if rows_kept
                else 0
            ),
        )

    def _read_back(self, expected_counts: Mapping[date, int]) -> None:
        """Verify that each month's row count in the store matches the number of rows written."""
        if not expected_counts:
            return
        trips = self._store.trips().filter(
            F.col("source_month").isin(list(expected_counts))
        )
        if (
            actual_counts := dict(trips.groupBy("source_month").count().collect())
        ) != expected_counts:
            raise VerificationError(
                f"wrote {expected_counts} rows, but the store holds {actual_counts}"
            )
