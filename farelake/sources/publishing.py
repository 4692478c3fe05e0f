"""Crash-safe writes using a staged commit protocol.

Spark's overwrite mode deletes the old data before the new data is committed, and its append mode can duplicate
rows after a crash. Here a job writes to a staging folder next to the target, and only a completed write
is moved into place. If the commit is interrupted, the next job on that target completes it first. Until then,
the library's readers raise an error for that target.

Replaced data is archived to ``_<target>.work/replaced/<time>`` next to the target, where it can be restored
or expired. The exception is a job that repeatedly overwrites its own output, such as a stream, which deletes
the versions it wrote itself. Concurrent writes to the same target are not supported.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from enum import Enum
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.errors import UnfinishedChangeError
from farelake.runtime.filesystem import Location, ManagedFolder

# Empty marker folders that record a commit's removals and progress.
_REMOVALS = "retires"
_WRITTEN_MARKER = "written"
_CLEARED = "cleared"
_RECOVERED_MARKER = "recovered"


class OverwriteMode(Enum):
    """Which existing data a commit overwrites, in addition to paths passed to :func:`mark_for_removal`."""

    EVERYTHING = "everything"
    PARTITIONS = "partitions"
    NOTHING = "nothing"


@contextmanager
def publishing(
    spark: SparkSession,
    target: str,
    replaces: OverwriteMode,
    own: set[str] | None = None,
) -> Iterator[Location]:
    """Yield a staging path and commit its contents to ``target`` if the block succeeds.

    The block may use siblings of the staging path as scratch space. A job that publishes repeatedly passes
    the same ``own`` set each time; it tracks the URIs the job published, which are not archived when replaced.
    """
    destination = Location(spark, target)
    own = set() if own is None else own
    recover(destination)
    commit_dir = ManagedFolder(
        _get_work_folder(destination), f"changes/{_new_commit_id()}"
    )
    staging_path = commit_dir / replaces.value
    try:
        yield staging_path
    except Exception:
        commit_dir.remove()
        raise
    replaced_paths = _list_replaced_paths(commit_dir, destination, replaces)
    published_uris = [
        old_path.uri for old_path, new_path in replaced_paths if new_path.exists()
    ]
    (commit_dir / _WRITTEN_MARKER).make_folder()
    _commit_staged(commit_dir, destination, replaces, own)
    own.difference_update(old_path.uri for old_path, _ in replaced_paths)
    own.update(published_uris)
    commit_dir.remove()


def mark_for_removal(staging_path: Location, relative_path: str) -> None:
    """Mark a file or folder for removal from the target when the staged write is committed."""
    (staging_path.parent / _REMOVALS / quote(relative_path, safe="")).make_folder()
    staging_path.make_folder()


@contextmanager
def working_beside(target: Location) -> Iterator[Location]:
    """Yield a temporary folder next to the target, from which files can be renamed into it."""
    folder = ManagedFolder(_get_work_folder(target), f"working/{_new_commit_id()}")
    try:
        yield folder
    finally:
        folder.remove()


def recover(target: Location) -> None:
    """Complete any commits that an interrupted job fully staged but did not move into place."""
    for commit_dir in _list_pending_commits(target):
        for mode in OverwriteMode:
            _commit_staged(commit_dir, target, mode)
        (commit_dir / _RECOVERED_MARKER).make_folder()


def require_no_pending_commit(target: Location) -> None:
    """Raise UnfinishedChangeError if the target has an in-progress or interrupted commit. Called by readers."""
    if _list_pending_commits(target):
        raise UnfinishedChangeError(
            f"{target.uri} is in the middle of a change; if no job is writing to it, run 'farelake recover' on it"
        )


def write_parquet(
    df: DataFrame, path: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write Snappy-compressed Parquet to a path that must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path.uri, compression="snappy")


def replace_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    own: set[str] | None = None,
) -> DataFrame:
    """Replace the Parquet table at ``target`` with ``df`` and return the table read back from storage."""
    spark = df.sparkSession
    with publishing(spark, target, OverwriteMode.EVERYTHING, own) as staging_path:
        write_parquet(df, staging_path, partition_by)
    return spark.read.schema(df.schema).parquet(Location(spark, target).pattern)


def _new_commit_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def _get_work_folder(target: Location) -> Location:
    return target.parent / f"_{target.name}.work"


def _list_pending_commits(target: Location) -> list[Location]:
    staged_commits = (
        marker.parent
        for marker in _get_work_folder(target).glob(f"changes/*/{_WRITTEN_MARKER}")
    )
    return [
        commit_dir
        for commit_dir in staged_commits
        if not (commit_dir / _RECOVERED_MARKER).exists()
    ]


def _list_replaced_paths(
    commit_dir: Location, target: Location, replaces: OverwriteMode
) -> list[tuple[Location, Location]]:
    """Pair each target path the commit removes with its staged replacement, which may not exist."""
    staging_path = commit_dir / replaces.value
    if replaces is OverwriteMode.EVERYTHING:
        return [(target, staging_path)]
    relative_paths = {
        unquote(marker.name) for marker in commit_dir.glob(f"{_REMOVALS}/*")
    }
    if replaces is OverwriteMode.PARTITIONS:
        relative_paths.update(partition.name for partition in staging_path.glob("*=*"))
    return [(target / path, staging_path / path) for path in sorted(relative_paths)]


def _commit_staged(
    commit_dir: Location,
    target: Location,
    replaces: OverwriteMode,
    own: Collection[str] = (),
) -> None:
    staging_path = commit_dir / replaces.value
    if not staging_path.exists():
        return
    cleared_marker = commit_dir / _CLEARED
    if not cleared_marker.exists():
        archive_dir = _get_work_folder(target) / f"replaced/{commit_dir.name}"
        discard_dir = commit_dir / "superseded"
        for old_path, _ in _list_replaced_paths(commit_dir, target, replaces):
            if old_path.exists():
                old_path.move_to(
                    (discard_dir if old_path.uri in own else archive_dir)
                    / old_path.name
                )
        cleared_marker.make_folder()
    staging_path.move_to(target)
