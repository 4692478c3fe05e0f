"""Test that publishing recovers from a crash at any point and never deletes existing data."""

import pytest

from farelake.runtime.filesystem import Location, require_disjoint_paths
from farelake.sources.publishing import (
    OverwriteMode,
    publishing,
    recover,
    replace_table,
    write_parquet,
)
from tests.helpers import SimulatedCrash, assert_same_rows, stopped_after_moves, make_df

SCHEMA = "value string, part int"
EXISTING_ROWS = [("old", 1), ("old", 2)]
NEW_ROWS = [("new", 2), ("new", 3)]
EXPECTED_ROWS_BY_MODE = {
    OverwriteMode.EVERYTHING: NEW_ROWS,
    OverwriteMode.PARTITIONS: [EXISTING_ROWS[0], *NEW_ROWS],
    OverwriteMode.NOTHING: EXISTING_ROWS + NEW_ROWS,
}


@pytest.mark.parametrize("moves", range(4))
@pytest.mark.parametrize("replaces", OverwriteMode)
def test_recovery_completes_interrupted_commit(spark, tmp_path, replaces, moves):
    target = str(tmp_path / "table")
    replace_table(make_df(spark, SCHEMA, EXISTING_ROWS), target, ["part"])
    with stopped_after_moves(moves), publishing(spark, target, replaces) as staging_dir:
        write_parquet(make_df(spark, SCHEMA, NEW_ROWS), staging_dir, ["part"])
    for _ in range(2):
        recover(Location(spark, target))
        assert_same_rows(spark.read.parquet(target), EXPECTED_ROWS_BY_MODE[replaces])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    target = str(tmp_path / "table")
    replace_table(make_df(spark, SCHEMA, EXISTING_ROWS), target)
    with pytest.raises(SimulatedCrash), publishing(
        spark, target, OverwriteMode.EVERYTHING
    ) as staging_dir:
        write_parquet(make_df(spark, SCHEMA, NEW_ROWS), staging_dir)
        raise SimulatedCrash
    recover(Location(spark, target))
    assert_same_rows(spark.read.parquet(target), EXISTING_ROWS)


def test_replaced_data_is_backed_up(spark, tmp_path):
    for rows in (EXISTING_ROWS, NEW_ROWS):
        published = replace_table(
            make_df(spark, SCHEMA, rows), str(tmp_path / "odd [name] 100%")
        )
    assert_same_rows(published, NEW_ROWS)
    [backup_path] = (tmp_path / "_odd [name] 100%.work/replaced").glob("*/*")
    assert_same_rows(
        spark.read.parquet(Location(spark, str(backup_path)).pattern), EXISTING_ROWS
    )


@pytest.mark.parametrize(
    "target",
    ["/data/trips", "/data/trips/", "/data", "/data/trips/out", "/data/x/../trips"],
)
def test_rejects_overlapping_source_and_target_paths(spark, target):
    require_disjoint_paths(spark, "/data/trips", "/data/trips-compacted")
    with pytest.raises(ValueError):
        require_disjoint_paths(spark, "/data/trips", target)
