"""Test that intermediate results are written to the cluster's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from farelake.errors import FarelakeError
from farelake.runtime import scratch


def test_materialize_writes_under_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    original_conf_get = spark.conf.get

    def fake_conf_get(name, *default):
        return (
            str(tmp_path)
            if name == "spark.checkpoint.dir"
            else original_conf_get(name, *default)
        )

    monkeypatch.setattr(spark.conf, "get", fake_conf_get)
    monkeypatch.setattr(scratch, "_application_folders", {})
    materialized, count = scratch.materialize_with_count(spark.range(5))
    assert count == materialized.count() == 5
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(tmp_path)
        for uri in materialized.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        applicationId="unconfigured", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(FarelakeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_release_deletes_files_only_for_materialized_dataframes(spark):
    materialized = scratch.materialize(spark.range(5))
    file = Path(materialized.inputFiles()[0].removeprefix("file://"))
    scratch.release(spark.read.parquet(str(file.parent)))
    assert file.exists()
    scratch.release(materialized)
    assert not file.parent.exists()
