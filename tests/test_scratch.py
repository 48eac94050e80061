"""Tests for the checkpoint and staging directories that hold intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tieout import Workspace
from tieout.sources.files import OutputFolder
from tieout.sources.scratch import IterationStager, shared_folder, staged


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared")
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn", None))


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(shared_folder(make_session("local[2]", None))).is_dir()


def test_staged_tables_and_new_workspaces_use_shared_folder(spark):
    assert all(
        shared_folder(spark) in file for file in staged(spark.range(3)).inputFiles()
    )
    first = Workspace.fresh(spark, "job")
    second = Workspace.fresh(spark, "job")
    assert first.root.startswith(shared_folder(spark))
    assert first.root != second.root


def test_iteration_stager_keeps_only_latest_iteration(spark):
    def list_staging_dirs():
        return set(
            Path(shared_folder(spark).removeprefix("file:")).glob("tieout/stage-*")
        )

    stager, df = IterationStager(), staged(spark.range(3))
    initial_dirs = list_staging_dirs()
    for _ in range(3):
        df = stager(df.selectExpr("id + 1 AS id"))
    assert (
        initial_dirs < list_staging_dirs()
        and len(list_staging_dirs() - initial_dirs) == 1
    )
    assert sorted(row.id for row in df.collect()) == [3, 4, 5]


def test_discard_preserves_preexisting_folder(spark, tmp_path):
    OutputFolder(spark, str(tmp_path)).discard()
    assert tmp_path.is_dir()
