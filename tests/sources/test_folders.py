from pathlib import Path
from unittest.mock import Mock

import pytest

from riskloom.sources import folders


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in folders.materialize(spark.range(3)).inputFiles()
    )
    assert folders.checkpoint_dataframe(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_root(session)


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with folders.scratch_folder(spark, "work", str(tmp_path)) as scratch_dir:
        Path(scratch_dir, "dropped").touch()
    assert folders.list_child_names(spark, str(tmp_path)) == ["kept"]


def test_list_child_names_handles_special_characters(spark, tmp_path):
    assert folders.list_child_names(spark, str(tmp_path)) == []
    assert folders.list_child_names(spark, str(tmp_path / "missing")) == []
    names = ["a, b", "day=2024-01-01", "line\nbreak", "é%20"]
    for name in names:
        (tmp_path / name).mkdir()
    assert folders.list_child_names(spark, str(tmp_path)) == names
