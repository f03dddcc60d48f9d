"""Tests for checkpointing, staging and Spark session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from macroloom.session import TUNING, build_session
from macroloom.storage import workspace
from tests.support import settings


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = workspace.checkpoint_frame(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(checkpoint_dir) in file
        for file in workspace.stage_as_parquet(df, "test").inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_staging_removes_only_its_own_directory_on_error(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_df = workspace.stage_as_parquet(spark.range(3), "brief")
    with pytest.raises(KeyError), workspace.staged_briefly(
        staged_df, "brief"
    ) as temp_df:
        assert (temp_df.count(), len(list(checkpoint_dir.glob("brief-*")))) == (3, 2)
        raise KeyError
    assert (staged_df.count(), len(list(checkpoint_dir.glob("brief-*")))) == (3, 1)


def test_user_config_overrides_tuning_defaults(spark):
    override_key, default_key = TUNING
    with settings(spark, {override_key: "77"}):
        session = build_session()
        assert (session.conf.get(override_key), session.conf.get(default_key)) == (
            "77",
            TUNING[default_key],
        )
