"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from macroloom.storage.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="macroloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(purpose: str) -> str:
    """Generate a unique name prefixed with ``purpose``."""
    return f"{purpose}-{uuid.uuid4().hex}"


def unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(purpose)}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage with a reliable checkpoint."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage_as_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as Parquet and read it back.

    Unlike ``checkpoint_frame``, this gives downstream queries pruning and accurate size statistics.
    """
    return _write_and_reload(frame, unique_path(frame.sparkSession, purpose))


@contextmanager
def staged_briefly(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage ``frame`` as Parquet in a new temporary directory that is deleted on exit."""
    spark = frame.sparkSession
    with Folder(spark, shared_folder(spark)).scratch(purpose) as temp_dir:
        yield _write_and_reload(frame, f"{temp_dir}/rows")


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
