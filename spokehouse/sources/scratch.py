"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.files import TemporaryFolder

_LOCAL_FOLDER_LOCK = Lock()
# Scratch folders created during the current `materialize_and_clean_up` computation.
_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("steps")


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="spokehouse-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _LOCAL_FOLDER_LOCK:
        return f"file:{_get_local_folder().name}"


def new_scratch_location(spark: SparkSession) -> str:
    """Return a shared storage path that does not exist yet and is deleted on application exit."""
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/spokehouse-scratch")
    _scratch_folders.get([]).append(folder)
    return f"{folder.uri()}/rows"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it gives the
    optimizer accurate size statistics and allows column pruning on later reads. The files are
    deleted on application exit.
    """
    spark = df.sparkSession
    location = new_scratch_location(spark)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch files.

    Intended for small results with large intermediates. ``compute`` must not expose any other
    DataFrame, since its backing files may be deleted.
    """
    token = _scratch_folders.set(intermediate_folders := [])
    try:
        df = compute()
    finally:
        _scratch_folders.reset(token)
    result = materialize(df)
    for folder in intermediate_folders:
        folder.remove()
    return result
