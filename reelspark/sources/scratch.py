"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelspark.sources.location import Location, OwnedFolder

_application_folders: dict[tuple[str, str], str] = {}
_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def _get_application_folder(spark: SparkSession) -> Location:
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if cache_key not in _application_folders:
        folder = OwnedFolder.under(Location(spark, cache_key[1]), "reelspark")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return Location(spark, _application_folders[cache_key])


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the application's scratch folder, which is deleted when the application exits."""
    return (
        _current_scope.get() or _get_application_folder(spark)
    ) / f"{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created within the block on exit. Final results must be written elsewhere before then."""
    folder = OwnedFolder.under(_get_application_folder(spark), "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once by writing it to scratch storage as Parquet and reading it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = new_scratch_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
