"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StarloomError
from starloom.runtime.filesystem import OwnedFolder

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StarloomError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new folder, not yet created, in the active scratch scope or else in the shared folder."""
    return OwnedFolder(spark, _current_scope.get() or get_shared_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope; everything materialized within it is deleted on exit."""
    folder = new_scratch_folder(spark, "scope")
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.discard()


def materialize(
    df: DataFrame, session: SparkSession | None = None, **options
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using ``session`` if given.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint, it supports
    column pruning and gives the optimizer accurate size statistics. ``options`` are passed to the writer.
    """
    spark = session or df.sparkSession
    path = new_scratch_folder(spark, "rows").path
    df.write.parquet(path, **options)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], **options
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    path = new_scratch_folder(spark, "rows").path
    with scratch_scope(spark):
        df = job()
        df.write.parquet(path, **options)
    return spark.read.schema(df.schema).parquet(path)
