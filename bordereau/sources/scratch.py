"""Materialization of intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from bordereau.session import with_settings
from bordereau.sources.paths import SharedPath


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="bordereau-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def staging_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[SharedPath]:
    """Create a directory under the checkpoint root that is deleted when the ``with`` block exits."""
    return _get_checkpoint_root_path(spark).temporary_folder(prefix)


def session_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Create a directory under the checkpoint root that is deleted when the application exits."""
    return _get_checkpoint_root_path(spark).session_folder(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` eagerly and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_sized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet files, so that Spark plans joins from their actual size."""
    return _read_materialized(rows, session_folder(rows.sparkSession, "rows"))


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Run ``materialize_sized`` with ``shuffle_cleanup`` enabled."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize_sized(rows)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which executors delete each action's shuffle files as soon as it completes.

    The Spark setting is session-wide, so do not run other queries concurrently on the same session.
    """
    return with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``materialize_sized``, but delete the files when the ``with`` block exits."""
    with staging_folder(rows.sparkSession, "rows") as folder:
        yield _read_materialized(rows, folder)


def _get_checkpoint_root_path(spark: SparkSession) -> SharedPath:
    return SharedPath(spark, get_checkpoint_root(spark))


def _read_materialized(rows: DataFrame, folder: SharedPath) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
