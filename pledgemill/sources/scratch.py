"""Intermediate results, persisted to the cluster's shared folder to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pledgemill.errors import SettingsError
from pledgemill.sources import storage

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder that
    lasts until the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="pledgemill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def generate_unique_name(prefix: str) -> str:
    """Generate a folder, view or namespace name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that, by default, is deleted when the application exits."""
    folder = storage.TemporaryFolder(
        spark, get_shared_folder(spark), generate_unique_name(prefix)
    )
    cleanup_stack = _cleanup.get()
    if cleanup_stack is not None:
        cleanup_stack.callback(folder.discard)
    return folder.location


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Required for long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that all downstream steps see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, prefix: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Materialize as Parquet. Prefer this to `checkpoint` for wide results read only in part."""
    spark = df.sparkSession
    location = storage.join_path(create_scratch_folder(spark, prefix), "rows")
    df.write.options(**(options or {})).parquet(location)
    return storage.read_parquet(spark, df.schema, location)
