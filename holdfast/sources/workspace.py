"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZE_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which also becomes Spark's own checkpoint folder.

    Only a session that runs on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = files.TemporaryFolder(
            spark, f"file://{tempfile.gettempdir()}"
        ).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory for data that is deleted on application exit."""
    return f"{files.TemporaryFolder(spark, resolve_checkpoint_dir(spark)).path}/{name}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the checkpoint directory and reading it back."""
    temp_dir = files.TemporaryFolder(
        df.sparkSession, resolve_checkpoint_dir(df.sparkSession)
    )
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(temp_dir.remove)
    return store(df, f"{temp_dir.path}/{name}")


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete tables that ``materialize`` wrote in the block. Only for jobs that return persisted results."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class Workspace:
    """Context manager that stores a job's intermediate tables in a dedicated directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables = itertools.count()

    def __enter__(self) -> Workspace:
        self._folder = files.TemporaryFolder(
            self._spark, resolve_checkpoint_dir(self._spark)
        )
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{next(self._tables)}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in this workspace. The result is only readable inside the ``with`` block."""
        return store(df, self.path(name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table, clean up its shuffle files, and read the table back."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        # A row can be megabytes in size, so the writer must check its buffer sooner than the default 100 rows.
        df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Temporarily apply ``settings``. Keys already set on the session are replaced only if ``override`` is true."""
    current_conf = {key: spark.conf.get(key, None) for key in settings}
    conf_to_restore = {
        key: value for key, value in current_conf.items() if override or value is None
    }
    for key in conf_to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in conf_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Arrow makes it a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
