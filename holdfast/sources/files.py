"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and authority."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. Return an empty list if the path does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List files at or directly under ``path`` that Spark skips because their names start with ``_`` or ``.``."""
    fs, hadoop_path = _locate(spark, path)
    is_file = fs.isFile(hadoop_path)
    statuses = (
        fs.globStatus(hadoop_path if is_file else hadoop_path.suffix("/[_.]*")) or ()
    )
    return [
        status.getPath().toString()
        for status in statuses
        if status.isFile() and status.getPath().getName()[0] in "_."
    ]


def get_file_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size and modification time."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    (source_fs, source_path), (target_fs, target_path) = _locate(
        spark, source
    ), _locate(spark, target)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(source_fs, source_path, target_fs, target_path, False, source_fs.getConf())


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``path`` of each input file, including empty ones, and the file count. The list stays in the JVM."""
    spark = df.sparkSession
    jvm = df.sparkSession._jvm
    paths = df._jdf.inputFiles()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_ds = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths), string_encoder
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path"), len(paths)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a report or a marker."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file. Return an empty string if it is missing or a failed write left its checksum incomplete."""
    try:
        return read_text(spark, path) if exists(spark, path) else ""
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return ""
        raise


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/holdfast-{uuid.uuid4().hex}"
        self._file_system, self._location = _locate(spark, self.path)
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"Cannot create a working folder under {parent}")
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
