"""Helpers for running vectorized code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from holdfast.sources import files
from holdfast.sources.workspace import scratch_path

TASK_WORDS_SETTING = "spark.holdfast.llm.wordsInMemory"
BYTES_PER_WORD = 6

# Sized so that the arrays built from one chunk fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_CHUNK_ROWS = 1 << 14

_contexts_with_package = weakref.WeakSet()


def max_words_in_memory(spark: SparkSession) -> int:
    """Return the approximate number of words or hashes a task processes at once.

    Each uses up to 200 bytes of memory. This setting does not affect results.
    """
    return int(spark.conf.get(TASK_WORDS_SETTING, "1000000"))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so they can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # If the package is not a directory, it was already submitted as an archive.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = scratch_path(spark, "holdfast_tasks.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(context)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the vectorized code expects."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = _CHUNK_BYTES,
    max_rows: int = _CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, yielding a chunk once it reaches ``max_bytes`` of ``text`` or ``max_rows`` rows.

    Texts are never split, so the last row can take a chunk over ``max_bytes``.
    """
    buffer = []
    remaining_bytes = max_bytes
    remaining_rows = max_rows
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        start = 0
        while start < len(batch):
            cumulative_bytes = np.cumsum(
                sizes[start : start + remaining_rows], dtype=np.int64
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                len(cumulative_bytes),
            )
            buffer.append(batch.slice(start, num_rows))
            start = start + num_rows
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            remaining_rows = remaining_rows - num_rows
            if remaining_bytes <= 0 or remaining_rows == 0:
                yield pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = max_bytes
                remaining_rows = max_rows
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, **limits: int
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` (see ``iter_chunks``). It returns any number of rows as a dict of columns."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches, **limits)
        )

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func``, chunk by chunk, to a text column and any additional columns."""
    ship_package(spark)

    def to_record_batch(columns: pa.Array | tuple[pa.Array, ...]) -> pa.RecordBatch:
        text, *extra_columns = columns if isinstance(columns, tuple) else [columns]
        return pa.record_batch(
            [text, *extra_columns], names=["text", *map(str, range(len(extra_columns)))]
        )

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return (
            func(*chunk.columns)
            for batch in batches
            for chunk in iter_chunks([to_record_batch(batch)])
        )

    return arrow_udf(process_batches, result_type)
