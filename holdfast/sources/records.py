"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark's CSV reader assigns each multiline file to a single task. Its text reader splits files, but a line alone does
not show whether it starts inside quotes. This module tracks the quote state of each *split* for both possible entry
states during the scan, then chains the per-split summaries in file order to resolve the actual state. Only the lines
of multiline records need a shuffle to be reassembled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.csv_text import ends_in_quotes, strip_carriage_return
from holdfast.functions.parsing import decode_utf8
from holdfast.limits import broadcast_if_small
from holdfast.sources.workspace import materialize

# Quote state at the start of a line or split. The column suffixes _0 and _1 give the assumed entry state.
_OUTSIDE, _INSIDE = 0, 1
_ENTRY_STATES = (_OUTSIDE, _INSIDE)

_TRACE_SCHEMA = "struct<line: int, is_first_text: boolean, open_0: int, depth_0: int, open_1: int, depth_1: int>"


@dataclass(frozen=True)
class CsvRecords:
    """``records`` has ``file``, ``start`` and ``record`` for every non-empty record, with undecodable bytes dropped.

    ``headers`` has the same columns for the first record of each file. ``unclosed`` lists each ``file`` that ends
    inside quotes. The unterminated record may span almost the entire file, so it is never assembled.
    """

    records: DataFrame
    headers: DataFrame
    unclosed: DataFrame


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n")


def assemble_csv_records(lines_df: DataFrame) -> CsvRecords:
    """Assemble CSV records from the output of ``read_text_lines``."""
    traced_df = materialize(_trace_quote_state(lines_df), "lines")
    irregular_df = materialize(_find_irregular_splits(traced_df), "splits")
    line_offset = _column_for_entry_state("depth")
    resolved_df = traced_df.join(
        broadcast_if_small(irregular_df, irregular_df.count()),
        ["file", "split"],
        "left",
    ).withColumns(
        {
            "start": coalesce(_position(col("line") - line_offset), "open_since"),
            "is_whole": line_offset.eqNullSafe(0)
            & (_column_for_entry_state("open") == _OUTSIDE),
        }
    )
    # Include the first non-empty line of each split, because one of them is the header.
    should_assemble = (~col("is_whole") | col("is_first_text")) & ~col(
        "start"
    ).eqNullSafe(col("never_closed"))
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    record = strip_carriage_return(array_join(sorted_lines["text"], "\n")).alias(
        "record"
    )
    assembled_df = materialize(
        resolved_df.where(should_assemble)
        .groupBy("file", "start", "is_whole")
        .agg(record),
        "stitched",
    )

    single_line_df = resolved_df.where(col("is_whole") & ~_is_empty(col("text")))
    single_line_df = single_line_df.select(
        "file", "start", strip_carriage_return(col("text")).alias("record")
    )
    header_aggs = F.min("start").alias("start"), min_by("record", "start").alias(
        "record"
    )
    return CsvRecords(
        records=single_line_df.unionByName(
            assembled_df.where(~col("is_whole")).drop("is_whole")
        ),
        headers=assembled_df.groupBy("file").agg(*header_aggs),
        unclosed=irregular_df.where(col("never_closed").isNotNull())
        .select("file")
        .distinct(),
    )


def _trace_quote_state(lines_df: DataFrame) -> DataFrame:
    """Compute each line's ending quote state (``open``) and offset in its record (``depth``) per split entry state."""
    text = col("text")
    numbered_df = lines_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("sequence"),
        decode_utf8(col("value")).alias("text"),
    )
    transitions = [
        ends_in_quotes(text, entry == _INSIDE).cast("byte") for entry in _ENTRY_STATES
    ]
    trace = _make_quote_state_udf()(
        xxhash64("file", "block"), (~_is_empty(text)).cast("byte"), *transitions
    )
    split = struct("block", (col("sequence") - col("trace.line")).alias("run"))
    return numbered_df.withColumn("trace", trace).select(
        "file", split.alias("split"), "text", "trace.*"
    )


def _make_quote_state_udf() -> Callable[..., Column]:
    """Build an Arrow UDF that is the line-level equivalent of ``_accumulate_quote_state``.

    A window function would shuffle the lines, whereas the UDF only reads a few flags per line during the scan.
    A split is the lines of one file block within one Arrow batch. Depth is null for records begun in an earlier split.
    """

    def trace_batch(
        block_ids: pa.Array, has_text: pa.Array, open_0: pa.Array, open_1: pa.Array
    ) -> pa.Array:
        if_outside = open_0.to_numpy()
        if_inside = open_1.to_numpy()
        row_idx = np.arange(len(block_ids), dtype=np.int32)

        def last_true_index(mask: np.ndarray) -> np.ndarray:
            return np.maximum.accumulate(np.where(mask, row_idx, -1))

        split_start = last_true_index(
            (row_idx == 0) | (block_ids.to_numpy() != np.roll(block_ids.to_numpy(), 1))
        )
        last_text_idx = last_true_index(has_text.to_numpy() == 1)
        is_first_text = (last_text_idx == row_idx) & (
            (row_idx == split_start) | (np.roll(last_text_idx, 1) < split_start)
        )
        fields = {"line": row_idx - split_start, "is_first_text": is_first_text}
        flip_count = np.cumsum(np.append(0, if_outside > if_inside), dtype=np.int32)
        reset_idx = last_true_index(if_outside == if_inside)
        for entry in _ENTRY_STATES:
            base_state = np.where(
                reset_idx >= split_start,
                if_inside[reset_idx] + flip_count[reset_idx],
                entry + flip_count[split_start],
            )
            fields[f"open_{entry}"] = is_open = (base_state + flip_count[1:]) % 2
            record_start = last_true_index(
                np.where(row_idx == split_start, entry, np.roll(is_open, 1)) == _OUTSIDE
            )
            fields[f"depth_{entry}"] = pa.array(
                row_idx - record_start, mask=record_start < split_start
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return arrow_udf(trace_batch, _TRACE_SCHEMA).asNondeterministic()


def _find_irregular_splits(traced_df: DataFrame) -> DataFrame:
    """Return the few splits that start inside quotes or belong to a file with an unclosed quote.

    ``open_since`` and ``never_closed`` hold the start position of the continued or unterminated record, respectively.
    """
    summaries_df = traced_df.groupBy("file", "split").agg(
        *(
            max_by(f"open_{entry}", "line").alias(f"open_{entry}")
            for entry in _ENTRY_STATES
        ),
        *(
            F.max(col("line") - col(f"depth_{entry}")).alias(f"last_start_{entry}")
            for entry in _ENTRY_STATES
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states_df = _accumulate_quote_state(summaries_df, file_window).withColumn(
        "entry", lag("open_0", 1, _OUTSIDE).over(file_window)
    )
    last_start = F.max(_position(_column_for_entry_state("last_start")))
    return states_df.select(
        "file",
        "split",
        "entry",
        last_start.over(preceding_window).alias("open_since"),
        when(
            last("open_0").over(full_window) == _INSIDE, last_start.over(full_window)
        ).alias("never_closed"),
    ).where((col("entry") == _INSIDE) | col("never_closed").isNotNull())


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row quote state transitions in ``open_0`` and ``open_1`` with cumulative ones.

    Each row preserves the state, flips it, or resets it to a fixed value. The cumulative state is therefore the
    value at the last reset, inverted once for each later flip.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside = col("open_0")
    if_inside = col("open_1")
    flip_count = col("flips")
    return (
        transitions_df.withColumn(
            "flips", count_if(if_outside > if_inside).over(running_window)
        )
        .withColumn(
            "set_to",
            last(
                when(if_outside == if_inside, if_inside + flip_count), ignorenulls=True
            ).over(running_window),
        )
        .withColumns(
            {
                f"open_{entry}": (coalesce("set_to", lit(entry)) + flip_count) % 2
                for entry in _ENTRY_STATES
            }
        )
        .drop("flips", "set_to")
    )


def _column_for_entry_state(prefix: str) -> Column:
    return when(col("entry") == _INSIDE, col(f"{prefix}_{_INSIDE}")).otherwise(
        col(f"{prefix}_{_OUTSIDE}")
    )


def _position(line: Column) -> Column:
    return when(line.isNotNull(), struct("split", line.alias("line")))


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")
