"""SentencePiece encoding and decoding, backed by the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import Ragged, lengths_to_offsets
from holdfast.llm.expressions import text_or_empty, with_struct_fields
from holdfast.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from holdfast.llm.tasks import ship_package, make_text_udf
from holdfast.llm.word_cache import WordCache

# Sentinel appended to a word's cached ids when the two libraries disagree. It is stripped from the output.
_MISMATCH_ID = -1


class SentencePieces:
    """A SentencePiece model, loaded from a local file and broadcast. Each task encodes on ``threads`` threads.

    With ``verify``, the output of ``tokenizers`` is checked against the ``sentencepiece`` library. The check runs per
    distinct word if no piece in the model can span a word boundary, and per text otherwise.

    Encoding and decoding are row-wise and preserve all other columns, so document ids and duplicate rows have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str,
        threads: int = 2,
        verify: bool = True,
    ):
        ship_package(spark)
        self._codec = spark.sparkContext.broadcast(
            PieceCodec(Path(model_file).read_bytes(), threads, verify)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``ids``, the token ids of the full ``text``. Null or empty text yields an empty array.

        ``has_parity`` is true if both libraries agree on the entire text. On a mismatch, which user-defined symbols
        can cause, the ``sentencepiece`` ids are used. ``round_trips`` is true if the ids decode to the original text,
        which is not guaranteed for models that normalise their input. Both are null when verification is disabled.
        """
        codec = self._codec
        result_type = (
            "struct<ids: array<int>, has_parity: boolean, round_trips: boolean>"
        )
        encode_udf = make_text_udf(
            docs.sparkSession, lambda texts: codec.value.encode(texts), result_type
        )
        return with_struct_fields(docs, encode_udf(text_or_empty()))

    def decode(self, encoded_df: DataFrame, output_column: str = "text") -> DataFrame:
        """Decode ``ids`` to text, adding or replacing ``output_column``.

        Null ``ids`` decode to an empty string. Null or out-of-vocabulary elements decode to the unknown piece, control
        pieces are dropped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        codec = self._codec
        decode_udf = arrow_udf(lambda ids: codec.value.decode(ids), "string")
        return encoded_df.withColumn(
            output_column, decode_udf(col("ids").cast("array<long>"))
        )


class PieceCodec:
    """Encodes and decodes individual Arrow batches for ``SentencePieces``."""

    def __init__(self, content: bytes, threads: int, verify: bool):
        model = PieceModel.parse(content)
        self._content = content
        self._by_word = model.encodes_word_by_word()
        self._unknown_id = model.unknown_id
        self._cache = WordCache(model.tokenizer().to_str(), threads)
        self._verifies = verify
        self._surfaces = pa.array([model.surface(piece) for piece in model.pieces])
        self._is_visible = pc.binary_length(self._surfaces).to_numpy() > 0
        strips_prefix = model.adds_prefix or model.squeezes_spaces
        self._is_prefixed = np.array(
            [
                strips_prefix and piece.text.startswith(WORD_BOUNDARY_MARKER)
                for piece in model.pieces
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(texts.to_pylist())
        )
        has_parity = round_trips = pa.nulls(len(texts), pa.bool_())
        if self._verifies:
            flagged_ids = ids
            ids = ids.where(ids.values != _MISMATCH_ID)
            has_parity = flagged_ids.lengths() == ids.lengths()
            round_trips = pc.equal(self._spell(ids), texts)
        fields = {
            "ids": ids.to_arrow(),
            "has_parity": has_parity,
            "round_trips": round_trips,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        return self._spell(
            Ragged(
                valid_ids,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            )
        )

    def _spell(self, ids: Ragged) -> pa.Array:
        """Concatenate the pieces of each row, stripping the leading space added during encoding."""
        ids = ids.where(self._is_visible[ids.values])
        decoded_bytes = Ragged.from_bytes(self._surfaces.take(ids.values)).merge_rows(
            ids.offsets
        )
        texts = (
            decoded_bytes[row][self._is_prefixed[ids[row][:1]].sum() :]
            for row in range(len(ids))
        )
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _encode_by_word(self, column: pa.Array) -> Ragged:
        """Split on the first space after each word and encode the words. The model's dummy prefix restores that space."""
        texts = Ragged.from_bytes(column)
        data = texts.values
        nonempty_rows = np.flatnonzero(texts.lengths())
        is_delimiter = data == 0x20
        # A literal word boundary marker counts as part of a run of spaces. Other characters share its last byte too.
        is_delimiter[1:] &= (data[:-1] != 0x20) & (
            data[:-1] != WORD_BOUNDARY_MARKER.encode()[-1]
        )
        is_delimiter[texts.offsets[nonempty_rows]] = is_delimiter[
            texts.offsets[nonempty_rows + 1] - 1
        ] = False
        split_points = np.flatnonzero(is_delimiter)
        starts = np.sort(
            np.append(texts.offsets[nonempty_rows], split_points + 1), kind="stable"
        )
        ends = np.sort(
            np.append(texts.offsets[nonempty_rows + 1], split_points), kind="stable"
        )
        encoded_words = self._cache.encode_words(
            data, starts, ends - starts, self._reviewed
        )
        return encoded_words.merge_rows(np.searchsorted(starts, texts.offsets))

    def _encode_whole(self, texts: list[str]) -> Ragged:
        return self._reviewed(texts, self._cache.encode_texts(texts))

    def _reviewed(self, texts: list[str], ids: Ragged) -> Ragged:
        if not self._verifies:
            return ids
        expected = _load_processor(self._content).encode(texts, num_threads=1)
        if Ragged.from_lists(expected, np.int32).to_arrow() == ids.to_arrow():
            return ids
        flagged_ids = [
            row if row == ids[i].tolist() else [*row, _MISMATCH_ID]
            for i, row in enumerate(expected)
        ]
        return Ragged.from_lists(flagged_ids, np.int32)


@lru_cache(maxsize=2)
def _load_processor(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)
