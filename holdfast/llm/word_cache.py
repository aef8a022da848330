"""A word-level token cache that avoids re-tokenizing repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from tokenizers import AddedToken, Tokenizer

from holdfast.llm.arrays import Ragged, gather_slices
from holdfast.llm.words import hash_spans

_SLOTS = 1 << 22
_STORED_IDS = 1 << 23
_WORDS_PER_CALL = 128
# A Unicode noncharacter that delimits the words tokenized in a single call.
_SEPARATOR = chr(0xFFFF)


class WordCache:
    """A tokenizer with a fixed-size cache of token IDs for recent words, keyed by 64-bit word hash.

    Broadcast it so that each Python worker reuses one instance, and its cache, across all its tasks in the job.
    """

    def __init__(self, tokenizer_json: str, threads: int):
        self._definition = tokenizer_json
        self._threads = threads
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separating = Tokenizer.from_str(self._tokenizer.to_str())
        self._separating.model = self._tokenizer.model
        self._separating.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._forget()

    def __reduce__(self):
        return WordCache, (self._definition, self._threads)

    def encode_texts(self, texts: list[str]) -> Ragged:
        """Return the token IDs of whole texts, bypassing the cache."""
        return self._encode(self._tokenizer, texts)

    def encode_words(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        postprocess: Callable[[list[str], Ragged], Ragged] | None = None,
    ) -> Ragged:
        """Return the token IDs of each UTF-8 byte span, tokenized independently.

        ``postprocess`` receives the uncached words and their token IDs, and returns the IDs to cache for them.
        """
        if self._used > _STORED_IDS:
            self._forget()
        hashes = hash_spans(data, starts, lengths)
        entries = self._entries.take(hashes & (_SLOTS - 1))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = (
            gather_slices(
                data, starts[misses[first_indices]], lengths[misses[first_indices]]
            )
            .to_bytes()
            .cast("string")
            .to_pylist()
        )
        new_ids = self._encode_together(new_words)
        entries[misses] = self._remember(
            new_hashes, postprocess(new_words, new_ids) if postprocess else new_ids
        )[inverse]
        return gather_slices(self._ids, entries["start"], entries["length"])

    def _forget(self) -> None:
        self._entries = np.zeros(
            _SLOTS, [("hash", np.int64), ("start", np.int32), ("length", np.int32)]
        )
        self._ids, self._used = np.empty(0, np.int32), 0

    def _remember(self, hashes: np.ndarray, ids: Ragged) -> np.ndarray:
        entries = np.empty(len(hashes), self._entries.dtype)
        entries["hash"], entries["start"], entries["length"] = (
            hashes,
            self._used + ids.offsets[:-1],
            ids.lengths(),
        )
        self._entries[hashes & (_SLOTS - 1)] = entries
        start, self._used = self._used, self._used + len(ids.values)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used * 5 // 4 - len(self._ids)))
        self._ids[start : self._used] = ids.values
        return entries

    def _encode_together(self, words: list[str]) -> Ragged:
        """Encode concatenated words in half the time of ``encode_texts``: per-text overhead costs as much as a word."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = self._encode(
            self._separating, [_SEPARATOR.join(batch) + _SEPARATOR for batch in batches]
        ).values
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        if is_separator.sum() != len(words):
            return self.encode_texts(words)
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )

    def _encode(self, tokenizer: Tokenizer, texts: list[str]) -> Ragged:
        # The tokenizers library reads this when it starts its thread pool, which otherwise uses every core.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return Ragged.from_lists([encoding.ids for encoding in encodings], np.int32)
