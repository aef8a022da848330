"""Synthetic test documents and pure-Python reference implementations of logic shared by several operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_df

_SYLLABLES = "ka lo mi ter an su vel é or un ßi ña".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ("", *_SYLLABLES) for c in ("", *_SYLLABLES)
]
_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]

# Covers null, blank and short texts, whitespace variants, non-ASCII characters, and a 100,000-character word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "two words",
    " Tabs\tand\x0bfeeds\x0cand\r\nreturns  all part words ",
    "no\xa0break\u2003here\x1c\x85 É é İ \U0001f600 \x00 e\u0301",
    "x" * 100_000,
]


def generate_text(seed: Hashable, num_words: int) -> str:
    return " ".join(
        random.Random(repr(seed)).choices(_VOCABULARY, _WEIGHTS, k=num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: Hashable) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choices(
            _VOCABULARY, _WEIGHTS, k=rng.randint(0, 2)
        )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", *rows).coalesce(3)


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def is_similar(left: frozenset, right: frozenset, threshold_percent: int = 75) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_percent * (
        len(left) + len(right) - overlap
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
