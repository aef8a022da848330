"""Score documents with an unpruned n-gram model that is trained on the corpus itself and is too large to broadcast.

Documents are tokenized once, into blocks. Each block sends its distinct n-grams and local counts to the shards that
own them, and receives the corpus totals (Brants et al. 2007). These are used to compile the part of the backoff
automaton reachable from the block's texts and to score them. A block sends each n-gram once, regardless of frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from holdfast.functions.arithmetic import zero_if_null
from holdfast.llm.arrays import (
    Ragged,
    compress,
    decompress,
    factorize_hashes,
    run_offsets,
)
from holdfast.llm.automaton import BackoffAutomaton, Smoothing, TokenStream
from holdfast.llm.tasks import BYTES_PER_WORD, map_texts, max_words_in_memory
from holdfast.llm.words import Words
from holdfast.sources.workspace import Workspace, materialize

# Use the minimum hash so that the end token comes first in every sorted vocabulary.
_END_HASH = np.iinfo(np.int64).min

_BLOCK_SCHEMA = (
    "doc_ids array<long>, is_training array<boolean>, vocabulary binary, tokens binary, n_tokens long, "
    "train_tokens long"
)
_REQUEST_SCHEMA = "shard long, block long, ngrams binary, counts binary"
_REPLY_SCHEMA = "block long, shard long, counts binary, distinct_seen long"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Tokens are the words, with A to Z lowercased, plus one end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (the corpus total), and the text's log10 probability
    under the full model (``score``) and under the unigram model (``base_score``).

    A null or empty text has only the end token. Duplicate rows are each counted and scored, ids may be null, and
    other columns are dropped. Without training rows, every token is out-of-vocabulary and has a probability of 1.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    max_words = max_words_in_memory(docs.sparkSession)
    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    texts = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), training_flag
    )
    with Workspace(docs.sparkSession) as workspace:
        # Size each block so that its distinct n-grams of all orders roughly fill one task's memory budget.
        blocks = map_texts(
            texts,
            _tokenize,
            _BLOCK_SCHEMA,
            max_bytes=2 * BYTES_PER_WORD * max_words // (order + 1),
        )
        blocks = workspace.store(
            blocks.withColumn("block", monotonically_increasing_id()), "blocks"
        )
        total_tokens, train_tokens = blocks.agg(
            zero_if_null(F.sum("n_tokens")), zero_if_null(F.sum("train_tokens"))
        ).first()
        n_shards = max(1, math.ceil(total_tokens / max_words))
        counts = [
            workspace.store(_count_corpus_ngrams(blocks, n, n_shards), "counts")
            for n in range(1, order + 1)
        ]
        vocab_size = counts[0].agg(F.sum("distinct_seen")).first()[0] or 0

        def score(block: pa.Table, replies: pa.Table) -> pa.Table:
            return _score_block(
                block, replies, order, smoothing, train_tokens, vocab_size
            )

        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, counts).groupBy("block")
        )
        return materialize(cogrouped.applyInArrow(score, _SCORE_SCHEMA), "scores")


def _tokenize(docs: pa.RecordBatch) -> dict:
    words = Words.of(docs["text"]).hashes()
    vocabulary, tokens = factorize_hashes(
        np.insert(words.values, words.offsets[1:], _END_HASH)
    )
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "is_training": pa.ListArray.from_arrays([0, len(docs)], docs["is_training"]),
        "vocabulary": [compress(vocabulary, ascending=True)],
        "tokens": [compress(tokens)],
        "n_tokens": [len(tokens)],
        "train_tokens": [
            np.sum(
                words.lengths() + 1,
                where=docs["is_training"].to_numpy(zero_copy_only=False),
            )
        ],
    }


def _decode_token_stream(blocks: pa.Table | pa.RecordBatch, row: int) -> TokenStream:
    vocabulary = decompress(blocks["vocabulary"][row].as_py(), ascending=True)
    return TokenStream(
        vocabulary, decompress(blocks["tokens"][row].as_py()).astype(np.int32)
    )


def _count_corpus_ngrams(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide training counts of each block's n-grams.

    N-grams are range-partitioned by hash, so replies sorted by shard align with a block's sorted n-grams. There is one
    request per block and shard, so all those of a block or shard are encoded or decoded in one vectorized operation.
    """

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_requests(batch, row, order, n_shards)
            for batch in batches
            for row in range(len(batch))
        )

    requests = blocks.select("block", "is_training", "vocabulary", "tokens").mapInArrow(
        generate_requests, _REQUEST_SCHEMA
    )
    return (
        requests.groupBy("shard")
        .applyInArrow(_build_replies, _REPLY_SCHEMA)
        .withColumn("order", lit(order))
    )


def _build_requests(
    blocks: pa.RecordBatch, row: int, order: int, n_shards: int
) -> pa.RecordBatch:
    stream = _decode_token_stream(blocks, row)
    ngrams, ngram_ids = stream.ngrams(order)
    is_training = np.repeat(
        blocks["is_training"][row].as_py(), np.diff(stream.text_offsets())
    )
    counts = np.bincount(
        ngram_ids[is_training & (ngram_ids >= 0)], minlength=len(ngrams)
    )
    shard_ids = (ngrams >> 32) * n_shards >> 32
    offsets = run_offsets(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "block": pa.repeat(blocks["block"][row], len(offsets) - 1),
            "ngrams": Ragged(ngrams, offsets).steps().to_varints(),
            "counts": Ragged(counts, offsets).to_varints(),
        }
    )


def _build_replies(requests: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts. Only the first reply includes its number of distinct n-grams seen in training."""
    ngram_ids = factorize_hashes(
        Ragged.from_varints(requests["ngrams"]).running_sums().values
    )[1]
    counts = Ragged.from_varints(requests["counts"])
    totals = np.bincount(ngram_ids, counts.values).astype(np.int64)
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": Ragged(totals[ngram_ids], counts.offsets).to_varints(),
            "distinct_seen": np.count_nonzero(totals) * (np.arange(len(requests)) == 0),
        }
    )


def _score_block(
    block: pa.Table,
    replies: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    stream, replies = _decode_token_stream(block, 0), replies.sort_by("shard")
    encoded_by_order = (
        replies["counts"].filter(pc.equal(replies["order"], n))
        for n in range(1, order + 1)
    )
    counts = [
        Ragged.from_varints(encoded_counts).values
        for encoded_counts in encoded_by_order
    ]
    automaton = BackoffAutomaton.compile(
        stream, counts, smoothing, train_tokens, vocab_size
    )
    unigram_weights = np.log10(
        smoothing.token_probability(counts[0], train_tokens, vocab_size)
    )
    offsets = stream.text_offsets()
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": pc.invert(block["is_training"][0].values),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts[0] > 0)[stream.tokens], offsets[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(offsets) - 1, train_tokens),
            "base_score": np.add.reduceat(unigram_weights[stream.tokens], offsets[:-1]),
            "score": np.add.reduceat(automaton.walk(stream.tokens), offsets[:-1]),
        }
    )
