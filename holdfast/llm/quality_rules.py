"""Filter documents by count-based heuristics and similarity to trusted text, using only built-in Spark functions."""

from __future__ import annotations

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.limits import broadcast_if_small
from holdfast.llm.expressions import WORD, let, text_or_empty, with_struct_fields

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"

# Runs of ASCII punctuation are separate tokens, so "***" is the same feature regardless of what precedes it.
# The characters are listed explicitly because Java regex uses a lookup table for them but tests ranges sequentially.
_PUNCTUATION = "".join(f"\\{character}" for character in string.punctuation)
TOKEN = rf"[^ \t\n\x0B\f\r{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
# Fixed-point scale for log ratios. Integer sums are exact, so floating-point error cannot affect filter decisions.
UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratios of trusted text to the full corpus, per hash bucket of unigrams and bigrams."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        hash_bits: int = 14,
        smoothing: float = 5.0,
    ) -> LikelihoodRatio:
        """Count n-grams in one pass over ``docs``. Those with a ``doc_id`` in ``trusted`` also form the target set.

        Corpus counts are scaled to the target total before ``smoothing`` is added to both, so sparse buckets have a
        log ratio near 0. Without trusted text, all log ratios are 0. Duplicate documents are counted each time;
        duplicate and null ids in ``trusted`` have no effect. At most ``2 ** hash_bits`` rows are collected.
        """
        trusted_ids = (
            trusted.select("doc_id").distinct().withColumn("is_trusted", lit(True))
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        flagged = texts.join(
            broadcast_if_small(trusted_ids, trusted.count()), "doc_id", "left"
        )
        n_buckets = 1 << hash_bits
        by_bucket = _explode_ngrams(flagged).groupBy(
            col("ngram").bitwiseAND(n_buckets - 1).alias("bucket")
        )
        counts = by_bucket.agg(
            F.count("is_trusted").alias("target"), F.count("*").alias("raw")
        ).collect()
        scale = sum(row.target for row in counts) / max(
            1, sum(row.raw for row in counts)
        )
        log_ratios = {
            row.bucket: math.log(
                (row.target + smoothing) / (row.raw * scale + smoothing)
            )
            for row in counts
        }
        return cls(
            tuple(
                round(UNITS_PER_NAT * log_ratios.get(bucket, 0))
                for bucket in range(n_buckets)
            )
        )

    def per_ngram(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio per n-gram in nats, or 0 if the text has no n-grams."""
        lookup = from_json(
            lit(json.dumps(self.log_ratios, separators=(",", ":"))), "array<long>"
        )

        def add_ratio(acc: Column, ngram: Column) -> Column:
            return acc + lookup[ngram.bitwiseAND(len(self.log_ratios) - 1)]

        def average_ratios(hashes: Column) -> Column:
            total = aggregate(
                _hash_pairs(hashes, 1),
                aggregate(hashes, lit(0).cast("long"), add_ratio),
                add_ratio,
            )
            return total / greatest(2 * size(hashes) - 1, lit(1)) / UNITS_PER_NAT

        return let(
            transform(_tokenize(text), lambda token: xxhash64(token)), average_ratios
        )


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = -0.25
) -> DataFrame:
    """Add or replace the following quality columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: fewer than 20 words, or over 30% of words in repeated 8-grams;
    - ``log_ratio``, and ``kept``: not ``base_failed``, and a ``log_ratio`` of at least ``min_log_ratio``.

    Null text is treated as empty and fails. Results depend only on the text, so duplicate rows get the same values.
    """
    text = text_or_empty()
    with_counts = with_struct_fields(
        docs,
        let(
            regexp_extract_all(text, lit(WORD), 0),
            lambda words: _quality_counts(text, words),
        ),
    )
    scored = with_struct_fields(
        with_counts, struct(model.per_ngram(text).alias("log_ratio"))
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    passes_filter = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_filter})


def _quality_counts(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": let(_window_hashes(words), _count_words_in_repeated_windows),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN), 0)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per unigram or bigram hash (``ngram``), as looked up by ``per_ngram``.

    Row expressions benefit from Spark code generation, whereas higher-order array functions do not.
    """
    # posexplode_outer stops Spark from tokenizing each text a second time just to filter out empty arrays early.
    tokens = texts.withColumn("tokens", _tokenize(col("text"))).select(
        "*", posexplode_outer("tokens")
    )
    unigram = xxhash64("col")
    next_token = get("tokens", col("pos") + 1)
    bigram = when(next_token.isNotNull(), xxhash64(unigram, xxhash64(next_token)))
    return (
        tokens.dropna(subset="col")
        .withColumn("ngram", explode(array(unigram, bigram)))
        .dropna(subset="ngram")
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of eight words by combining hashes pairwise: 2-grams, 4-grams, then 8-grams."""
    pair_hashes = _hash_pairs(words, 1)
    return let(
        let(pair_hashes, lambda bigrams: _hash_pairs(bigrams, 2)),
        lambda fourgrams: _hash_pairs(fourgrams, 4),
    )


def _hash_pairs(values: Column, offset: int) -> Column:
    """Hash each value together with the value ``offset`` positions after it."""
    n_pairs = greatest(size(values) - offset, lit(0))
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, offset + 1, n_pairs),
        lambda a, b: xxhash64(a, b),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate hashes adjacent. Each repeated window only counts words up to the start of the next
    repeated window, so overlaps are not double-counted.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sort_array(indexed), find_repeated_starts), count_covered)
    )
