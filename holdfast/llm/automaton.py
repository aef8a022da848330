"""An n-gram language model as a weighted automaton with failure arcs.

A state is a context of fewer than ``order`` tokens, and the root is the empty context. An n-gram seen in training is
an arc, weighted with its smoothed log probability. If a token has no arc, the automaton follows the state's failure
arc to the context that is one token shorter, adds the backoff weight, and retries the lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from holdfast.llm.arrays import splitmix64, factorize_hashes

# End-of-text token. It is also the initial context of the next text.
END = 0
ROOT = 0

_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. Unigrams use additive smoothing, with one extra vocabulary entry for unknown tokens.

    A context seen ``c`` times is interpolated with the next shorter one using ``novelty * c ** growth`` pseudo-counts.
    This is Witten-Bell interpolation with the number of distinct continuations estimated by Heaps' law, so only raw
    counts need to be shuffled. The probabilities given any context sum to 1.
    """

    addend: float = 0.1
    novelty: float = 8.0
    growth: float = 0.8

    def token_probability(
        self, counts: np.ndarray | int, total_tokens: int, vocab_size: int
    ) -> np.ndarray:
        return (counts + self.addend) / (total_tokens + self.addend * (vocab_size + 1))

    def backoff_share(self, context_counts: np.ndarray) -> np.ndarray:
        return self.novelty / (self.novelty + context_counts ** (1 - self.growth))


@dataclass(frozen=True)
class TokenStream:
    """Concatenated texts, encoded as indices into a ``vocabulary`` of hashes and each terminated by ``END``.

    The stream is circular, so the last text's ``END`` is the initial context of the first text.
    """

    vocabulary: np.ndarray
    tokens: np.ndarray

    def text_offsets(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.tokens == END) + 1)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token (-1 if it spans texts)."""
        if order == 1:
            return self.vocabulary, self.tokens
        token_hashes = self.vocabulary[self.tokens]
        hashes = token_hashes
        is_within_text = np.ones(len(token_hashes), bool)
        for _ in range(1, order):
            hashes = splitmix64(splitmix64(np.roll(hashes, 1)) + token_hashes)
        for lag in range(1, order - 1):
            is_within_text &= np.roll(self.tokens, lag) != END
        ngram_ids = np.full(len(token_hashes), -1, np.int32)
        distinct_hashes, ngram_ids[is_within_text] = factorize_hashes(
            hashes[is_within_text]
        )
        return distinct_hashes, ngram_ids


@dataclass(frozen=True)
class BackoffAutomaton:
    """The model's states and arcs that are reachable from one stream. Arcs are keyed by ``state * n_tokens + token``."""

    order: int
    n_tokens: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls,
        stream: TokenStream,
        counts: list[np.ndarray],
        smoothing: Smoothing,
        total_tokens: int,
        vocab_size: int,
    ) -> BackoffAutomaton:
        """Build the automaton from the training ``counts`` of ``stream.ngrams(n)`` for each n from 1, and corpus totals."""
        unigram_probs = smoothing.token_probability(counts[0], total_tokens, vocab_size)
        arcs, failures = zip(
            *_build_ngram_levels(stream, counts, unigram_probs, smoothing)
        )
        # The root's failure arc consumes the token as out-of-vocabulary.
        unknown_arc = np.array([ROOT]), np.log10(
            [smoothing.token_probability(0, total_tokens, vocab_size)]
        )
        keys, targets, weights = _concat_parts(arcs)
        failure_arcs = _concat_parts([unknown_arc, *failures[:-1]])
        return cls(
            len(counts),
            len(stream.vocabulary),
            pd.Index(keys),
            targets,
            weights,
            *failure_arcs,
        )

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one stateful left-to-right pass.

        The stream is split into vectorized lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane warms up on that many preceding tokens to reach its correct initial state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        weights = np.empty(len(tokens))
        for step in range(1 - self.order, min(_LANE_TOKENS, len(tokens))):
            positions = (lane_starts + step) % len(tokens)
            step_weights = self._advance(states, tokens[positions])
            if step >= 0:
                weights[positions] = step_weights
        return weights

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each of ``states`` in place by its token, and return the accumulated arc weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self.arcs.get_indexer(
                states[pending] * self.n_tokens + tokens[pending]
            )
            has_arc = arc_indices >= 0
            matched = pending[has_arc]
            unmatched = pending[~has_arc]
            arcs = arc_indices[has_arc]
            weights[matched] += self.arc_weights[arcs]
            weights[unmatched] += self.failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != ROOT]
            states[matched], states[unmatched] = (
                self.arc_targets[arcs],
                self.failure_targets[states[unmatched]],
            )
        return weights


def _build_ngram_levels(
    stream: TokenStream,
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
) -> Iterator[tuple[tuple, tuple]]:
    """Yield, for each order, the arcs of the observed n-grams and the failure arcs of the n-gram states."""
    probabilities = unigram_probs
    prev_ids = np.zeros(len(stream.tokens), np.int32)
    prev_offset = ROOT
    offset = ROOT + 1
    start_state = offset + END if len(counts) > 1 else ROOT
    for order, ngram_counts in enumerate(counts, 1):
        ngram_ids = stream.ngrams(order)[1]
        # Any occurrence of an n-gram gives its last token, its context, and its suffix (all but the first token).
        positions = np.empty(len(ngram_counts) + 1, np.int32)
        positions[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
        token = stream.tokens[positions[:-1]]
        context = prev_ids[positions[:-1] - 1]
        suffix = prev_ids[positions[:-1]]
        if order > 1:
            context_counts = counts[order - 2]
            backoff = smoothing.backoff_share(context_counts)
            prob_per_count = (1 - backoff) / np.maximum(context_counts, 1)
            probabilities = (
                prob_per_count[context] * ngram_counts
                + backoff[context] * probabilities[suffix]
            )
        is_max_order = order == len(counts)
        target = (
            prev_offset + suffix
            if is_max_order
            else np.arange(offset, offset + len(ngram_counts), dtype=np.int32)
        )
        target[token == END] = start_state
        observed = np.flatnonzero(ngram_counts)
        arc_keys = (prev_offset + context[observed].astype(np.int64)) * len(
            stream.vocabulary
        ) + token[observed]
        failure_arcs = (
            ()
            if is_max_order
            else (prev_offset + suffix, np.log10(smoothing.backoff_share(ngram_counts)))
        )
        yield (
            arc_keys,
            target[observed],
            np.log10(probabilities[observed]),
        ), failure_arcs
        prev_ids = ngram_ids
        prev_offset = offset
        offset = offset + len(ngram_counts)


def _concat_parts(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
    return map(np.concatenate, zip(*parts))
