import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from holdfast.llm.language_model import score_documents
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)

END = None


class ReferenceLanguageModel:
    """Reference n-gram model that applies the same smoothing recursively over dictionaries, without an automaton."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.ngrams = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.longest_ngrams(text)):
            self.ngrams.update(ngram[start:] for start in range(len(ngram)))
            self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def longest_ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END, *split_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.ngrams[ngram] + 0.1) / (
                context_count + 0.1 * (len(self.vocabulary) + 1)
            )
        prior = 8 * context_count**0.8 or 1
        return (self.ngrams[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.longest_ngrams(text)
        in_vocab_count = sum(self.ngrams[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_log_prob = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        return (
            len(ngrams),
            in_vocab_count,
            self.contexts[()],
            unigram_log_prob,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_automaton_scores_match_reference_backoff_model(spark, little_memory, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(generate_text(n % 20, 150), 30, n) for n in range(120)),
        generate_text("long", 20_000),
        "a a a a a a",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[30])]
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order
    )
    docs_df = documents(spark, rows).withColumns(
        {"score": lit("mine"), "block": lit(1)}
    )
    expected = [
        (doc_id, not (doc_id and doc_id % 3), *model.figures(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_documents(docs_df, col("doc_id") % 3 != 0, order).collect(), expected
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceLanguageModel([generate_text(seed, 50) for seed in range(20)], 3)
    for context in [
        (END,),
        *(
            ngram[:2]
            for ngram in model.longest_ngrams(generate_text(0, 9) + " unseen words")[1:]
        ),
    ]:
        total = sum(
            model.probability((*context, token))
            for token in [*model.vocabulary, "unknown"]
        )
        assert total == pytest.approx(1)


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), lit(False))
    ) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), lit(True)).collect() == []
