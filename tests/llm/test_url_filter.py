"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from holdfast.llm.queries import URL_RULES
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    apply_rules,
    filter_urls,
    lexical_features,
)
from tests.builders import create_df
from tests.comparison import sort_rows, collect_sorted_rows

URL_RULE_CASES = [
    ("https://Example.ORG/es/1?x#y", "example.org", "/es/1", "example.org/es/", BLOCK),
    (
        "http://a.b.example.org/en/15",
        "a.b.example.org",
        "/en/15",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("x://com/de/\nhttp://org/", "com", "/de/\nhttp://org/", "com/de/", BLOCK),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://É.borg:80#/", "É.borg:80", "", None, None),
    (
        "://example.com/fr/" + "a" * 200_000,
        "example.com",
        "/fr/" + "a" * 200_000,
        "com/fr/",
        ALLOW,
    ),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def labelled_url(number: int) -> tuple[str, str]:
    """Generate a (url, verdict) pair, blocking random hostnames, long query strings and the .invalid TLD."""
    rng = random.Random(number)
    host = rng.choice(["news", "wiki", "shop.garden"])
    query = ""
    tld = rng.choice(["example", "test"])
    if number % 6 == 0:
        host = f"{rng.getrandbits(60):x}-{rng.getrandbits(20)}"
    elif number % 6 == 1:
        query = "?" + "&".join(f"p{n}=1" for n in range(rng.randint(4, 8)))
    elif number % 6 == 2:
        tld = "invalid"
    path = "/".join(
        rng.choices(["about", "2024", "plants", str(number)], k=rng.randint(1, 4))
    )
    return f"https://{host}.{tld}/{path}{query}", BLOCK if number % 6 < 3 else ALLOW


@pytest.fixture(scope="module")
def classifier(spark):
    train_df = create_df(
        spark,
        "url string, verdict string",
        *map(labelled_url, range(600)),
        (None, BLOCK),
        ("x", None),
    )
    return UrlClassifier.fit(train_df, max_examples=400, trees=5)


@pytest.fixture(scope="module")
def pages(spark):
    return create_df(spark, "url string", *(row[:1] for row in URL_RULE_CASES))


def test_longest_matching_rule_takes_precedence(pages):
    assert collect_sorted_rows(apply_rules(pages, URL_RULES)) == sort_rows(
        URL_RULE_CASES
    )


def test_lexical_features(spark):
    url = "https://a-1.example.test/x/%20y/?p=1&q=22#frag"
    features = spark.range(1).withColumns(lexical_features(lit(url))).first()
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    expected = {
        "length": 46,
        "host_depth": 3,
        "path_depth": 2,
        "parameters": 2,
        "escapes": 1,
        "host_hyphens": 1,
    }
    expected |= {"query_length": 8, "digit_ratio": 6 / 46, "entropy": entropy}
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_classifier_predicts_unseen_urls(spark, classifier):
    test_df = create_df(
        spark, "url string, truth string", *map(labelled_url, range(1000, 1300))
    )
    assert filter_urls(test_df, [], classifier).where("verdict = truth").count() >= 294


def test_rules_override_classifier_and_every_row_gets_a_verdict(pages, classifier):
    input_df = pages.union(pages).withColumns(
        {name: lit("mine") for name in ("_features", "probability", "verdict")}
    )
    filtered = filter_urls(input_df, URL_RULES, classifier).collect()
    rule_verdicts = {url: verdict for url, *_, verdict in URL_RULE_CASES}
    assert len(filtered) == 2 * len(URL_RULE_CASES)
    for row in filtered:
        assert row.verdict == (
            rule_verdicts[row.url] or (BLOCK if row.block_probability > 0.5 else ALLOW)
        )
        assert row["_features"] == row.probability == "mine"


def test_handles_single_class_or_empty_training_data(pages):
    assert {row.verdict for row in filter_urls(pages, URL_RULES[1:3]).collect()} == {
        BLOCK
    }
    assert {row.verdict for row in filter_urls(pages, []).collect()} == {ALLOW}
    assert filter_urls(pages.limit(0), URL_RULES).collect() == []
