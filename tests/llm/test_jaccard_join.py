from itertools import combinations

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from holdfast.llm.jaccard_join import (
    MAX_MATCHES,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
    with_adaptive_prefixes,
)
from holdfast.llm.shingle_sets import Similarity
from tests.builders import create_df
from tests.comparison import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    is_similar,
    find_connected_components,
    generate_text,
    get_shingles,
)


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates around the threshold, variants of them, a chain of edits and borderline pairs."""
    original = generate_text("original", 120)
    licence = generate_text("licence", 40)
    near_duplicates = [apply_random_edits(original, i % 9, i) for i in range(150)]
    edit_chain = [generate_text("drift", 200)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 5, step))
    return [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *(apply_random_edits(text, 2, text) for text in near_duplicates[::3]),
        *reversed(edit_chain),
        *(f"{generate_text(i, i % 30)} {licence}" for i in range(60)),
        *(make_numbered_words("at", count + 4) for count in (75, 100)),
        *(make_numbered_words("below", count + 4) for count in (74, 100)),
        *(
            apply_random_edits(generate_text("long", 30_000), num_edits, num_edits)
            for num_edits in (0, 300)
        ),
        original.upper(),
    ]


@pytest.mark.parametrize(
    "similarity, is_crowded",
    [(Similarity(), False), (Similarity(), True), (Similarity(3, 85), True)],
)
def test_components_match_brute_force(spark, texts, request, similarity, is_crowded):
    if is_crowded:
        request.getfixturevalue("little_memory")
    sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], similarity.percent)
    ]
    expected = [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_connected_components(range(len(sets)), edges).items()
    ]
    assert collect_sorted_rows(
        similarity_components(documents(spark, enumerate(texts)), similarity)
    ) == sort_rows(expected)


def test_pairs_and_edge_counts_match_brute_force(spark, texts, little_memory):
    sets = [get_shingles(text) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]
    result = find_similar_pairs(documents(spark, enumerate(texts)))
    members = [
        (
            doc_id,
            len(shingles),
            class_ids[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id, shingles in enumerate(sets)
    ]
    assert collect_sorted_rows(result.members) == sort_rows(members)
    class_edges = [(a, b) for a, b in edges if (class_ids[a], class_ids[b]) == (a, b)]
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in class_edges
    ]
    assert_same_rows(result.pairs.collect(), pairs)


@pytest.mark.parametrize(
    "copy_ids",
    [range(1000, 1300), [1000] * 300, [None] * 300],
    ids=["own", "repeated", "null"],
)
def test_heavy_duplication_does_not_skew_buckets(
    spark, little_memory, monkeypatch, copy_ids
):
    bucket_sizes = []
    apply_in_arrow = GroupedData.applyInArrow

    def record_bucket_sizes(grouped: GroupedData, func, schema: str):
        if schema.startswith("owner"):
            bucket_sizes.extend(
                size for _, size in grouped.agg(F.sum(length("keys"))).collect()
            )
        return apply_in_arrow(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_bucket_sizes)
    original = generate_text("much copied", 100)
    near_duplicates = [(doc_id, f"{original} {doc_id}") for doc_id in range(30)]
    unrelated = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(30, 600)]
    duplicates = [(doc_id, original + " " * i) for i, doc_id in enumerate(copy_ids)]
    components_df = similarity_components(
        documents(spark, near_duplicates + unrelated + duplicates)
    )
    expected = [(doc_id, 0) for doc_id, _ in near_duplicates + duplicates] + [
        (doc_id, doc_id) for doc_id, _ in unrelated
    ]
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == sort_rows(
        expected
    )
    assert len(bucket_sizes) > 5 and max(bucket_sizes) < 1.5 * min(bucket_sizes)


def test_adaptive_prefix_extends_while_cheap_and_stops_before_frequent_shingle(spark):
    shingles = list(range(100))
    rows = [
        (1, 100, shingles, [50] * 100),
        (2, 100, shingles, [2] * 28 + [9999] * 72),
        (3, 1, [0], [50]),
    ]
    sets_df = create_df(
        spark, "set_id long, size long, shared array<long>, holders array<long>", *rows
    )
    prefixes_df = with_adaptive_prefixes(sets_df, Similarity()).select(
        "set_id", "needed", F.size("keys")
    )
    assert collect_sorted_rows(prefixes_df) == [
        (1, MAX_MATCHES, 25 + MAX_MATCHES),
        (2, 3, 28),
        (3, 1, 1),
    ]


def test_deduplication_keeps_one_row_per_component_regardless_of_id_or_extra_columns(
    spark,
):
    first, second, third = (generate_text(seed, 80) for seed in "abc")
    rows = [
        (5, first),
        (5, first),
        (6, first + " more"),
        (None, first),
        (5, second),
        (None, third),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("_key", "component_id", "set_id")}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df) == sort_rows(
        (*row, "mine", "mine", "mine") for row in [rows[0], *rows[4:]]
    )


def test_empty_table_has_no_components(spark):
    assert similarity_components(documents(spark, [])).collect() == []
