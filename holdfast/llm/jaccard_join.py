"""Exact Jaccard self-join of documents on word shingles, using adaptive prefix filtering (Wang, Li and Feng 2012).

Under a global shingle ordering, two sets with an overlap of ``o`` share one of their first ``size - o + 1`` shingles,
and more generally ``m`` of their first ``size - o + m``. ``m`` is chosen per document to minimize the estimated cost:
a longer prefix means more index entries to read, but fewer candidates to verify.

Letters A to Z are lowercased. A text shorter than the shingle width is one shingle. A null text, or one without
words, has an empty set and matches nothing. Shingles and sets are identified by 64-bit hashes. Columns other than
``doc_id`` and ``text`` are ignored, and an empty input gives empty results.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from holdfast.llm.expressions import let, unique_column_name
from holdfast.llm.set_join import SetJoin
from holdfast.llm.shingle_sets import Similarity, comparable_sets, set_ids
from holdfast.llm.tasks import select_id_and_text, map_texts
from holdfast.llm.words import Words
from holdfast.operators.skew import lookup_join, with_group_aggregates
from holdfast.sources.workspace import Workspace, materialize

MAX_MATCHES = 8
# Verifying this many shingles of a candidate costs about as much as reading one index entry.
_SHINGLES_PER_ENTRY = 8


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with equal shingle sets form a class, identified by its minimum ``doc_id``.

    ``members`` has ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of other similar documents.
    ``pairs`` has ``class_id``, the larger ``other_class_id`` and ``jaccard`` for each pair of similar classes.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Duplicate rows are preserved. A row with a null id can connect other rows but does not supply a component id. Rows
    that share an id are compared by their own texts. The cost of a near-duplicate cluster is linear in its size.
    """
    return _find_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per component, with all columns: the one with the minimum id, or any one if all ids are null.

    Texts without words match nothing, so they are all retained. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    canonical_keys = (
        _find_components(docs, similarity)
        .select(col("first").alias(key_col))
        .distinct()
    )
    canonical_docs = docs.withColumn(key_col, _row_key(xxhash64("text"))).join(
        canonical_keys, key_col, "left_semi"
    )
    ranked = canonical_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked.where(col(rank_col) == 1).drop(key_col, rank_col)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Find all similar pairs. Exact duplicates are collapsed, but ``n`` near duplicates give about ``n * n / 2`` pairs."""
    with Workspace(docs.sparkSession) as workspace:
        members, set_join = _prepare_set_join(workspace, docs, similarity)
        classes = members.groupBy("set_id").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("copies")
        )
        classes = workspace.store(classes, "classes")
        links = lookup_join(
            workspace.store(set_join.links(), "links"), classes, ["set_id"], "other_id"
        )
        links = lookup_join(
            links,
            classes.toDF("other_id", "other_class_id", "other_copies"),
            ["other_id"],
            "set_id",
        )
        links = materialize(links, "class_links")
        neighbours = links.select("set_id", "other_copies").union(
            links.select("other_id", "copies")
        )
        link_counts = neighbours.groupBy("set_id").agg(
            F.sum("other_copies").alias("linked")
        )
        enriched = lookup_join(
            members, classes.join(link_counts, "set_id", "left"), ["set_id"], "doc_id"
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("linked", lit(0))
        class_id = coalesce("class_id", "doc_id")
        members = enriched.select(
            "doc_id", "n_shingles", class_id.alias("class_id"), n_links.alias("n_links")
        )
        id_cols = "class_id", "other_class_id"
        pairs = links.select(
            least(*id_cols).alias(id_cols[0]),
            greatest(*id_cols).alias(id_cols[1]),
            "jaccard",
        )
        return SimilarPairs(materialize(members, "class_members"), pairs)


def with_adaptive_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Add the prefix (``keys``), overlap bounds (``rooms``) and required matches (``needed``) to ``comparable_sets``.

    Shingles unique to a set are the rarest, so they implicitly occupy the start of its prefix and are not stored.
    """
    n_shared = size("shared").cast("long")
    min_overlap = expr(f"div({similarity.percent} * size + 99, 100)")
    slack = n_shared - min_overlap
    required_matches = least(
        let(
            _count_other_postings(1, slack),
            lambda base: _choose_required_matches(base, slack, n_shared),
        ),
        min_overlap,
    )
    # The overlap can include every shingle after a key, but only the earlier required matches before it.
    overlap_bounds = transform(
        "keys", lambda _, i: least(n_shared, n_shared - i + col("needed") - 1)
    )
    prefixed = sets.withColumn("needed", required_matches).withColumn(
        "keys", F.slice("shared", 1, slack + col("needed"))
    )
    return prefixed.withColumn("rooms", overlap_bounds).drop("holders")


def _count_other_postings(start: Column | int, length: Column | int) -> Column:
    """Count the inverted index entries that other sets have for a slice of this set's shingles."""
    return aggregate(
        F.slice("holders", start, length),
        lit(0).cast("long"),
        lambda acc, n: acc + n - 1,
    )


def _choose_required_matches(
    base_entries: Column, slack: Column, n_shared: Column
) -> Column:
    """Choose the match count that minimizes index reads plus verification cost. A candidate needs ``matches`` entries."""
    options = []
    for matches in range(1, MAX_MATCHES + 1):
        entries = base_entries + _count_other_postings(slack + 1, matches)
        candidates = least(
            entries / matches, base_entries + _count_other_postings(slack + 1, 1)
        )
        cost = entries + candidates * n_shared / _SHINGLES_PER_ENTRY
        options.append(struct(cost.alias("cost"), lit(matches).alias("matches")))
    return least(*options)["matches"]


def _prepare_set_join(
    workspace: Workspace, docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, SetJoin]:
    """Return each row's shingle set metadata and a ``SetJoin`` over the distinct sets."""
    texts = select_id_and_text(docs)
    schema = "doc_id long, text_hash long, set_id long, n_shingles long"
    members = map_texts(
        texts.withColumn("text_hash", xxhash64("text")),
        partial(_compute_set_metadata, similarity),
        schema,
    )
    members = workspace.store(members, "members")
    sizes = members.select("doc_id", "set_id", col("n_shingles").alias("size"))
    sets = with_adaptive_prefixes(comparable_sets(texts, sizes, similarity), similarity)
    return members, SetJoin(workspace, workspace.store(sets, "sets"), similarity)


def _compute_set_metadata(similarity: Similarity, docs: pa.RecordBatch) -> dict:
    sets = similarity.sets_of(Words.of(docs["text"]).hashes())
    ids = pa.array(set_ids(sets), mask=sets.lengths() == 0)
    return {
        "doc_id": docs["doc_id"],
        "text_hash": docs["text_hash"],
        "set_id": ids,
        "n_shingles": sets.lengths(),
    }


def _find_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each row its ``component_id`` and ``first``, the minimum ``_row_key`` in its component."""
    with Workspace(docs.sparkSession) as workspace:
        members, set_join = _prepare_set_join(workspace, docs, similarity)
        with_roots = lookup_join(
            members, set_join.roots(), ["set_id"], "doc_id"
        ).withColumn("root", coalesce("root", "set_id"))
        row_key = _row_key(col("text_hash"))
        with_min_key = with_group_aggregates(
            with_roots, ["root"], "doc_id", first=F.min(row_key)
        )
        components = with_min_key.select(
            "doc_id", "n_shingles", coalesce("first", row_key).alias("first")
        )
        return materialize(
            components.withColumn("component_id", col("first.doc_id")), "components"
        )


def _row_key(text_hash: Column) -> Column:
    """Build a composite key that identifies a row despite null or duplicate ids, and sorts by id with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
