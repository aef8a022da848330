import random

import numpy as np

from holdfast.llm.components import find_component_roots
from holdfast.llm.shared_keys import shared_keys
from holdfast.sources.workspace import Workspace
from tests.builders import create_df
from tests.llm.corpus import documents, find_connected_components


def test_component_roots_handle_long_paths_hubs_self_loops_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (50, 50),
        (60, 61),
        (61, 60),
        (60, 61),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        roots = find_component_roots(
            workspace, create_df(spark, "a long, b long", *edges)
        ).collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_shared_keys_lists_all_owners_and_flags_first_even_for_hot_key(
    spark, little_memory
):
    rng = random.Random(2)
    keys_by_owner = {
        owner: {7, *rng.sample(range(-40_000, 40_000), 100)}
        for owner in rng.sample(range(900), 300)
    }
    rows = [(owner, " ".join(map(str, keys))) for owner, keys in keys_by_owner.items()]

    def extract_keys(chunk):
        pairs = [
            (int(key), row["doc_id"])
            for row in chunk.to_pylist()
            for key in row["text"].split()
        ]
        return tuple(np.array(pairs).T.copy())

    actual = shared_keys(documents(spark, rows + rows[:5]), extract_keys).collect()
    owners_by_key = {}
    for owner, keys in keys_by_owner.items():
        for key in keys:
            owners_by_key.setdefault(key, []).append(owner)
    expected = [
        (key, owner, owner == min(owners))
        for key, owners in owners_by_key.items()
        if owners[1:]
        for owner in owners
    ]
    assert sorted((row.key, row.owner, row.is_first) for row in actual) == sorted(
        expected
    )
    assert len({(row.key, row.holders) for row in actual}) == len(
        {row.key for row in actual}
    )
    assert max(actual, key=lambda row: row.holders).key == 7
