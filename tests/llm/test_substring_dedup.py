import re
from itertools import combinations, groupby

from pyspark.sql.functions import lit

from holdfast.llm.substring_dedup import remove_repeated_passages
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    is_similar,
    find_connected_components,
    generate_text,
    get_shingles,
    split_words,
)


def find_duplicate_word_positions(texts: list[str | None]) -> list[set[int]]:
    """Find duplicate word positions per document by comparing all paragraph pairs and indexing all 50-word windows."""
    duplicate_positions = [set() for _ in texts]
    paragraphs = {}
    first_doc_by_window = {}
    for doc_id, text in enumerate(texts):
        words, start = split_words(text), 0
        for offset in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[offset : offset + 50]), doc_id
                )
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(offset, offset + 50))
        for line in (text or "").split("\n"):
            end = start + len(split_words(line))
            if end - start >= 50:
                paragraphs[doc_id, start, end] = get_shingles(line)
            start = end
    edges = [
        (a, b)
        for a, b in combinations(paragraphs, 2)
        if is_similar(paragraphs[a], paragraphs[b])
    ]
    for (doc_id, start, end), root in find_connected_components(
        paragraphs, edges
    ).items():
        if root[0] < doc_id:
            duplicate_positions[doc_id].update(range(start, end))
    return duplicate_positions


def expected_row(text: str | None, duplicate_positions: set[int]) -> tuple:
    words = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
    runs = [
        list(run)
        for is_duplicate, run in groupby(
            words, lambda word: word[0] in duplicate_positions
        )
        if is_duplicate
    ]
    spans = [(run[0][1].start(), run[-1][1].end()) for run in runs]
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text, len(duplicate_positions), spans


def test_removals_match_brute_force(spark, little_memory):
    paragraph = generate_text("paragraph", 140)
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    near_duplicate = " ".join(
        "other" if i % 40 == 39 else word for i, word in enumerate(paragraph.split())
    )
    texts = [
        f"{paragraph}\n{generate_text(0, 60)}\n{paragraph}",
        f"\U0001f600 title\n{near_duplicate}\r\nend",
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 30)}\n{apply_random_edits(paragraph, n % 8, n)}\n{generate_text(-n, 70)}"
            for n in range(1, 60)
        ),
        *(
            f"{generate_text((n, 1), n)} before{n} {passage} after{n} {generate_text((n, 2), 2 * n)}"
            for n in range(40)
        ),
        *(
            f"{generate_text((n, 3), 60)} before{n} {short_passage} after{n}"
            for n in range(3)
        ),
        passage.replace(" ", "\n"),
        f"{generate_text('long', 20_000)} {passage.replace('a', 'A')} {generate_text('longer', 20_000)}",
        *[generate_text("copied", 200)] * 3,
    ]
    result = (
        remove_repeated_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        expected_row(*args) for args in zip(texts, find_duplicate_word_positions(texts))
    ]
    assert [
        (row.text, row.removed_words, row.removed_spans) for row in result
    ] == expected
    assert result[0].text == texts[0]
    # This paragraph has no exact 50-word match, so only LSH banding can detect it.
    assert result[1].text == "\U0001f600 title\n\r\nend"


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text("text", 60)
    other_text = generate_text("other", 60)
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (2, text),
            (2, other_text),
            (2, None),
            (None, text),
        ],
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("keys", "_keys", "removed_words")}
    )
    expected = (
        [(1, text, 0)] * 2
        + [(2, "", 60)] * 2
        + [(2, other_text, 0), (2, None, 0), (None, text, 0)]
    )
    result = collect_sorted_rows(
        remove_repeated_passages(docs),
        "doc_id",
        "text",
        "removed_words",
        "keys",
        "_keys",
    )
    assert result == sort_rows((*row, "mine", "mine") for row in expected)
