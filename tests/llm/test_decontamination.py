"""Test benchmark contamination detection against brute-force n-gram matching."""

from os.path import commonprefix

import pytest

from orderloom.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_documents,
    generate_text,
)


def make_benchmark(spark, items):
    return make_documents(spark, items, "item_id long, text string")


def reference_contamination(texts, items, window):
    ngram_index = {}
    for item_id, words in enumerate(map(alphanumeric_words, items)):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        matched_offsets, matched_item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_offsets.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_offsets), sorted(matched_item_ids)


def assert_matches_reference(spark, texts, items, window, **options):
    actual = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), window, **options
    ).collect()
    actual = [
        (*row[:3], sorted({passage.item_id for passage in row.passages}))
        for row in actual
    ]
    assert_same_rows(actual, list(reference_contamination(texts, items, window)))


def test_handles_window_boundaries_short_items_and_edge_case_texts(spark):
    item_words = generate_text("item", 30).split()
    items = [
        " ".join(item_words),
        "Short, ÉTÉ item!",
        None,
        "...",
        "la " * 40,
        " ".join(item_words[15:]) + " more",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(item_words[:9]),
            " ".join(item_words[9:18]),
            "-\n".join(item_words[3:13]).upper(),
            " ".join(item_words * 2),
        ),
        *("a short ÉtÉ item", "a short été item", "short ÉTÉ", "la " * 3000),
        f"{generate_text('long', 900_000)} {' '.join(item_words[20:])}",
    ]
    assert_matches_reference(spark, texts, items, 10)


@pytest.mark.parametrize("block_bytes", [100, 10**6])
def test_small_vocabulary_matches_reference_across_block_sizes(spark, block_bytes):
    texts = [generate_text(n, n, vocabulary=3) for n in range(60)]
    items = [generate_text(f"item {n}", n + 3, vocabulary=4) for n in range(10)]
    assert_matches_reference(spark, texts, items, 5, block_bytes=block_bytes)


def test_finds_longest_matches_and_their_offsets(spark):
    texts = [generate_text(n, 40, vocabulary=3) for n in range(20)]
    items = [generate_text(f"item {n}", 15, vocabulary=4) for n in range(4)]
    expected = []
    for item_id, item_words in enumerate(map(str.split, items)):
        for start in range(len(item_words)):
            neg_length, doc_id, offset = min(
                (
                    -len(commonprefix([item_words[start:], words[offset:]])),
                    doc_id,
                    offset,
                )
                for doc_id, words in enumerate(map(str.split, texts))
                for offset in range(len(words))
            )
            expected += [(item_id, start, -neg_length, doc_id, offset)] * (
                neg_length < 0
            )
    assert_same_rows(
        find_longest_matches(
            make_documents(spark, texts), make_benchmark(spark, items)
        ).collect(),
        expected,
    )


def test_removal_handles_duplicate_rows_and_null_ids(spark):
    leaked_text = generate_text("leak", 12)
    docs_df = make_documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (2, None),
            (2, None),
            (None, leaked_text),
            (None, "fine"),
        ],
    )
    filtered_df = remove_contaminated(
        docs_df, make_benchmark(spark, [(None, leaked_text), (None, leaked_text)])
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
        (None, "fine"),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_reference(spark, ["one two", None], [], 10)
