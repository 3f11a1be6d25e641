"""Test repeated substring detection against a brute-force sliding window count."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from orderloom.llm.repeats import find_repeats, remove_repeats
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def reference_repeats(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in encoded_texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, encoded_texts, strict=True):
        covered = [False] * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                covered[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_covered in zip(text, covered, strict=True)
            if not is_covered
        )
        yield doc_id, len(text), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


def assert_matches_reference(spark, texts, length, **options):
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    actual = find_repeats(make_documents(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in actual
    ]
    assert_same_rows(actual, list(reference_repeats(rows, length)))


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text("passage", 200)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"<{passage[:199]}>",
            f"({passage[:199]})",
            f"<{passage[300:500]}>",
            f"({passage[300:500]})",
        ),
        *(passage[600:700], passage[700:800], f"[{passage[600:800]}]"),
        *("a" * 200, "b" * 201, "cd" * 3000, "é" * 150, generate_text("twice") * 2),
        *(long_text, f"{generate_text(1)} {long_text[-250:]}"),
        *[(100, generate_text("row"))] * 2,
        *(
            (101, generate_text("one")),
            (101, generate_text("other")),
            (None, generate_text("alone")),
            (None, generate_text("row")),
        ),
    ]
    assert_matches_reference(spark, texts, 200)


@pytest.mark.parametrize("length", [8, 21])
def test_matches_reference_on_two_letter_alphabet(spark, length):
    rng = Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(length * length // 4)))
        for _ in range(60)
    ]
    assert_matches_reference(spark, texts, length, shard_bytes=2000)


def test_skewed_buckets_are_split_further(spark, without_broadcast):
    shared_passages = [generate_text("short", 25), generate_text("long", 80)]
    texts = [
        f"{generate_text(n, 40)} {shared_passages[n % 2]} {generate_text(-n - 0.5, 40)}"
        for n in range(150)
    ] + [generate_text("copied")] * 75
    assert_matches_reference(spark, texts, 200, shard_bytes=3000)


def test_remove_repeats_preserves_schema_and_character_boundaries(spark):
    passage = generate_text("passage")
    texts = [f"one {passage}é", f"two:{passage}è!", passage, "", None, "clean"]
    rows = [(doc_id, text, 999) for doc_id, text in enumerate(texts)]
    docs = make_documents(spark, rows, "doc_id long, text string, n_chars long")
    deduplicated = remove_repeats(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (0, "one ", 4),
        (1, "two:!", 5),
        (3, "", 999),
        (4, None, 999),
        (5, "clean", 999),
    ]
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "n_chars") == expected


def test_rejects_repeat_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 8"):
        find_repeats(make_documents(spark, []), 7)
