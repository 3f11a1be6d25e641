"""Test context-tree scores against the textbook recursion in exact fractions, and the baseline against its formula."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderloom.llm.context_tree import score_texts
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    to_lowercase_bytes,
    whitespace_tokens,
    generate_text,
)


def bit_contexts(text, depth):
    """Yield each bit's prefix within its byte, the preceding ``depth`` bytes (most recent first), and its value."""
    padded = b"\xff" * depth + to_lowercase_bytes(text) + b"\xff"
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        yield from (
            (bits[:bit_index], padded[offset - depth : offset][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2


def reference_scores(texts, training_texts, depth):
    trees = defaultdict(list)
    for text in training_texts:
        for prefix, context, bit in bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    token_counts = Counter(
        token for text in training_texts for token in [*whitespace_tokens(text), None]
    )
    for doc_id, text in enumerate(texts):
        tokens = [*whitespace_tokens(text), None]
        base_score = sum(
            math.log10(
                (token_counts[token] + 0.1)
                / (token_counts.total() + 0.1 * (len(token_counts) + 1))
            )
            for token in tokens
        )
        score = sum(
            math.log10(
                weighted_probability([*trees[prefix], (context, bit)])
                / weighted_probability(trees[prefix])
            )
            for prefix, context, bit in bit_contexts(text, depth)
        )
        yield doc_id, len(tokens), sum(
            token in token_counts for token in tokens
        ), base_score, score


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(0, 10**6), (2, 0), (4, 300)])
def test_scores_match_recursive_reference(
    spark, without_broadcast, depth, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "the cat sat",
        "The hat",
        "the cat sat",
        "that the cat",
        "abababab abab",
        "ab the",
    ]
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    scores_df = score_texts(
        make_documents(spark, texts), F.col("doc_id") % 3 != 0, depth, broadcast_bytes
    )
    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    assert_same_rows(actual, list(reference_scores(texts, training_texts, depth)))


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    rows = [(None, "no id"), (None, "no id"), (1, generate_text("long", 500_000))]
    scores = score_texts(
        make_documents(spark, rows), F.col("doc_id") < 0, depth=1
    ).collect()
    assert sorted((row.n_tokens, row.n_known) for row in scores) == [
        (3, 0),
        (3, 0),
        (500_001, 0),
    ]
    assert [row.bits_per_byte for row in scores] == pytest.approx([8, 8, 8])
