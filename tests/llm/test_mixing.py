"""Test apportionment against sequential seat allocation, and source mixing against hand-calculated targets."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import pytest

from orderloom.llm.apportionment import allocate_sainte_lague_seats
from orderloom.llm.mixing import MixConfig, mix_documents, plan_mix
from orderloom.runtime import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, whitespace_tokens

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(
    (5, 2, 1), budget=1.5, max_passes=2, block_words=8, shard_documents=25
)


def reference_apportionment(votes, house_seats):
    seats = [0] * len(votes)
    for _ in range(house_seats):
        seats[
            min(
                range(len(votes)),
                key=lambda party: -Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def make_corpus(words_by_source):
    """Build ten-word documents that add up to each source's word count. Every word is unique."""
    sources = [
        source
        for source, num_words in words_by_source.items()
        for _ in range(num_words // 10)
    ]
    return [
        (doc_id, "\n".join(f"{doc_id}.{i}" for i in range(10)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_allocates_seats_by_highest_quotient(spark, without_broadcast):
    rng = Random(0)
    houses = [
        ([53, 24, 23], 7),
        ([1, 1, 1], 2),
        ([3, 1], 2),
        ([9], 0),
        ([1000, *[1] * 80], 300),
    ]
    houses += [
        ([rng.randint(1, 50) for _ in range(n)], rng.randrange(200))
        for n in range(1, 20)
    ]
    rows = [
        (n, party, count, seats)
        for n, (votes, seats) in enumerate(houses)
        for party, count in enumerate(votes)
    ]
    expected = [
        (n, party, seats)
        for n, house in enumerate(houses)
        for party, seats in enumerate(reference_apportionment(*house))
    ]
    assert expected[:3] == [(0, 0, 3), (0, 1, 2), (0, 2, 2)]
    parties_df = create_small_df(
        spark, rows, "house int, party int, votes long, house_seats long"
    )
    assert_same_rows(allocate_sainte_lague_seats(parties_df).collect(), expected)


def test_meets_source_targets_regardless_of_partitioning(spark, without_broadcast):
    # With a 9,000-word budget, B and then the null source are capped by max_passes; the others split 6,800 as 2:1:5.
    rows = make_corpus({"B": 300, "a": 1000, "b": 1400, "é": 2500, None: 800})
    targets = {"B": 600, "a": 1700, "b": 850, "é": 4250, None: 1600}
    plan = plan_mix(make_documents(spark, rows, SCHEMA), RECIPE).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in plan if row.source == source) == pytest.approx(
            target, rel=0.02
        )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert_same_rows(
        plan_mix(
            make_documents(spark, rows[::-1], SCHEMA, partitions=7), RECIPE
        ).collect(),
        plan,
    )


def test_mix_matches_planned_word_counts_and_depends_on_seed(spark):
    config = MixConfig({"a": 3, "b": 1}, budget=2 / 3, max_passes=2, block_words=8)
    docs_df = make_documents(spark, make_corpus({"a": 800, "b": 800, "c": 800}), SCHEMA)
    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    word_counts = Counter(
        (row.source, row.doc_id, word)
        for row in mixed_df.collect()
        for word in row.text.split()
    )
    assert Counter((key[0], count) for key, count in word_counts.items()) == {
        ("a", 1): 400,
        ("a", 2): 400,
        ("b", 1): 400,
    }

    words_per_doc = Counter(doc_id for _, doc_id, _ in word_counts.elements())
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(plan_mix(docs_df, config), "doc_id", "taken"))
    )
    assert words_per_doc != Counter(
        dict(
            collect_sorted_rows(
                plan_mix(docs_df, replace(config, seed=1)), "doc_id", "taken"
            )
        )
    )


def test_plan_includes_every_edge_case_row(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None),
        (None, "no id", None),
        (50, None, "wordless"),
        (51, "word " * 300_000, "long"),
    ]
    plan = plan_mix(make_documents(spark, rows, SCHEMA), RECIPE).collect()
    assert_same_rows(
        [row[:2] for row in plan],
        [(doc_id, len(whitespace_tokens(text))) for doc_id, text, _ in rows],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert sum(row.taken for row in plan) == pytest.approx(
        1.5 * sum(row.size for row in plan), abs=24
    )
