"""Test that rows matching on only some columns stay distinct and that ties are broken deterministically."""

from orderloom.llm.mixing import MixConfig, mix_documents, plan_mix
from orderloom.llm.simhash import remove_near_duplicates
from orderloom.runtime import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text

SCHEMA = "doc_id long, text string, source string, lang string"
SINGLE_PASS_RECIPE = MixConfig((1,), block_words=1)


def test_full_mix_preserves_column_values_of_each_row(spark):
    rows = [
        (1, "web", None, "en"),
        (1, None, "web", "en"),
        (2, None, "web", "en"),
        (2, "web", None, "en"),
    ]
    rows += [(3, "a b", "web", lang) for lang in ("en", "de", "de", None, "null")]
    mix = mix_documents(
        make_documents(spark, rows, SCHEMA, partitions=1), SINGLE_PASS_RECIPE
    )
    assert_same_rows(
        collect_sorted_rows(mix, "doc_id", "text", "source", "lang"),
        [row for row in rows if row[1]],
    )


def test_extra_columns_do_not_affect_mix_sampling(spark):
    docs = create_small_df(
        spark,
        [(doc_id, generate_text(doc_id, 20), "web", "en") for doc_id in range(50)],
        SCHEMA,
    )
    half_budget_config = MixConfig((1,), budget=0.5, block_words=8)
    docs_with_tags = docs.selectExpr("*", "map('tag', doc_id) AS tags")
    assert_same_rows(
        plan_mix(docs_with_tags, half_budget_config).collect(),
        plan_mix(docs.drop("lang"), half_budget_config).collect(),
    )


def test_deduplication_of_same_id_and_text_is_order_independent(spark):
    rows = [(1, generate_text(1), source, "en") for source in ("web", "books", None)]
    forward, backward = (
        remove_near_duplicates(make_documents(spark, r, SCHEMA, partitions=1))
        for r in (rows, rows[::-1])
    )
    [retained_row] = forward.collect()
    assert backward.collect() == [retained_row]
