"""Test the corpus queries and pipeline on sample and empty tables."""

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.tables import read_corpus_table
from orderloom.plain_sql import load_query_sql
from orderloom.runtime import materialize
from tests.helpers import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.llm.test_repeats import reference_repeats

TABLES = ["documents", "labels", "benchmark", "embeddings"]
SCORED_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double, bits_per_byte double",
    queries.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean, longest_match bigint",
    queries.license_findings: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, "
    "source string, passes bigint",
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.toxicity_scores: SCORED_SCHEMA,
    queries.quality_scores: SCORED_SCHEMA,
    queries.repeated_bytes: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    corpus_pipeline.run: "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample_dir, tmp_path, query
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query", [queries.duplicate_embeddings, queries.benchmark_contamination]
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as db:
        for name in TABLES:
            db.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_dir).collect(), db.sql(load_query_sql(query)).fetchall()
        )


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "least"),
    [
        (queries.predicted_languages, "documents", "lang", "lang_pred", 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.95),
        (queries.quality_scores, "labels", "quality", "predicted", 0.95),
    ],
)
def test_per_class_recall_meets_threshold_on_held_out_documents(
    spark, large_dir, query, table, truth, prediction, least
):
    evaluation_df = (
        query(spark, large_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, large_dir, table), "doc_id")
    )
    recalls = (
        evaluation_df.selectExpr(truth, f"int({truth} = {prediction}) AS hit")
        .groupBy(truth)
        .avg("hit")
        .collect()
    )
    assert len(recalls) > 1 and min(recall for _, recall in recalls) >= least, recalls


def test_held_out_prose_compresses_well(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.selectExpr("median(bits_per_byte)").first()[0] < 3


def test_repeated_bytes_match_reference(spark, sample_dir):
    texts = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, retained_bytes in reference_repeats(texts, 200)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir).collect(), expected)


def test_license_findings_include_baseline_and_specific_labels(spark, tmp_path):
    texts = ["x. CC BY-NC 4.0, all rights reserved; MIT License", None]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.license_findings(spark, str(tmp_path))) == [
        (0, 11, 2, 1, 6, "cc-by,reserved", "cc-by,cc-by-nc,mit,reserved", 0.9),
        (1, 0, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize(
    "query",
    [queries.license_findings, queries.predicted_languages, queries.toxicity_scores],
)
def test_scoring_evaluates_udf_once_without_a_shuffle(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_each_stage_removes_expected_documents_and_passages(spark, sample_dir):
    leaked_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    passage = generate_text("passage", 70)
    # The insults are synthetic test data.
    injected_texts = [
        f"{generate_text(0)} stupid idiot, worthless moron",
        generate_text(1, 900),
        f"{generate_text(1, 900)} more",
    ]
    injected_texts += [
        f"{generate_text(3)} {leaked_text}",
        f"{generate_text(4)}.{passage}",
        f"{generate_text(5)},{passage}",
    ]
    texts = [*injected_texts, generate_text(6, 3000), *EDGE_CASE_TEXTS]
    docs_df = make_documents(
        spark,
        [(*row, "web") for row in enumerate(texts)],
        "doc_id long, text string, source string",
    )

    snapshots = [dict(enumerate(texts))]
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == expected_dtypes
        snapshots.append(dict(collect_sorted_rows(docs_df, "doc_id", "text")))
    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(snapshots, snapshots[1:], strict=False)
    ]
    assert dropped_ids == [{0}, {2, 8, 9}, set(), {3}, {7}]
    assert {
        doc_id: text for doc_id, text in snapshots[4].items() if text != texts[doc_id]
    } == {4: f"{generate_text(4)}.", 5: f"{generate_text(5)},"}


def test_pipeline_outputs_a_resampled_subset_of_documents(spark, sample_dir):
    copies_per_doc = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    )
    assert set(copies_per_doc.values()) == {1, 2}
    assert (
        0.5
        < len(copies_per_doc)
        / read_corpus_table(spark, sample_dir, "documents").count()
        < 0.9
    )
