"""Predefined queries over a directory of corpus tables. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import quality, toxicity
from orderloom.llm.context_tree import score_texts
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.embedding_dedup import find_near_duplicate_vectors
from orderloom.llm.language import fit_language_model
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.mixing import DEFAULT_MIX_CONFIG, plan_mix
from orderloom.llm.repeats import find_repeats
from orderloom.llm.simhash import find_near_duplicate_groups
from orderloom.llm.tables import in_fold, read_corpus_table, write_to_scratch


def _join_distinct_values(values: Column) -> Column:
    """Return the distinct values of an array, sorted as strings and joined by commas."""
    return F.array_join(
        F.array_sort(F.array_distinct(values.cast("array<string>"))), ","
    )


def _classify_documents(
    docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to near duplicates with the same label, its group, and whether to keep it."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree and unigram models trained on 90% of the corpus."""
    scores = write_to_scratch(
        score_texts(
            read_corpus_table(spark, data_dir, "documents"), training=~in_fold(0, 10)
        )
    )
    train_tokens = scores.filter("training").agg(F.sum("n_tokens")).first()[0] or 0
    counts = ["n_tokens", "n_known", f"{train_tokens}L AS train_tokens"]
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        *counts,
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark text, and hash the ids of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_distinct(F.array_compact("passages.item_id"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(_join_distinct_values(item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses alongside a baseline of all plain phrase matches, including suppressed ones."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(detections, detection -> detection.kind = 'phrase')")
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_distinct_values(F.col("base.label")).alias("base_labels"),
        _join_distinct_values(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mix config."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    ).drop("spans")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _classify_documents(
        docs, is_held_out, model.score("text"), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _classify_documents(
        docs, is_held_out, model.score("text"), quality.THRESHOLD
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of repeated text in each document, and hash the text that remains after removing them."""
    return find_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
