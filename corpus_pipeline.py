"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus tables, and returns
documents with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import remove_contaminated
from orderloom.llm.mixing import DEFAULT_MIX_CONFIG, mix_documents
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.simhash import remove_near_duplicates
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.toxicity import fit_toxicity_model, remove_toxic
from orderloom.runtime import materialize, scratch_scope, create_step_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus in ``sf_dir``. Empty texts are kept."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return remove_toxic(docs, fit_toxicity_model(training_docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Texts with no words form a single cluster."""
    return remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring, and drop documents that become empty as a result."""
    return remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, excerpt or drop documents so that each source matches its share of the default mix."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch space and read back by the next stage. A stage's
    input and intermediate files are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_step_folder(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
