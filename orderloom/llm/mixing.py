"""Mix sources to target weights by allocating fixed-size blocks of words, using only DataFrame operations.

1. Each source's target is its weighted share of the budget, capped at ``max_passes`` times its size.
2. The budget is divided into blocks, which are allocated to sources by target using the Sainte-Laguë method.
3. Each source is split into shards of bounded size, and its blocks are allocated to the shards the same way.
4. Each shard concatenates its documents in seeded order. Its quota is filled with as many full passes as fit, then
   with a seeded sample of its blocks, so no word is repeated while another word in the same shard is unused.

Each source meets its target to within about one block, plus half a block per shard. Sources much smaller than a
block cannot be allocated that accurately, and the words they lose to rounding go to the larger sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.apportionment import allocate_sainte_lague_seats
from orderloom.llm.tables import (
    ROW_KEY,
    with_row_key,
    deduplicate_by_row_key,
    write_to_scratch,
    with_text,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.numbering import with_ids

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_AND_WHITESPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"

# A prime larger than any shard's block count, so striding by it visits each block exactly once.
STRIDE = 2_147_483_647


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, using each word at most ``max_passes`` times.

    If ``weights`` is a mapping from source name to weight, unlisted sources are excluded. If it is a sequence, the
    weights are assigned round-robin to the sources sorted by name, nulls last.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_passes: int = 1
    block_words: int = 128
    shard_documents: int = 1024
    seed: int = 0


DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_passes=2)


def _source_weight(weights: Mapping[str, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        return F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    return F.get(
        F.lit(list(map(float, weights))),
        (F.col("source_no") % len(weights)).cast("int"),
    )


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of weight after redistributing the excess from sources that are at capacity."""
    rate = 0.0
    while True:
        is_capped = F.col("capacity") <= rate * F.col("weight")
        agg_exprs = [
            F.sum(F.when(is_capped, F.col("capacity"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ]
        capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - (capped_words or 0)) / uncapped_weight) <= rate
        ):
            return rate
        rate = next_rate


def _allocate_source_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source with its ``target`` word count, allocated ``blocks`` and number of ``shards``."""
    num_shards = F.ceil(F.count("*") / config.shard_documents).alias("shards")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), num_shards
    )
    sources = with_ids(
        totals, "source_no", [F.asc_nulls_last("source")], after=-1
    ).withColumns(
        {
            "weight": _source_weight(config.weights),
            "capacity": config.max_passes * F.col("source_size"),
        }
    )
    rate = _compute_words_per_weight(
        sources, config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    sources = sources.withColumn("target", F.least("capacity", rate * F.col("weight")))

    num_blocks = round(
        (sources.agg(F.sum("target")).first()[0] or 0) / config.block_words
    )
    parties = sources.selectExpr(
        "0 AS house",
        "source_no AS party",
        "target AS votes",
        f"{num_blocks}L AS house_seats",
    )
    allocations = allocate_sainte_lague_seats(parties).selectExpr(
        "party AS source_no", "seats AS blocks"
    )
    return write_to_scratch(
        sources.join(allocations, "source_no", "left").drop("weight", "capacity")
    )


def _with_shard_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``shard`` within its source, and that shard's ``quota`` of blocks."""
    # Wrap the join key in a struct to make the join null-safe.
    sources = (
        _allocate_source_budgets(doc_sizes, config)
        .withColumn("name", F.struct("source"))
        .drop("source")
    )
    docs = lookup_join(
        doc_sizes.withColumn("name", F.struct("source")), sources, "name"
    )
    docs = write_to_scratch(
        docs.withColumn("shard", F.pmod("lot", "shards")).drop("name")
    )

    shards = docs.groupBy("source_no", "shard", "blocks").agg(F.sum("size"))
    quotas = allocate_sainte_lague_seats(
        shards.toDF("house", "party", "house_seats", "votes")
    ).toDF("source_no", "shard", "quota")
    return docs.join(quotas, ["source_no", "shard"], "left").fillna(0, ["quota"])


def _build_sampling_plan(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = (
        F.coalesce(F.regexp_count("doc.text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    seeded_hash = F.xxhash64("doc.doc_id", "doc.text", F.lit(config.seed)).alias("lot")
    doc_sizes = write_to_scratch(
        keyed_docs.select(*ROW_KEY, "doc.doc_id", "doc.source", word_count, seeded_hash)
    )
    block_size = config.block_words
    max_passes = config.max_passes

    shard_window = Window.partitionBy("source_no", "shard")
    running_window = shard_window.orderBy("lot", *ROW_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    doc_offsets = _with_shard_quotas(doc_sizes, config).withColumns(
        {
            "begin": F.sum("size").over(running_window) - F.col("size"),
            "shard_size": F.sum("size").over(shard_window),
        }
    )
    plan = doc_offsets.selectExpr(
        "*",
        f"shard_size div {block_size} AS shard_blocks",
        f"if(shard_size = 0, 0, least({max_passes}, quota * {block_size} div shard_size)) AS passes",
        f"if(passes = {max_passes}, 0, round(quota - passes * shard_size / {block_size})) AS drawn",
        f"pmod(xxhash64(source, shard, {config.seed}), {STRIDE}) AS first_draw",
    )
    doc_blocks = (
        f"sequence(begin div {block_size}, (begin + size - 1) div {block_size})"
    )
    is_sampled = (
        f"n -> n < shard_blocks AND (first_draw + n * {STRIDE}) % shard_blocks < drawn"
    )
    to_span = f"n -> struct(greatest(n * {block_size} - begin, 0) AS start, least((n + 1) * {block_size} - begin, size) AS stop)"
    spans = f"if(size = 0, array(), transform(filter({doc_blocks}, {is_sampled}), {to_span}))"
    words_taken = "aggregate(spans, passes * size, (words, span) -> words + span.stop - span.start)"
    return plan.withColumn("spans", F.expr(spans)).withColumn(
        "taken", F.expr(words_taken)
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Plan which words to sample from each document, based on its ``source``. Words are runs of non-whitespace.

    Returns one row per input row: ``doc_id``, its ``size``, its source's ``source_size`` and ``target``, and the
    number of words ``taken``, made up of full ``passes`` plus ``spans`` (start, stop) of zero-based word offsets.

    Null is treated as its own source, and a null text has no words. Duplicate rows are counted separately. The plan
    depends on the rows and the seed, not on row order or partitioning.
    """
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "passes",
        "spans",
    ]
    return _build_sampling_plan(with_row_key(docs), config).select(columns)


def _extract_span_text(words: Column) -> Column:
    def slice_words(span: Column) -> Column:
        return F.slice(
            words, (span.start + 1).cast("int"), (span.stop - span.start).cast("int")
        )

    return F.array_join(F.flatten(F.transform("spans", slice_words)), "")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per document pass, plus one with only the text of its spans.

    Documents without words contribute nothing and are dropped. Each row keeps its own values for the other columns,
    even if it shares its id and text with other rows.
    """
    keyed_docs = with_row_key(docs, whole_rows=True)
    plan = write_to_scratch(
        _build_sampling_plan(keyed_docs, config)
        .filter("taken > 0")
        .select(*ROW_KEY, "passes", "spans")
    )
    sampled_docs = deduplicate_by_row_key(keyed_docs).join(plan, ROW_KEY)

    # Wrap the words in a one-element array so the text is tokenized once rather than once per span.
    excerpts = F.transform(
        F.array(
            F.regexp_extract_all("doc.text", F.lit(WORD_AND_WHITESPACE_PATTERN), 0)
        ),
        _extract_span_text,
    )
    partial_copy = F.when(
        F.size("spans") > 0, F.transform(excerpts, lambda text: with_text(docs, text))
    )
    full_copies = F.array_repeat("doc", F.col("passes").cast("int"))
    return sampled_docs.select(
        F.inline(F.concat(full_copies, F.coalesce(partial_copy, F.array())))
    )
