"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.runtime import materialize, shuffle_partitions

PROFILE_FRACTION = 0.01

# A key outside the 1,000 most frequent accounts for under 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1000

# Salts are hashed to partitions, so it takes more salts than partitions to distribute rows evenly.
SALTS_PER_PARTITION = 4

# With 64-bit words and three bits per key, the Bloom filter's false positive rate is about 4%, higher over capacity.
FILTER_KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 2**21


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for stored tables is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_join(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize a computed lookup table, unless it or ``rows`` is already small enough to broadcast.

    The optimizer greatly overestimates the size of aggregates and joins. An accurate size may avoid shuffling ``rows``.
    """
    return (
        table if fits_broadcast(table) or fits_broadcast(rows) else materialize(table)
    )


def hint_hash_join_if_small(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting ``rows`` if each ``table`` partition fits the broadcast threshold."""
    spark = table.sparkSession
    table_bytes = estimated_bytes(table)
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    is_small = (
        threshold
        < table_bytes
        <= min(threshold * shuffle_partitions(spark), estimated_bytes(rows) // 3)
    )
    return table.hint("shuffle_hash") if is_small else table


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill over half a shuffle partition, estimated from a sample."""
    sample = rows.select(F.xxhash64(*keys).alias("key_hash")).sample(
        PROFILE_FRACTION, seed=0
    )
    counts = sample.rollup("key_hash").count().orderBy(F.desc("count"), "key_hash")
    top_counts = dict(counts.take(MAX_HOT_KEYS + 1))
    rows_per_partition = top_counts.pop(None, 0) / shuffle_partitions(rows.sparkSession)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count > rows_per_partition / 2
    ]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key. Supports inner joins and left join variants.

    A table that is known to be small is broadcast. Otherwise both sides are shuffled, and the rows of each hot
    key, including null, are salted across all partitions while the matching lookup row is replicated per salt.
    Sampling for hot keys affects only partitioning, never the result.

    If given, ``profile`` is sampled instead of ``rows``. Pass the stored table when ``rows`` is expensive to recompute.
    Join keys must use exact equality, not a collation.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)

    profile = rows if profile is None else profile
    table = hint_hash_join_if_small(table, profile)
    hot_key_hashes = (
        [] if fits_broadcast(profile) else find_hot_key_hashes(profile, join_keys)
    )
    if not hot_key_hashes:
        return rows.join(table, join_keys, how)

    # Salt by input partition id: this also spreads identical rows, and is deterministic across task retries.
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    is_hot = F.xxhash64(
        *(F.col(key).try_cast(profile.schema[key].dataType) for key in join_keys)
    ).isin(hot_key_hashes)
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches and definite non-matches against a stored table.

    A Bloom filter of bounded size is broadcast instead of the table. Join keys must use exact equality, and ``rows``
    must be deterministic.
    """
    num_words = min(table.count() // FILTER_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    common_type = rows.select(key).union(table.select(key)).schema[0].dataType
    key_hash = F.xxhash64(F.col(key).cast(common_type))
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", F.expr("1L"), F.shiftright(key_hash, shift).bitwiseAND(63)
        )
        for shift in (0, 6, 12)
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    bloom_filter = (
        table.dropna(subset=key)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.join(
        F.broadcast(materialize(bloom_filter)), word_index == F.col("_word"), "left"
    )
    may_match = F.isnotnull(key) & F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).select(rows.columns), probed.filter(
        ~may_match
    ).select(rows.columns)


def sparse_lookup_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup_join`` against a stored table that matches few rows, shuffling only possible matches.

    ``rows`` is read more than once, so it should be cheap to compute.
    """
    if fits_broadcast(table) or fits_broadcast(rows):
        return lookup_join(rows, table, key, "left")
    candidates, unmatched = split_by_bloom_filter(rows, table, key)
    return lookup_join(candidates, table, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
