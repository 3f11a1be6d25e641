"""Case- and accent-insensitive string matching with the performance of plain string comparison.

Spark can group by a collated column, but only with a sort that invokes the collator on every comparison, which is
many times slower than grouping by plain strings. To avoid this, each value is first mapped to a plain match key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join, split_by_bloom_filter
from orderloom.runtime import materialize

# Default Unicode collation at primary strength: ignores case and accents, but not spaces or punctuation.
COLLATION = "UNICODE_CI_AI"

# Printable ASCII strings are equal under this collation if and only if their lowercase forms are equal.
_PRINTABLE_ASCII = r"\A[ -~]*+\z"


def build_match_keys(values: DataFrame) -> DataFrame:
    """Return a ``match_key`` for each ``spelling`` that is not printable ASCII, given a single-column DataFrame.

    The key is the lowercase form of a matching ASCII value if there is one, otherwise the minimum matching value.
    """
    values = values.toDF("spelling")
    is_ascii = F.col("spelling").rlike(_PRINTABLE_ASCII)
    collated = F.collate("spelling", COLLATION).alias("collated")

    non_ascii_values = materialize(values.filter(~is_ascii).distinct()).select(
        "spelling", collated
    )
    if non_ascii_values.count() == 0:
        return non_ascii_values.select("spelling", F.col("spelling").alias("match_key"))

    ascii_values = (
        values.filter(is_ascii).select(F.lower("spelling").alias("spelling")).distinct()
    )
    ascii_matches = ascii_values.select(collated, F.col("spelling").alias("twin")).join(
        non_ascii_values, "collated", "left_semi"
    )
    key_candidates = (
        non_ascii_values.groupBy("collated")
        .agg(F.min("spelling").alias("smallest"))
        .join(ascii_matches, "collated", "left")
    )
    return materialize(
        non_ascii_values.join(key_candidates, "collated").selectExpr(
            "spelling", "coalesce(twin, smallest) AS match_key"
        )
    )


def with_match_key(
    df: DataFrame,
    column: str,
    key_column: str,
    match_keys: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_column``, which is equal for two rows if and only if their ``column`` values match under the collation.

    ``match_keys`` must come from ``build_match_keys`` over all compared values. See ``lookup_join`` for ``profile``.
    """
    joined = lookup_join(
        df, match_keys.toDF(column, key_column), column, "left", profile
    )
    return joined.withColumn(key_column, F.coalesce(key_column, F.lower(column)))


def find_min_matches(
    values: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Return each distinct ``spelling`` in ``values`` with its ``smallest`` matching candidate, or null if none match.

    Both inputs are single-column DataFrames. ``candidates`` defaults to ``values``.
    """
    values = materialize(values.toDF("spelling").dropna().distinct())
    match_keys = build_match_keys(
        values if candidates is None else values.union(candidates)
    )
    keyed_values = with_match_key(values, "spelling", "match_key", match_keys)
    if candidates is None:
        return keyed_values.select(
            "spelling",
            F.min("spelling").over(Window.partitionBy("match_key")).alias("smallest"),
        )

    # Aggregating strings with min requires a sort, so filter out unmatched candidates first.
    filtered_candidates, _ = split_by_bloom_filter(
        with_match_key(
            candidates.toDF("spelling"), "spelling", "match_key", match_keys
        ),
        keyed_values,
        "match_key",
    )
    min_matches = filtered_candidates.groupBy("match_key").agg(
        F.min("spelling").alias("smallest")
    )
    return keyed_values.join(min_matches, "match_key", "left").drop("match_key")
