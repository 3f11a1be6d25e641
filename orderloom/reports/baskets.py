"""Market basket analysis. A basket is the set of distinct products in an order.

Only the full pair report has to enumerate every pair in every basket, since that is its output. The other reports
need only frequent or top-N itemsets, and count them exactly without enumerating all pairs in the largest baskets.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.nulls import all_not_null
from orderloom.operators.components import with_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.numbering import with_ids
from orderloom.operators.pairs import (
    co_occurrences,
    build_member_lists,
    regroup_member_lists,
)
from orderloom.runtime import materialize

PAIR = ("smaller", "greater")

# The approximate report can miss a pair only if its share of all pair occurrences is at most 2 / PAIR_RESOLUTION.
PAIR_RESOLUTION = 10_000


def _build_basket_lists(lines: DataFrame) -> DataFrame:
    return build_member_lists(
        lines.filter(all_not_null("order_id", "product_id")), ["order_id"], "product_id"
    )


def _explode_baskets(basket_lists: DataFrame) -> DataFrame:
    return basket_lists.selectExpr(
        "order_id", "block_count", "explode(members) AS product_id"
    )


def _filter_basket_items(basket_lists: DataFrame, products: DataFrame) -> DataFrame:
    """Filter each basket to the given products."""
    matched_items = lookup_join(
        _explode_baskets(basket_lists),
        products.select("product_id"),
        "product_id",
        "left_semi",
    )
    return regroup_member_lists(matched_items, ["order_id"], "product_id")


def _multi_block_basket_sizes(basket_lists: DataFrame) -> DataFrame:
    return (
        basket_lists.filter("block_count > 1")
        .groupBy("order_id")
        .agg(F.sum(F.size("members")).alias("size"))
    )


def _basket_sizes(basket_lists: DataFrame) -> DataFrame:
    return _multi_block_basket_sizes(basket_lists).union(
        basket_lists.filter("block_count = 1").select("order_id", F.size("members"))
    )


def _count_occurrences(
    occurrences: DataFrame, item_columns: Sequence[str] = PAIR
) -> DataFrame:
    return occurrences.groupBy(*item_columns).agg(F.count("*").alias("together"))


def _sum_occurrence_weights(
    occurrences: DataFrame, item_columns: Sequence[str] = PAIR
) -> DataFrame:
    return occurrences.groupBy(*item_columns).agg(F.sum("weight").alias("together"))


def _top_n_per_group(
    df: DataFrame, count: int, partition_by: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``count`` rows per group.

    Spark applies the row_number limit in each task before the shuffle, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


class Baskets:
    """Materialized baskets that support itemset counting without enumerating all pairs in oversized baskets.

    An inverted index, ``holders``, maps each product to the oversized baskets containing it. Intersecting these lists
    gives the oversized baskets containing an itemset. The n-th largest multi-block basket is oversized if it has at
    least n products, since indexing it is then cheaper than enumerating its pairs.
    """

    def __init__(self, basket_lists: DataFrame) -> None:
        self.lists = materialize(basket_lists)
        self.has_outsized = not self.lists.filter("block_count > 1").isEmpty()

    @cached_property
    def outsized(self) -> DataFrame:
        """The oversized baskets with their ``rank`` by descending size."""
        ranked_baskets = with_ids(
            _multi_block_basket_sizes(self.lists), "rank", [F.desc("size"), "order_id"]
        )
        return materialize(ranked_baskets.filter("rank <= size").drop("size"))

    @cached_property
    def ordinary(self) -> DataFrame:
        """The baskets that are not oversized, each with a ``weight`` of 1."""
        basket_lists = (
            lookup_join(self.lists, self.outsized, "order_id", "left_anti")
            if self.has_outsized
            else self.lists
        )
        return basket_lists.withColumn("weight", F.lit(1))

    @cached_property
    def products(self) -> DataFrame:
        """Each product with its support count: the number of ``baskets`` containing it."""
        return materialize(
            _explode_baskets(self.lists)
            .groupBy("product_id")
            .agg(F.count("*").alias("baskets"))
        )

    @cached_property
    def holders(self) -> DataFrame:
        """An inverted index from product to the ascending ranks of the oversized baskets containing it."""
        items = lookup_join(
            _explode_baskets(self.lists.filter("block_count > 1")),
            self.outsized,
            "order_id",
        )
        return materialize(
            items.groupBy("product_id").agg(
                F.sort_array(F.collect_list("rank")).alias("holders")
            )
        )

    def thinned(self, min_support: Column) -> DataFrame:
        """Prune the baskets, preserving every itemset whose support meets the ``min_support`` of all its products.

        ``min_support`` may depend on a product's ``baskets`` count. Infrequent products are dropped from multi-block
        baskets. Each product is also dropped from its ``min_support - 1`` largest oversized baskets, since none of those
        can be the smallest basket containing a qualifying itemset. Oversized baskets get a ``weight`` of 0.
        """
        if not self.has_outsized:
            return self.ordinary
        frequent_products = self.products.withColumn(
            "needed", min_support.cast("int")
        ).filter("baskets >= needed")
        items = lookup_join(
            _explode_baskets(self.lists.filter("block_count > 1")),
            frequent_products,
            "product_id",
        )
        items = lookup_join(
            lookup_join(items, self.outsized, "order_id", "left"),
            self.holders,
            "product_id",
            "left",
        )
        retained_items = items.filter(
            "rank IS NULL OR rank >= get(holders, needed - 1)"
        )
        pruned_baskets = regroup_member_lists(
            retained_items.withColumn("weight", F.isnull("rank").cast("int")),
            ["order_id", "weight"],
            "product_id",
        )
        return self.ordinary.filter("block_count = 1").unionByName(
            materialize(pruned_baskets)
        )

    def _look_up(
        self, itemsets: DataFrame, item_columns: Sequence[str], lookup: DataFrame
    ) -> DataFrame:
        for column in item_columns:
            renamed_lookup = lookup.toDF(column, f"{column}_{lookup.columns[1]}")
            items = self.lists.select(F.explode("members").alias(column))
            itemsets = lookup_join(
                itemsets, renamed_lookup, column, "left", profile=items
            )
        return itemsets

    def with_basket_counts(
        self, itemsets: DataFrame, item_columns: Sequence[str]
    ) -> DataFrame:
        """For each item column, add ``<column>_baskets``, the number of baskets containing that product."""
        return self._look_up(
            itemsets, item_columns, self.products.select("product_id", "baskets")
        )

    def complete(
        self, counts: DataFrame, item_columns: Sequence[str], min_support: int = 1
    ) -> DataFrame:
        """Add support from oversized baskets to the ordinary-basket counts, then filter by ``min_support``."""
        if self.has_outsized:
            shared_baskets = reduce(
                F.array_intersect, (f"{column}_holders" for column in item_columns)
            )
            total_support = (
                F.col("together") + F.coalesce(F.array_size(shared_baskets), F.lit(0))
            ).alias("together")
            counts = self._look_up(counts, item_columns, self.holders).select(
                *item_columns, total_support
            )
        return counts.filter(F.col("together") >= min_support)


def product_pairs(lines: DataFrame) -> DataFrame:
    """Return every co-occurring product pair with its order count, most frequent first."""
    pairs = _count_occurrences(co_occurrences(_build_basket_lists(lines))).toDF(
        "product_a", "product_b", "times_bought_together"
    )
    return pairs.orderBy(F.desc("times_bought_together"), "product_a", "product_b")


def _oversized_basket_pairs(baskets: Baskets, count: int) -> DataFrame:
    """Return the candidate pairs that could reach a product's top ``count`` through oversized baskets alone.

    Products in exactly the same oversized baskets form an equivalence class (``kind``). They tie on oversized-basket
    counts, and ties are broken by ascending ID. Classes can therefore be paired instead of products, keeping only the
    ``count`` smallest IDs per class, plus one in case the product itself is among them.
    """
    classes = materialize(
        baskets.holders.groupBy("holders").agg(F.min("product_id").alias("kind"))
    )
    class_members = materialize(
        lookup_join(baskets.holders, classes, "holders").drop("holders")
    )
    basket_classes = classes.select(F.explode("holders").alias("rank"), "kind")
    overlaps = _count_occurrences(
        co_occurrences(build_member_lists(basket_classes, ["rank"], "kind"))
    )
    overlaps = overlaps.selectExpr(
        "stack(2, smaller, greater, greater, smaller) AS (kind, other_kind)", "together"
    )
    overlaps = overlaps.union(classes.selectExpr("kind", "kind", "size(holders)"))

    smallest_ids = _top_n_per_group(
        class_members, count + 1, "kind", "product_id"
    ).selectExpr("kind AS other_kind", "product_id AS other")
    top_candidates = _top_n_per_group(
        overlaps.join(smallest_ids, "other_kind"),
        count + 1,
        "kind",
        F.desc("together"),
        "other",
    )
    top_candidates = materialize(
        top_candidates.groupBy("kind").agg(F.collect_list("other").alias("others"))
    )
    pairs = lookup_join(class_members, top_candidates, "kind").selectExpr(
        "product_id", "explode(others) AS other"
    )
    return pairs.filter("product_id != other").selectExpr(
        "least(product_id, other)", "greatest(product_id, other)"
    )


def _top_pair_candidates(baskets: Baskets, count: int) -> DataFrame:
    """Return exact counts for a superset of each product's ``count`` most frequent pairs."""
    occurrences = co_occurrences(baskets.ordinary).select(*PAIR, "weight")
    if baskets.has_outsized:
        occurrences = occurrences.union(
            _oversized_basket_pairs(baskets, count).withColumn("weight", F.lit(0))
        )
    return baskets.complete(_sum_occurrence_weights(occurrences), PAIR)


def also_bought(lines: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` co-purchased products for each product, with confidence and lift."""
    baskets = Baskets(_build_basket_lists(lines))
    directed_pairs_expr = (
        "stack(2, smaller, greater, greater, smaller) AS (product_id, companion_id)"
    )
    candidates = _top_pair_candidates(baskets, count).selectExpr(
        directed_pairs_expr, "together"
    )
    top_pairs = _top_n_per_group(
        candidates, count, "product_id", F.desc("together"), "companion_id"
    )
    total_baskets = _basket_sizes(baskets.lists).agg(F.count("*")).scalar()
    confidence = F.expr("together / product_id_baskets")
    return baskets.with_basket_counts(top_pairs, ["product_id", "companion_id"]).select(
        "product_id",
        F.col("place").alias("companion_rank"),
        "companion_id",
        F.col("together").alias("times_bought_together"),
        confidence.alias("confidence"),
        (confidence / (F.col("companion_id_baskets") / total_baskets)).alias("lift"),
    )


def frequent_itemsets(
    lines: DataFrame, min_support: int = 5, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products that occur in at least ``min_support`` baskets.

    Candidates are generated level by level, as in Apriori: within a basket, two frequent itemsets that differ only in
    their last product are merged into a candidate of the next size.
    """
    baskets = Baskets(_build_basket_lists(lines))
    product_columns = [f"product_{position}" for position in range(1, max_size + 1)]
    suffix_lists = baskets.thinned(F.lit(min_support))
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        item_columns = product_columns[:size]
        candidates = co_occurrences(suffix_lists).withColumnsRenamed(
            dict(zip(PAIR, item_columns[-2:], strict=True))
        )
        itemsets = baskets.complete(
            _sum_occurrence_weights(candidates, item_columns), item_columns, min_support
        )
        if size < max_size:
            itemsets = materialize(itemsets)
            frequent_occurrences = lookup_join(
                candidates, itemsets.select(item_columns), item_columns, "left_semi"
            )
            suffix_lists = materialize(
                regroup_member_lists(
                    frequent_occurrences,
                    ["order_id", "weight", *item_columns[:-1]],
                    item_columns[-1],
                )
            )
        null_padding = [
            f"string(NULL) AS {column}" for column in product_columns[size:]
        ]
        itemsets_by_size.append(
            itemsets.selectExpr(
                *item_columns,
                *null_padding,
                f"{size} AS bundle_size",
                "together AS order_count",
            )
        )
    return reduce(DataFrame.union, itemsets_by_size)


def product_families(
    lines: DataFrame, min_support: int = 3, confidence_denominator: int = 10
) -> DataFrame:
    """Group strongly associated products into connected components.

    Two products are linked if they co-occur in at least ``min_support`` baskets, with a confidence of at least
    ``1 / confidence_denominator`` in both directions.
    """
    baskets = Baskets(_build_basket_lists(lines))
    product_min_support = F.greatest(
        F.lit(min_support), F.ceil(F.col("baskets") / confidence_denominator)
    )
    pairs = baskets.complete(
        _sum_occurrence_weights(co_occurrences(baskets.thinned(product_min_support))),
        PAIR,
        min_support,
    )
    meets_min_confidence = F.col("together") * confidence_denominator >= F.greatest(
        "smaller_baskets", "greater_baskets"
    )
    edges = baskets.with_basket_counts(pairs, PAIR).filter(meets_min_confidence)
    products = baskets.products.select("product_id")
    components = materialize(
        with_components(products, "product_id", edges.select(*PAIR), "family_id")
    )
    family_sizes = components.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return lookup_join(components, family_sizes, "family_id").select(
        "product_id", "family_id", "family_size"
    )


def _top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    return pairs.orderBy(F.desc("together"), *PAIR).limit(count)


def approximate_top_pairs(lines: DataFrame, count: int = 20) -> DataFrame:
    """Return the most frequently co-purchased pairs after pruning infrequent products.

    A pair's support cannot exceed that of either product, so products whose support is at most ``2 / PAIR_RESOLUTION``
    of all pair occurrences are pruned. This leaves fewer than ``PAIR_RESOLUTION`` products for any input. The reported
    counts are exact, but pairs at or below that threshold may be missing.
    """
    basket_lists = materialize(
        _build_basket_lists(lines).filter("block_count > 1 OR size(members) > 1")
    )
    total_occurrences = (
        _basket_sizes(basket_lists)
        .selectExpr("coalesce(sum(size * (size - 1) div 2), 0)")
        .first()[0]
    )

    frequent_products = (
        _explode_baskets(basket_lists)
        .groupBy("product_id")
        .count()
        .filter(F.col("count") * PAIR_RESOLUTION > 2 * total_occurrences)
    )
    top_pairs = materialize(
        _top_pairs(
            _count_occurrences(
                co_occurrences(
                    _filter_basket_items(basket_lists, materialize(frequent_products))
                )
            ),
            count,
        )
    )
    if top_pairs.count() < count:
        # The frequent products yield too few pairs, so fall back to an exact top-N over all products.
        top_pairs = _top_pairs(
            _top_pair_candidates(Baskets(basket_lists), count), count
        )

    sorted_pairs = top_pairs.selectExpr(
        "sort_array(collect_list(struct(-together, smaller, greater, together))) AS pairs"
    )
    return sorted_pairs.selectExpr("posexplode(pairs) AS (place, pair)").selectExpr(
        "place + 1 AS pair_rank",
        "pair.smaller AS product_a",
        "pair.greater AS product_b",
        "pair.together AS estimated_count",
        f"{total_occurrences}L AS pair_occurrences",
    )
