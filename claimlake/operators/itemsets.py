"""Frequent itemset mining by pattern growth, with one pass per itemset size.

Spark ML's FP-growth keeps all baskets of an item in one in-memory tree. This implementation uses plain aggregations,
which can spill to disk and distribute the baskets of a frequent item across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode_outer,
    size,
    sort_array,
)

from claimlake.operators.joins import lookup, union_all
from claimlake.session import materialize


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets in at least ``min_baskets`` baskets, as sorted ``items`` and the support count ``baskets``.

    ``basket_items`` must hold distinct, non-null (``basket_id``, ``item``) rows. It is read twice, so materialize it.

    Intermediate rows are (``prefix``, ``rest``): a frequent itemset and the later items of a basket containing it.
    Only frequent itemsets are extended, and only by items known to keep them frequent, so the subsets of a large
    basket are never enumerated. Infrequent items are pruned before baskets are collected. If ``min_baskets`` is a
    fraction s of all baskets, this bounds any basket by the mean basket size divided by s, regardless of data volume.
    """
    is_frequent = col("baskets") >= min_baskets
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent),
        "itemsets",
    )
    itemsets = [frequent_items.select(array("item").alias("items"), "baskets")]
    projected_baskets = (
        lookup(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket_id")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("baskets"))
    )
    while True:
        projected_baskets = materialize(
            _extend_prefixes(projected_baskets), "open-sets"
        )
        extensions = (
            projected_baskets.withColumn("item", explode("rest"))
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
        )
        extensions = materialize(extensions.filter(is_frequent), "itemsets")
        if extensions.isEmpty():
            return union_all(itemsets)
        itemsets.append(
            extensions.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )
        extensions_by_prefix = extensions.groupBy("prefix").agg(
            collect_list("item").alias("useful")
        )
        projected_baskets = lookup(
            projected_baskets, extensions_by_prefix, "prefix", "inner"
        ).select(
            "prefix",
            sort_array(array_intersect("useful", "rest")).alias("rest"),
            "baskets",
        )


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Extend each prefix by each item of ``rest``, merging identical results into one weighted row."""
    return (
        projected_baskets.select("*", posexplode_outer("rest").alias("offset", "item"))
        .filter(col("offset") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("offset") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
