"""Market basket analysis: exact counts of product pairs that are ordered together.

Most pairs occur only once, so partner lists are shuffled instead of individual pairs. Each pair is
keyed by its lower product id, with a list of that product's partners for each order. The lists are
exploded and counted within their partition, which emits only pairs that can reach minimum support.

An order with n products has about n * n / 2 pairs, so a few huge orders would dominate the cost.
However, a pair with support s still occurs after any s - 1 orders are excluded, so each product can
defer up to s - 1 of its huge orders. Candidate pairs are generated from its remaining orders, and
those that can still reach minimum support are then looked up in the deferred orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators import sizing
from tallyhouse.operators.lookup import join_aggregate
from tallyhouse.sources.workspace import working_table

MIN_SUPPORT = 5

_PAIR_KEY = ["product_a", "product_b"]


def find_frequent_pairs(
    lines: DataFrame, min_support: int = MIN_SUPPORT, huge_order_threshold: int = 64
) -> DataFrame:
    """Return product pairs found in at least ``min_support`` orders, with counts and ``lift``.

    Orders with more than ``huge_order_threshold`` lines are treated as huge. The threshold only
    affects performance, never the result.
    """
    items = lines.select("order_id", "product_id")
    order_sizes = working_table(items.groupBy("order_id").count(), "order-sizes")
    n_orders, n_lines = order_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    baskets, huge_order_items = _split_by_size(
        items, order_sizes.filter(F.col("count") > huge_order_threshold), n_lines
    )
    frequent_products = working_table(
        _find_frequent_products(baskets, huge_order_items, min_support),
        "frequent-products",
    )
    partner_lists = _partners_in_baskets(baskets).unionByName(
        _partners_in_huge_orders(
            huge_order_items, frequent_products, huge_order_threshold
        )
    )
    candidates = working_table(
        _find_candidate_pairs(partner_lists, frequent_products, min_support),
        "candidate-pairs",
    )

    deferred_orders = frequent_products.select(
        F.col("product_id").alias("product_a"), F.explode("held").alias("order")
    )
    pairs_to_check = join_aggregate(
        candidates.filter(F.col("n_held") > 0), deferred_orders, ["product_a"]
    )
    item_lookup = huge_order_items.select("order_id", "product_id").toDF(
        "order", "product_b"
    )
    deferred_matches = join_aggregate(
        pairs_to_check, item_lookup, ["order", "product_b"]
    )
    pairs = (
        candidates.select(*_PAIR_KEY, "count")
        .unionByName(deferred_matches.select(*_PAIR_KEY, F.lit(1).alias("count")))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("n_both"))
        .filter(F.col("n_both") >= min_support)
    )
    for side in "ab":
        product_counts = frequent_products.select("product_id", "n").toDF(
            f"product_{side}", f"n_{side}"
        )
        pairs = join_aggregate(pairs, product_counts, [f"product_{side}"])
    lift = (
        F.col("n_both").cast("double")
        * n_orders
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select(*_PAIR_KEY, "n_both", "n_a", "n_b", lift.alias("lift"))


def _split_by_size(
    items: DataFrame, huge_orders: DataFrame, n_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Split order items into regular baskets and huge-order items.

    A regular order becomes a sorted ``products`` array. A huge order keeps one row per product,
    with the order's ``size``. Lines with a null order id are returned with the huge-order items,
    but have a null ``size`` and generate no pairs.
    """
    tagged_items = join_aggregate(
        items, huge_orders, ["order_id"], "left", huge_orders.count()
    )
    is_regular_order = F.col("count").isNull() & F.col("order_id").isNotNull()
    baskets = (
        tagged_items.filter(is_regular_order)
        .repartition(
            sizing.estimate_num_partitions(items.sparkSession, n_lines), "order_id"
        )
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    huge_order_items = (
        tagged_items.filter(~is_regular_order)
        .select(*items.columns)
        .dropna(subset="product_id")
    )
    huge_order_items = working_table(huge_order_items.distinct(), "huge-order-items")
    order_sizes = huge_order_items.groupBy("order_id").agg(F.count("*").alias("size"))
    return working_table(baskets, "baskets"), join_aggregate(
        huge_order_items, order_sizes, ["order_id"], "left"
    )


def _find_frequent_products(
    baskets: DataFrame, huge_order_items: DataFrame, min_support: int
) -> DataFrame:
    """Find products that meet ``min_support`` and choose which huge orders to defer for each.

    Returns the order count ``n``, the deferred order ids ``held``, and the total size ``n_items``
    of the remaining orders.
    """
    product_totals = (
        baskets.select(F.size("products").alias("size"), "products")
        .select(F.explode("products").alias("product_id"), "size")
        .unionByName(huge_order_items.select("product_id", "size"))
        .groupBy("product_id")
        .agg(F.count("*").alias("n"), F.zeroifnull(F.sum("size")).alias("n_items"))
        .filter(F.col("n") >= min_support)
    )
    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), "order_id")
    largest_orders = (
        huge_order_items.dropna()
        .withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") < min_support)
        .withColumn("spared", F.sum("size").over(size_window))
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "order_id", "spared"))).alias(
                "largest"
            )
        )
    )
    # With k orders deferred, a candidate needs min_support - k occurrences in the remaining items,
    # which bounds the number of candidates. Choose the k with the lowest bound, or defer nothing
    # if no k improves on using all orders.
    deferral_options = F.transform(
        "largest",
        lambda order: F.struct(
            ((F.col("n_items") - order.spared) / (min_support - order.place)).alias(
                "most"
            ),
            order.place.alias("place"),
            order.spared.alias("spared"),
        ),
    )
    best_option = F.array_min(
        F.filter(
            deferral_options,
            lambda option: option.most * min_support < F.col("n_items"),
        )
    )
    deferred_order_ids = F.slice("largest.order_id", 1, F.col("best.place"))
    return (
        product_totals.join(largest_orders, "product_id", "left")
        .withColumn("best", best_option)
        .select(
            "product_id",
            "n",
            F.coalesce(deferred_order_ids, F.array()).alias("held"),
            (F.col("n_items") - F.zeroifnull("best.spared")).alias("n_items"),
        )
    )


def _partners_in_baskets(baskets: DataFrame) -> DataFrame:
    """For each product in a basket, list the products in that basket with a higher id."""
    n_partners = F.size("products") - F.col("at") - 1
    return (
        baskets.select("products", F.posexplode("products").alias("at", "product_a"))
        .filter(n_partners > 0)
        .select(
            "product_a",
            F.slice("products", F.col("at") + 2, n_partners).alias("partners"),
        )
    )


def _partners_in_huge_orders(
    huge_order_items: DataFrame, frequent_products: DataFrame, block_size: int
) -> DataFrame:
    """Build partner lists for non-deferred huge orders, split into blocks to spread across tasks."""
    n_blocks = F.ceil(F.col("size") / block_size)
    frequent_items = join_aggregate(
        huge_order_items.dropna(),
        frequent_products.select("product_id", "held"),
        ["product_id"],
    )
    blocks = (
        frequent_items.withColumn("block", F.pmod(F.xxhash64("product_id"), n_blocks))
        .groupBy("order_id", "block")
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    )
    replicated_items = frequent_items.filter(
        ~F.array_contains("held", F.col("order_id"))
    ).select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
    )
    partners = F.filter("products", lambda product: product > F.col("product_a"))
    # A sort-merge join keeps lists from the same block adjacent, which improves compression.
    return (
        replicated_items.join(blocks.hint("merge"), ["order_id", "block"])
        .filter(F.col("product_a") < F.element_at("products", -1))
        .select("product_a", partners.alias("partners"))
    )


def _find_candidate_pairs(
    partner_lists: DataFrame, frequent_products: DataFrame, min_support: int
) -> DataFrame:
    """Return pairs whose ``count`` plus ``n_held`` deferred orders is at least ``min_support``."""
    product_stats = frequent_products.select(
        F.col("product_id").alias("product_a"),
        F.size("held").alias("n_held"),
        "n_items",
    )
    n_pairs = product_stats.agg(F.zeroifnull(F.sum("n_items"))).first()[0] // 2
    n_partitions = sizing.estimate_num_partitions(partner_lists.sparkSession, n_pairs)
    # Each hot product would fill a task on its own, so its pairs are aggregated map-side before
    # the shuffle. There are at most two hot products per task, which keeps the broadcast small.
    hot_products = F.broadcast(
        product_stats.filter(F.col("n_items") > sizing.ROWS_PER_TASK)
    )
    partitioned_lists = (
        partner_lists.join(hot_products, "product_a", "left_anti")
        .repartition(n_partitions, "product_a")
        .join(
            product_stats.repartition(n_partitions, "product_a").hint("shuffle_hash"),
            "product_a",
        )
    )

    def count_candidates(df: DataFrame) -> DataFrame:
        return (
            df.select("product_a", "n_held", F.explode("partners").alias("product_b"))
            .groupBy(*_PAIR_KEY, "n_held")
            .count()
            .filter(F.col("count") + F.col("n_held") >= min_support)
        )

    return count_candidates(partitioned_lists).unionByName(
        count_candidates(partner_lists.join(hot_products, "product_a"))
    )
