"""Test pair counting on synthetic orders for exact results and bounded intermediate storage."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tallyhouse.plans.sales import baskets
from tallyhouse.sources.workspace import working_table
from tests.support import assert_same_rows


def generate_order_lines(n_products, order_sizes):
    rng = random.Random(1)
    orders = [rng.sample(range(n_products), size) for size in order_sizes]
    return [
        (order, product)
        for order, products in enumerate(orders)
        for product in products
    ]


def compute_pairs_brute_force(lines):
    orders = defaultdict(set)
    for order, product in lines:
        orders[order] |= {product} - {None}
    freq = Counter(product for products in orders.values() for product in products)
    valid_baskets = [
        sorted(products) for order, products in orders.items() if order is not None
    ]
    pair_counts = Counter(
        pair for products in valid_baskets for pair in combinations(products, 2)
    )
    frequent = [
        (*pair, k) for pair, k in pair_counts.items() if k >= baskets.MIN_SUPPORT
    ]
    return [
        (a, b, k, freq[a], freq[b], k * len(orders) / (freq[a] * freq[b]))
        for a, b, k in frequent
    ]


def test_large_orders_do_not_materialize_infrequent_pairs(table, monkeypatch):
    materialized = []

    def working_table_spy(df, label):
        materialized.append(working_table(df, label))
        return materialized[-1]

    monkeypatch.setattr(baskets, "working_table", working_table_spy)
    lines = generate_order_lines(400, [100] * 20 + [8] * 1000)
    pairs = baskets.find_frequent_pairs(
        table("order_details", "order_id product_id", lines)
    )
    assert_same_rows(pairs.collect(), compute_pairs_brute_force(lines))
    assert sum(df.count() for df in materialized) < len(lines)


def test_pair_counts_are_exact_with_hot_keys_large_orders_and_null_ids(
    table, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.sizing.ROWS_PER_TASK", 200)
    lines = generate_order_lines(90, [90, 88, 85, 80] + [3] * 100)
    lines += [(order, product) for order in range(104) for product in (-1, 45)]
    lines += [(None, 1), (None, 2), (None, 2), (0, None), (50, None), (999, None)]
    pairs = baskets.find_frequent_pairs(
        table("order_details", "order_id product_id", lines)
    )
    assert_same_rows(pairs.collect(), compute_pairs_brute_force(lines))
