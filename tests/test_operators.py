"""Tests that compare the distributed operators with brute-force results on data skewed by one hot key."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebook.operators.copies import get_duplicate_rows
from duebook.operators.graphs import find_chain_roots, connected_components
from duebook.operators.joins import skew_left_join, lookup_join
from duebook.operators.medians import compute_lower_median
from duebook.operators.ordered import BLOCK_COLUMN, GroupOrdering
from duebook.operators.tags import find_frequent_pairs
from tests.support.compare import assert_same_rows, to_sorted_rows


def test_ordered_scan_matches_window_functions_and_splits_hot_key(spark):
    rng = Random(1)
    data = [
        (rng.choice([None, 1, 1, 1, 2, i]), i, rng.choice([None, None, None, -3, 5]))
        for i in range(600)
    ]
    df = spark.createDataFrame(data, "key long, at long, value long")
    ordering = GroupOrdering(within=("key",), by=("at",))
    value = F.col("value")
    blocks_df = ordering.cut(df)
    scanned_df = ordering.scan(
        blocks_df,
        running={"so_far": F.col("at")},
        overall={"whole": value},
        previous={"before": value},
        following={"after": value},
    )

    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*",
        F.sum("at").over(window).alias("so_far"),
        F.sum(value).over(Window.partitionBy("key")).alias("whole"),
        F.last(value, True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.first(value, True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("after"),
    )
    assert_same_rows(scanned_df.select(*expected_df.columns), expected_df)
    assert blocks_df.filter("key = 1").select(BLOCK_COLUMN).distinct().count() > 1


def test_lower_median_is_exact(spark):
    rng = Random(2)
    groups = {
        "one": [7],
        "even": [1, 2, 3, 10**17],
        "zeros": [0, 0, 5],
        "close": [10**9 + rng.randint(0, 40) for _ in range(501)],
        "spread": [rng.randint(0, 10 ** rng.randint(1, 12)) for _ in range(1000)],
    }
    data = [
        (name, Decimal(cents) / 100)
        for name, amounts in groups.items()
        for cents in amounts
    ]
    medians_df = compute_lower_median(
        spark.createDataFrame(data, "name string, amount decimal(18,2)"),
        ["name"],
        "amount",
    )
    expected = [
        (name, Decimal(median_low(amounts)) / 100, len(amounts))
        for name, amounts in groups.items()
    ]
    assert to_sorted_rows(medians_df) == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_skew_joins_match_plain_joins(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "id long, name string"
    )
    right_df = spark.createDataFrame(
        [(1, "x")] * 5 + [(2, None), (None, "y"), (9, "z")], "id long, tag string"
    )
    assert_same_rows(
        skew_left_join(left_df, right_df, "id"), left_df.join(right_df, "id", "left")
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            lookup_join(left_df, right_df.distinct(), "id", how),
            left_df.join(right_df.distinct(), "id", how),
        )


def test_duplicate_rows_exclude_one_occurrence_of_each_row(spark):
    data = [(1, "a")] * 11 + [(None, None)] * 4 + [(1, None)] * 2 + [(2, "b")]
    df = spark.createDataFrame(data, "id long, tag string")
    assert_same_rows(get_duplicate_rows(df, chunk=3), df.exceptAll(df.distinct()))


def test_finds_chain_roots_at_any_depth(spark):
    parents = {
        **{node: node - 1 for node in range(1, 70)},
        **dict.fromkeys(range(100, 140), 3),
        201: 200,
    }

    def find_root(node: int, depth: int = 0) -> tuple[int, int]:
        return find_root(parents[node], depth + 1) if node in parents else (node, depth)

    roots_df = find_chain_roots(
        spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    )
    assert to_sorted_rows(roots_df) == sorted(
        (node, *find_root(node)) for node in parents
    )


def test_connected_components_match_brute_force_set_merging(spark):
    rng = Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, node) for node in range(100, 199))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        spark.createDataFrame(2 * edges + [(999, 999)], "first long, second long")
    )
    assert to_sorted_rows(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


@pytest.mark.parametrize("min_invoices", [1, 4])
def test_frequent_pairs_match_brute_force_counts(spark, min_invoices):
    rng = Random(4)
    sizes = [30, 30, 25, *(rng.randint(1, 6) for _ in range(120))]
    baskets = [
        sorted(f"tag {number}" for number in rng.sample(range(30), size))
        for size in sizes
    ]
    counts = defaultdict(Counter)
    for invoice_id, basket in enumerate(baskets):
        for pair in combinations(basket, 2):
            counts[pair].update(invoices=1, flagged=invoice_id % 2)

    data = [
        (invoice_id, tag, invoice_id % 2 == 1)
        for invoice_id, basket in enumerate(baskets)
        for tag in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(data, "id long, tag string, odd boolean"),
        min_invoices,
        "odd",
    )
    expected = [
        (*pair, count["invoices"], count["flagged"]) for pair, count in counts.items()
    ]
    assert to_sorted_rows(pairs_df) == sorted(
        row for row in expected if row[2] >= min_invoices
    )
