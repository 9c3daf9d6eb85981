"""Compare the generic operators with brute-force results, using small slices and blocks to exercise boundary handling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, lit

from tests.support import (
    assert_same_rows,
    get_final_plan,
    rows_of,
    settings,
    measure_shuffle_bytes,
)
from trackmart.operators import loads
from trackmart.operators.baskets import find_frequent_itemsets, top_cooccurring_items
from trackmart.operators.conform import conform_to_schema
from trackmart.operators.graph import (
    detect_communities,
    connected_components,
    page_rank,
)
from trackmart.operators.joins import fan_out_join, lookup_join
from trackmart.operators.minhash import likely_similar_sets
from trackmart.operators.ordering import (
    number_rows,
    with_running_totals,
    top_per_group,
    run_length_encode,
    with_next_row,
)
from trackmart.operators.similarity import similar_sets
from trackmart.operators.spelling import match_within_one_edit
from trackmart.storage import TableSpec, materialize

PEOPLE = TableSpec(
    "people", {"id": "bigint", "name": "string", "level": "string"}, key=("id",)
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (loads.insert_ignore, [(1, "Ann", "free"), (2, None, "free")]),
        (
            lambda *args: loads.upsert(*args, update=["level"]),
            [(1, "Ann", "paid"), (2, None, None)],
        ),
        (loads.upsert, [(1, "Anna", "paid"), (2, "Bo", None)]),
    ],
)
@pytest.mark.parametrize(
    "batches", [["true"], ["arrival < 3", "arrival >= 3"], ["true", "true"]]
)
def test_merge_result_is_independent_of_batching(
    spark, warehouse, merge, expected, batches
):
    records = [
        (1, "Anna", "paid", 3),
        (1, "Ann", "free", 1),
        (2, None, "free", 2),
        (2, "Bo", None, 4),
    ]
    df = spark.createDataFrame(records, f"{PEOPLE.ddl}, arrival int")
    table = warehouse.table(PEOPLE)
    for batch_filter in batches:
        merge(table, df.filter(batch_filter), ["arrival"])
    assert rows_of(table.read()) == expected


def test_conform_rounds_or_truncates_shortest_decimal_representation(spark):
    df = spark.createDataFrame(
        [218.93175, -90.04505, 0.00009999999999999999, 999999.99995, None], "double"
    ).toDF("x")

    def collect_conformed(**options):
        return [
            tuple(row)
            for row in conform_to_schema(
                df, {"x": "decimal(10,4)"}, overflow_flag="lost", **options
            ).collect()
        ]

    def make_decimal_rows(*values):
        return [(Decimal(value), False) for value in values]

    assert collect_conformed() == [
        *make_decimal_rows("218.9318", "-90.0451", "0.0001"),
        (None, True),
        (None, False),
    ]
    assert collect_conformed(rounding="cut") == [
        *make_decimal_rows("218.9317", "-90.0450", "0", "999999.9999"),
        (None, False),
    ]
    with pytest.raises(Exception, match="x does not fit decimal"):
        collect_conformed(strict=True)


def test_conform_maps_columns_by_name_or_position(spark):
    df = spark.sql("SELECT '1' AS a, '2' AS b")
    assert rows_of(conform_to_schema(df, {"b": "int", "c": "int"})) == [(2, None)]
    assert rows_of(conform_to_schema(df, {"b": "int", "c": "int"}, by="position")) == [
        (1, 2)
    ]
    with pytest.raises(ValueError, match="by position"):
        conform_to_schema(df, {"b": "int"}, by="position")


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 500)
    numbered_df = number_rows(
        spark.createDataFrame([(value,) for value in values], "x int"),
        ["x"],
        "n",
        first=10,
        step=3,
    )
    assert rows_of(numbered_df) == [
        (value, 10 + 3 * index) for index, value in enumerate(sorted(values))
    ]


def test_next_row_and_running_totals_cross_slice_boundaries(spark):
    rng = random.Random(2)
    groups = {
        key: sorted(rng.sample(range(-60, 60), size))
        for key, size in enumerate([1, 2, 9, 70])
    }
    df = spark.createDataFrame(
        [
            (key, position)
            for key, positions in groups.items()
            for position in positions
        ],
        "key int, at bigint",
    )
    next_row_df = with_next_row(df, ["key"], "at", ["at"], slice_width=4).select(
        "key", "at", "next.at"
    )
    assert rows_of(next_row_df) == [
        (key, *pair)
        for key, positions in groups.items()
        for pair in zip(positions, [*positions[1:], None])
    ]
    totals_df = with_running_totals(
        df, ["key"], "at", {"total": "at"}, slice_width=4
    ).select("key", "at", "total")
    assert rows_of(totals_df) == [
        (key, *pair)
        for key, positions in groups.items()
        for pair in zip(positions, accumulate(positions))
    ]


def test_run_length_encode_merges_runs_across_slices(spark):
    rng = random.Random(3)
    series = {
        1: "a" * 150 + "".join(rng.choices("ab", k=100)) + "b" * 150,
        2: "c",
        3: "ab" * 20,
    }
    rows = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    expected = []
    for key, values in series.items():
        start = 0
        for run_number, (value, run_values) in enumerate(groupby(values), start=1):
            end = start + len(list(run_values))
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    end - start,
                    start,
                    end if end < len(values) else None,
                )
            )
            start = end
    assert (
        rows_of(
            run_length_encode(
                spark.createDataFrame(rows, "key int, at int, v string"),
                "key",
                ["at"],
                "v",
            )
        )
        == expected
    )


def test_top_per_group_limits_rows_before_shuffle(spark):
    plan = get_final_plan(
        top_per_group(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert "row_number(), 3, Partial" in plan


def test_lookup_join_splits_skewed_key_with_aggregated_lookup(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "sha2(string(id), 256)"
    )
    lookup_df = spark.range(1000).groupBy(expr("id % 100 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(lookup_join(skewed_df, lookup_df, ["key"]))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("per_task", [3, 1000])
def test_salted_join_matches_plain_left_join(spark, per_task):
    left_df = spark.createDataFrame(
        list(enumerate([1, 1, 1, 2, 3, 4, None])), "row int, key int"
    )
    keys = [1] * 20 + [2, None, None, None, None]
    right_df = spark.createDataFrame(
        [*enumerate(keys), *[(99, 4)] * 7], "partner int, key int"
    )
    joined_df = fan_out_join(left_df, right_df, ["key"], per_task).select(
        "key", "row", "partner"
    )
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key", "left"))


def random_baskets(seed: int, num_large_baskets: int) -> list[set[str]]:
    rng = random.Random(seed)
    items = [f"item {number:02}" for number in range(40)]
    sizes = [rng.randint(1, 5) for _ in range(90)] + [
        rng.randint(12, 30) for _ in range(num_large_baskets)
    ]
    return [set(rng.sample(items, size)) for size in sizes]


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows + rows[:30], "basket int, item string")


@pytest.mark.parametrize("giants", [0, 1, 3, 70])
def test_top_cooccurring_items_are_exact_with_any_number_of_large_baskets(
    spark, giants
):
    baskets = random_baskets(4, giants)
    pair_counts = Counter(
        (item, other_item)
        for basket in baskets
        for item in basket
        for other_item in basket
        if item != other_item
    )
    ranked = sorted(
        (item, -count, other_item)
        for (item, other_item), count in pair_counts.items()
        if count >= 2
    )
    expected = [
        (item, position, other_item, -count)
        for _, item_pairs in groupby(ranked, key=lambda row: row[0])
        for position, (item, count, other_item) in enumerate(
            list(item_pairs)[:3], start=1
        )
    ]
    result_df = top_cooccurring_items(
        make_baskets_df(spark, baskets), ["basket"], ["item"], 3, block_size=8
    )
    assert (
        rows_of(result_df.select("item", "position", "other_item", "shared"))
        == expected
    )


@pytest.mark.parametrize("giants", [0, 2, 9])
def test_frequent_itemsets_are_exact_with_any_number_of_large_baskets(spark, giants):
    baskets = random_baskets(5, giants)
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (*(*itemset, None)[:3], count)
        for itemset, count in counts.items()
        if count >= 0.03 * len(baskets)
    ]
    result_df = find_frequent_itemsets(
        make_baskets_df(spark, baskets),
        ["basket"],
        "item",
        2,
        min_share=0.03,
        block_size=8,
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("threshold", [0.25, 0.5])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(6)
    weights = [1 / rank for rank in range(1, 61)]
    sets = [
        {"everywhere", *map(str, rng.choices(range(60), weights, k=rng.randint(1, 40)))}
        for _ in range(70)
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 3
        and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    result_df = similar_sets(
        make_baskets_df(spark, sets),
        "basket",
        "item",
        threshold,
        min_size=3,
        block_size=8,
    )
    assert_same_rows(result_df.collect(), expected)


def test_minhash_has_no_false_positives_and_high_recall_when_all_sets_share_an_item(
    spark,
):
    rng = random.Random(9)
    sets = [
        {
            "everywhere",
            *(f"{n % 30}-{k}" for k in rng.sample(range(14), rng.randint(4, 9))),
        }
        for n in range(300)
    ]
    expected = {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= 0.25 * len(set_a | set_b)
    }
    actual = rows_of(
        likely_similar_sets(
            make_baskets_df(spark, sets),
            "basket",
            "item",
            0.25,
            min_size=5,
            block_size=4,
        )
    )
    assert set(actual) <= expected and len(set(actual)) == len(actual) > 0.97 * len(
        expected
    )


def test_minhash_does_not_shuffle_set_members_once_per_band(spark, monkeypatch):
    sets = [{f"{number % 39}-{item}" for item in range(60)} for number in range(40)]
    materialized_dfs = []
    shuffle_bytes = []

    def materialize_and_measure(df):
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark, lambda: materialized_dfs.append(materialize(df))
            )
        )
        return materialized_dfs[-1]

    monkeypatch.setattr(
        "trackmart.operators.minhash.materialize", materialize_and_measure
    )
    actual = rows_of(
        likely_similar_sets(
            make_baskets_df(spark, sets), "basket", "item", 0.25, min_size=5
        )
    )
    assert max(shuffle_bytes) < 100 * sum(map(len, sets))
    assert actual == [(0, 39, 60, 1.0)]


def test_match_within_one_edit_equals_brute_force_levenshtein(spark):
    rng = random.Random(7)
    words = {"".join(rng.choices("ab𝄞", k=rng.randint(0, 4))) for _ in range(150)}
    texts_df = spark.createDataFrame(
        [(scope, word) for scope in (1, 2) for word in words], "scope int, text string"
    )
    all_pairs_df = texts_df.join(texts_df.toDF("scope", "known"), "scope").withColumn(
        "d", levenshtein("text", "known")
    )
    assert rows_of(
        match_within_one_edit(texts_df, texts_df, "scope", "text")
    ) == rows_of(all_pairs_df.filter("d <= 1"))


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = random.Random(8).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(250, 300)),
        (400, 400),
    ]
    nodes_df = spark.createDataFrame(
        [(node,) for node in (*range(200), *range(250, 301), 400)], "node int"
    )
    components_df = connected_components(
        nodes_df, spark.createDataFrame(edges, "a int, b int")
    )
    assert rows_of(components_df.groupBy("component", "size").count()) == [
        (0, 200, 200),
        (250, 51, 51),
        (400, 1, 1),
    ]


def test_hub_node_does_not_merge_adjacent_communities(spark):
    edges = [
        pair
        for start in (10, 20, 30)
        for pair in combinations(range(start, start + 6), 2)
    ]
    edges += [(0, node) for node in {node for pair in edges for node in pair}]
    symmetric_edges_df = spark.createDataFrame(
        [*edges, *((b, a) for a, b in edges)], "node int, neighbour int"
    )
    labels_df = detect_communities(
        symmetric_edges_df.withColumn("weight", lit(1)), iterations=3
    ).filter("node > 0")
    communities_df = labels_df.groupBy("label").agg(F.min("node"), F.count("*"))
    assert rows_of(communities_df.drop("label")) == [(10, 6), (20, 6), (30, 6)]


@pytest.mark.parametrize("dead_ends", [0, 4])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    rng, num_nodes = random.Random(9), 12
    edges = [
        (node, target, 0.5)
        for node in range(dead_ends, num_nodes)
        for target in rng.sample(range(num_nodes), 2)
    ]
    scores = [1 / num_nodes] * num_nodes
    for _ in range(9):
        contributions = defaultdict(float)
        for node, target, weight in edges:
            contributions[target] += scores[node] * weight
        scores = [
            0.15 / num_nodes
            + 0.85 * (contributions[node] + sum(scores[:dead_ends]) / num_nodes)
            for node in range(num_nodes)
        ]
    edges += [(node, None, 1.0) for node in range(dead_ends)]
    edges_df = spark.createDataFrame(edges, "node bigint, target bigint, weight double")
    assert_same_rows(page_rank(edges_df, iterations=9).collect(), enumerate(scores))
