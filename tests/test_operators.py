import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from remitlake.operators.components import label_connected_components
from remitlake.operators.joins import salted_join, join_on_key, semi_join, anti_join
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import latest_loads
from remitlake.operators.skew import find_high_fanout_groups, find_hot_groups
from remitlake.operators.standings import add_peer_stats
from remitlake.operators.walk import add_window_columns
from remitlake.session import create_local_df, apply_default_conf
from tests.support import collect_sorted_tuples


@pytest.fixture
def tight(spark):
    """Return a session with broadcast joins disabled and low AQE thresholds, so small inputs get cluster-scale plans."""
    session = apply_default_conf(spark.newSession())
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(spark, num_rows):
    key_expr = "if(id % 3 = 0, 'hot', string(id)) AS key"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        key_expr, "md5(string(id)) AS payload"
    )


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def test_join_to_aggregate_uses_skew_join_unlike_plain_join(tight, capsys):
    df = make_skewed_df(tight, 30_000)
    totals_df = df.groupBy("key").count()
    assert "skew=true" in get_final_plan(join_on_key(df, totals_df, ["key"]), capsys)
    assert "skew=true" not in get_final_plan(df.join(totals_df, "key", "left"), capsys)


def test_join_to_semi_joined_table_uses_skew_join(tight, capsys):
    df = make_skewed_df(tight, 30_000)
    filtered_df = semi_join(
        tight.range(30_000).selectExpr("string(id) AS key", "id"), df, ["key"]
    )
    assert "skew=true" in get_final_plan(join_on_key(df, filtered_df, ["key"]), capsys)


def test_salted_join_distributes_high_fanout_key_and_keeps_unmatched_rows(spark):
    left = create_local_df(
        spark, [*[("hot",)] * 5, ("1",), ("absent",), (None,)], "key string"
    )
    right = make_skewed_df(spark, 60_000)
    salted_df, unsalted_df = (
        salted_join(left, right, ["key"], hot_keys)
        for hot_keys in (find_high_fanout_groups(right, ["key"]), None)
    )
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(unsalted_df)


def test_latest_loads_deduplicates_before_shuffle(spark, capsys):
    latest_loads(
        make_skewed_df(spark, 30).withColumnRenamed("payload", "_loaded_at"), ["key"]
    ).explain()
    assert (
        "row_number(), 1, Partial" in capsys.readouterr().out.partition("Exchange")[2]
    )


def test_null_safe_key_matching_is_opt_in(spark):
    df = create_local_df(
        spark, [("a", None), (None, "a"), ("a", "b")], "x string, y string"
    )
    keys_df = create_local_df(
        spark, [("a", None), ("a", None), ("a", "b")], "x string, y string"
    )
    assert collect_sorted_tuples(semi_join(df, keys_df, ["x", "y"])) == [("a", "b")]
    assert collect_sorted_tuples(
        anti_join(df, keys_df, ["x", "y"], nulls_match=True)
    ) == [(None, "a")]


def test_find_hot_groups_detects_only_large_groups(spark):
    hot_keys = find_hot_groups(make_skewed_df(spark, 1_500_000), ["key"])
    assert collect_sorted_tuples(
        hot_keys.keep(make_skewed_df(spark, 30).select("key").distinct())
    ) == [("hot",)]
    assert find_hot_groups(make_skewed_df(spark, 150_000), ["key"]) is None
    assert find_hot_groups(spark.range(1_500_000), ["id"]) is None


@pytest.mark.parametrize("hot_names", [(), ("big", None, "small 3")])
def test_window_columns_match_python_reference(tight, hot_names):
    rng = random.Random(0)
    sizes = {
        "big": 300,
        None: 80,
        **{f"small {n}": rng.randint(1, 4) for n in range(40)},
    }
    groups = {
        name: [(step or None, rng.randint(-5, 5)) for step in range(size)]
        for name, size in sizes.items()
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    df = create_local_df(tight, rows, "name string, step int, n int")
    expected = []
    for name, group in groups.items():
        running_sums = list(accumulate(n for _, n in group))
        padded = [None, *group, None]
        for i, row in enumerate(group):
            expected.append(
                (
                    name,
                    *row,
                    i + 1,
                    group[0],
                    padded[i],
                    padded[i + 2],
                    running_sums[i],
                    running_sums[-1],
                )
            )
    hot_keys = (
        KeySet(
            create_local_df(tight, zip(hot_names), "name string"),
            ["name"],
            nulls_match=True,
        )
        if hot_names
        else None
    )
    actual = add_window_columns(
        df, ["name"], ["step"], hot=hot_keys, show=["n"], sums=["n"]
    ).collect()
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == set(expected)


def test_peer_stats_rank_ties_equally_and_interpolate_median(spark):
    scores = [
        ("even", 1),
        ("even", 2),
        ("even", 9),
        ("even", 9),
        (None, 5),
        (None, 3),
        (None, 3),
    ]
    stats_df = add_peer_stats(
        create_local_df(spark, scores, "peers string, score int"), "score", ["peers"]
    )
    assert collect_sorted_tuples(stats_df.distinct()) == [
        ("even", 1, 4, 4, 5.5),
        ("even", 2, 4, 3, 5.5),
        ("even", 9, 4, 1, 5.5),
        (None, 3, 3, 2, 3),
        (None, 5, 3, 1, 3),
    ]


@pytest.mark.parametrize("edges_per_task", [60, 1_000_000])
def test_connected_components_handle_long_chains_stars_and_cycles(
    spark, edges_per_task
):
    sizes = {"chain": 600, "star": 300, "ring": 7}
    chain, star, ring = (
        [f"{kind}{n}" for n in range(size)] for kind, size in sizes.items()
    )
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise(ring + ring),
        ("loop", "loop"),
    ]
    names = [*chain, *star, *ring, "loop", "alone"]
    nodes_df = create_local_df(
        spark, zip(names, names, strict=True), "id string, node string"
    )
    edges_df = create_local_df(spark, edges, "source string, target string")
    labelled_df = label_connected_components(nodes_df, "node", edges_df, edges_per_task)
    components = defaultdict(list)
    for name, label in labelled_df.collect():
        components[label].append(name)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ring, ["loop"], ["alone"]])
    )
