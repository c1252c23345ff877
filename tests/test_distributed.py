"""Tests for operators that distribute skewed keys and long graph chains across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
    spark_partition_id,
)

from jobsieve.operators.graph import connected_components
from jobsieve.operators.ids import assign_ids
from jobsieve.operators.ordered import OrderedGroups
from jobsieve.operators.skew import lookup_join, salted_join
from tests.support import assert_same_rows, values


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, 1, 30).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


def get_largest_partition_share(df, partition_col):
    sizes = values(df.groupBy(partition_col).count(), "count")
    return sizes[-1] / sum(sizes)


def test_lookup_join_splits_hot_key_joined_to_its_own_aggregate(lopsided, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    totals_df = lopsided.groupBy("key").agg(F.sum("id").alias("total"))
    plain_join_df = lopsided.join(totals_df, "key")
    lookup_join_df = lookup_join(lopsided, totals_df, "key", "inner")
    assert (
        get_largest_partition_share(
            plain_join_df.where("id <= total"), spark_partition_id()
        )
        > 0.33
    )
    assert (
        get_largest_partition_share(
            lookup_join_df.where("id <= total"), spark_partition_id()
        )
        < 0.1
    )


def test_salted_join_spreads_one_key_across_partitions(spark):
    left_df = spark.range(200).selectExpr("id", "0 AS key")
    right_df = spark.range(20).selectExpr("id AS other", "id % 2 AS key")
    joined_df = salted_join(left_df, right_df, "key", spread_by="id", lane_pairs=64)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_largest_partition_share(joined_df, spark_partition_id()) < 0.5


def test_ordered_group_scan_matches_window_functions(lopsided, many_tasks, settings):
    settings({"spark.sql.shuffle.partitions": "20"})
    sparse_id = expr("if(id % 30011 = 0 OR id % 5000 = 7, id, NULL)")
    groups = OrderedGroups.of(lopsided, "key", ["id"])
    assert get_largest_partition_share(groups.rows, "_slice") < 0.1

    scanned = groups.scan(
        before={"earlier": sparse_id},
        after={"later": sparse_id},
        place="n",
        size="total",
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = lopsided.withColumns(
        {
            "earlier": F.max(sparse_id).over(preceding_window.orderBy("id")),
            "later": F.min(sparse_id).over(preceding_window.orderBy(desc("id"))),
            "n": row_number().over(key_window.orderBy("id")),
            "total": count("*").over(key_window),
        }
    )
    assert_same_rows(scanned.rows.drop("_slice"), expected_df)


def test_ids_are_consecutive_regardless_of_partitioning(spark):
    new_df = spark.range(10_000).toDF("key")
    existing_df = spark.range(41, 43).toDF("number")
    single_partition_df, multi_partition_df = (
        assign_ids(new_df.repartition(n), existing_df, "number", ["key"], 1)
        for n in (1, 13)
    )
    assert values(single_partition_df, "number") == list(range(43, 10_043))
    assert_same_rows(single_partition_df, multi_partition_df)
    initial_df = assign_ids(
        new_df.limit(1), existing_df.limit(0), "number", ["key"], start=1000
    )
    assert values(initial_df, "number") == [1000]


@pytest.mark.parametrize("tasks", [1, 7])
def test_connected_components_of_chains_stars_and_cycles(
    spark, many_tasks, settings, tasks
):
    settings({"spark.sql.shuffle.partitions": str(tasks)})
    node_ids = random.Random(0).sample(range(-1000, 1000), 500)
    chain = node_ids[:300]
    star = node_ids[300:490]
    cycle = node_ids[490:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    nodes_by_component = dict(
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, cycle))
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
