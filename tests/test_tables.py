"""Tests for the reshaping, splitting, ordering and join operators."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id, when

from tests.builders import collect_column, make_df, collect_tuples
from tests.compare import assert_same_rows
from tickloom.config import Period
from tickloom.operators.observations import (
    filter_to_period,
    build_state_vectors,
    with_split,
)
from tickloom.operators.ordering import summarize_with_median, with_rank, with_row_index
from tickloom.operators.skew import fan_out_join, lookup_join

PANEL_SCHEMA = "basket_id bigint, date string, tic string, close double, macd double"


@pytest.fixture
def panel(spark):
    rows = [
        (1, "2026-04-30 16:00:00", "b", 2.0, 0.2),
        (1, "2026-04-30 16:00:00", "C", 1.0, None),
        (1, "2026-05-31 09:30:00", "b", 3.0, 0.3),
    ]
    return make_df(spark, PANEL_SCHEMA, rows)


@pytest.fixture
def skewed(spark, configure):
    """Create skewed data with ties, nulls and a hot key that spans several partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(5)
    groups = rng.choice(["hot", "warm", None], 600, p=[0.7, 0.2, 0.1])
    values = rng.choice([None, *map(float, range(150))], 600)
    rows = [*zip(range(600), groups, values), (600, "void", None), (601, "single", 1.0)]
    return make_df(spark, "id bigint, kind string, value double", rows)


def test_state_vector_contains_cash_closes_holdings_and_features(panel):
    states_df = build_state_vectors(panel, ["basket_id"], ["macd"], cash=5.0)
    assert collect_tuples(states_df, "step", "state") == [
        (0, [5, 1, 2, 0, 0, None, 0.2]),
        (1, [5, None, 3, 0, 0, None, 0.3]),
    ]


def test_period_end_date_is_exclusive(panel):
    assert collect_column(with_split(panel), "split") == ["train", "train"]
    overlapping_periods = {
        "all": Period("2026", "2027"),
        "may": Period("2026-05", "2026-06"),
    }
    assert collect_column(with_split(panel, overlapping_periods), "split") == [
        "all",
        "all",
        "all",
        "may",
    ]


@pytest.mark.parametrize(
    "period", [("2026-04-30", "2026-04-31"), ("", "z"), ("2026-05", "2026-1")]
)
def test_period_filter_on_dates_matches_string_comparison(spark, period):
    days = [date(2026, 4, 29), date(2026, 4, 30), date(2026, 5, 1), date(2026, 10, 1)]
    filtered_df = filter_to_period(
        make_df(spark, "date date", [(day,) for day in days]), Period(*period)
    )
    assert collect_column(filtered_df, "date") == [
        day for day in days if period[0] <= str(day) < period[1]
    ]


def test_row_index_is_contiguous_across_partitions(skewed):
    indexed_df = with_row_index(skewed, [desc("id")])
    assert indexed_df.select(spark_partition_id()).distinct().count() > 1
    assert [(row.row_index, row.id) for row in indexed_df.collect()] == [
        (index, 601 - index) for index in range(602)
    ]


def test_row_index_is_stable_after_shuffle_file_loss(spark, skewed):
    indexed_df = with_row_index(skewed, ["kind"])
    original_rows = indexed_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert indexed_df.select("*").collect() == original_rows


def test_rank_matches_window_rank(skewed):
    window = Window.partitionBy("kind")
    rank = when(col("value").isNotNull(), F.rank().over(window.orderBy(desc("value"))))
    group_size = count("*").over(window)
    expected_df = skewed.withColumns(
        {"group_size": group_size, "rank": rank.cast("long")}
    )
    assert_same_rows(with_rank(skewed, ["kind"], "value"), expected_df)


def test_median_matches_builtin_median(skewed):
    medians_df = summarize_with_median(
        skewed, ["kind"], "value", lambda median: [median.alias("m")]
    )
    assert_same_rows(
        medians_df, skewed.groupBy("kind").agg(F.median("value").alias("m"))
    )


def test_fan_out_join_distributes_hot_key_and_matches_inner_join(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    right_df = make_df(
        spark, "kind string, day int", [("hot", 1), ("hot", 2), ("single", 1), ("x", 1)]
    )
    joined_df = fan_out_join(skewed, right_df, ["kind"], slice_rows=20)
    assert_same_rows(joined_df, skewed.join(right_df, "kind"))
    partition_sizes = collect_column(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_lookup_join_allows_aqe_skew_optimization(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, id, 1)")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
