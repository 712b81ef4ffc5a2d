"""Tests for sketch error bounds and out-of-sample model performance."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pytest import approx

from tests.builders import make_df, collect_tuples
from tests.compare import assert_same_rows, run_sql
from tickloom.config import MINUTE_FIELDS
from tickloom.jobs.reports import read_report
from tickloom.models import forecasts, regimes
from tickloom.models.linear import predict_probability
from tickloom.plans import bar_datasets, minutes
from tickloom.sources.tables import LandingZone

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir"]


def assert_quantile(estimate, values, quantile, rank_error, slack=0.0):
    sorted_values = np.sort(values)
    count = len(values)
    lower_bound = sorted_values[max(math.floor((quantile - rank_error) * count), 1) - 1]
    upper_bound = sorted_values[
        min(math.ceil((quantile + rank_error) * count) + 1, count) - 1
    ]
    assert lower_bound - slack <= estimate <= upper_bound + slack


def compute_error_ratios(scored, label_col, prediction_col="prediction"):
    """Return each split's MSE relative to a baseline that always predicts the training mean."""
    labels = scored[label_col].astype(float)
    train_mean = labels[scored.split == "train"].mean()
    mse = ((labels - scored[prediction_col]) ** 2).groupby(scored.split).mean()
    return mse / ((labels - train_mean) ** 2).groupby(scored.split).mean()


def bar_dataset(spark, data_dir):
    table = run_sql("build_bar_dataset", data_dir).drop_columns(
        ["start_time", "end_time"]
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_minute_value_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raw = pd.read_parquet(f"{data_dir}/minute_bars.parquet").query(
        "vwap > 0 and volume > 0"
    )
    values_by_symbol = (raw.vwap * raw.volume).loc[np.isfinite].groupby(raw.symbol)
    rows = minutes.estimate_minute_value_quantiles(spark, data_dir).collect()
    assert len(rows) == values_by_symbol.ngroups
    for row in rows:
        symbol_values = values_by_symbol.get_group(row.symbol)
        assert (row.n_rows, row.max_value) == (len(symbol_values), symbol_values.max())
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}"], symbol_values, percentile / 100, 0.002
            )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_download_profile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raw = pd.read_parquet(f"{data_dir}/minute_bars.parquet")
    bars_by_period = {
        "all": raw,
        **dict(list(raw.groupby(raw.timestamp.dt.strftime("%Y-%m")))),
    }
    rows = minutes.estimate_download_profile(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(bars_by_period)
    for row in rows:
        period_bars = bars_by_period[row.period]
        assert row.n_rows == len(period_bars)
        assert (
            row.n_incomplete
            == period_bars[list(MINUTE_FIELDS)].isna().any(axis=1).sum()
        )
        keys = ("basket_id", "symbol", ["symbol", "timestamp"])
        exact_counts = [period_bars.groupby(key).ngroups for key in keys]
        assert [row.n_baskets, row.n_symbols, row.n_symbol_minutes] == approx(
            exact_counts, rel=0.05
        )


def test_feature_drift(spark, awkward_dir):
    bars = run_sql("split_bars", awkward_dir).to_pandas()
    rows = bar_datasets.estimate_feature_drift(spark, awkward_dir).collect()
    assert len(rows) == 2 * len(bar_datasets.DRIFT_FEATURES)
    for row in rows:
        values = bars.loc[bars.split == row["split"], row.feature].dropna()
        assert row.n_values == len(values)
        for percentile in (5, 50, 95):
            assert_quantile(
                row[f"p{percentile:02d}"], values, percentile / 100, 0.005, slack=1e-8
            )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_next_bar_models(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    scored = forecasts.fit_next_bar_return_model(
        bar_dataset(spark, data_dir), str(tmp_path)
    ).toPandas()
    labelled = run_sql("next_bar_returns", data_dir).to_pandas().dropna(subset="target")
    train = labelled[labelled.next_date < "2026-05-01"]
    test = labelled[labelled.date >= "2026-05-01"]
    assert np.isfinite(scored.prediction).all()
    for name, n_features in {"baseline": 8, "full": 17}.items():
        rows = scored[scored.feature_set == name]
        assert sorted(rows[rows.split == "train"].target) == approx(
            sorted(train.target)
        )
        assert sorted(rows[rows.split == "test"].target) == approx(sorted(test.target))
        ratios = compute_error_ratios(rows, "target")
        assert ratios["train"] < 1 and ratios["test"] <= 1.1
        assert (
            LinearRegressionModel.load(f"{tmp_path}/models/{name}").numFeatures
            == n_features
        )
    assert read_report(spark, tmp_path, "errors").count() == 4


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_direction_model(spark, request, tmp_path, tables):
    daily_bars = LandingZone(spark, request.getfixturevalue(tables)).daily_bars()
    scored = forecasts.fit_next_day_direction_model(
        daily_bars, str(tmp_path)
    ).toPandas()
    prices = (
        daily_bars.where("close > 0")
        .toPandas()
        .sort_values("date")
        .astype({"date": str})
    )
    next_day = prices.groupby("tic")[["date", "close"]].shift(-1)
    is_eligible = next_day.date.notna() & (
        (next_day.date < "2026-05-01") | (prices.date >= "2026-05-01")
    )
    assert len(scored) == is_eligible.sum()
    assert scored.went_up.sum() == (next_day.close > prices.close)[is_eligible].sum()
    assert scored.probability.between(0, 1).all()
    ratios = compute_error_ratios(scored, "went_up", "probability")
    assert ratios["train"] < 1 and ratios["test"] <= 1.05
    assert LogisticRegressionModel.load(f"{tmp_path}/models/direction").numClasses == 2


def test_model_scoring_works_in_session_with_observed_metrics(spark, tmp_path):
    df = spark.range(4).select(
        "id", lit("train").alias("split"), expr("id > 1 AS went_up")
    )
    df.observe(Observation(), F.count("*")).collect()
    scored = predict_probability(
        df, [col("id") / 4], "went_up", str(tmp_path / "model")
    )
    assert all(0 < row.probability < 1 for row in scored.collect())


def test_future_prices_do_not_leak_into_direction_model(spark, awkward_dir, tmp_path):
    daily_bars = LandingZone(spark, awkward_dir).daily_bars()
    altered_bars = daily_bars.withColumn(
        "close", expr("if(date >= '2026-05-01', 1000 - close, close)")
    )
    original_scored, altered_scored = (
        forecasts.fit_next_day_direction_model(prices, f"{tmp_path}/{name}").where(
            "split = 'train'"
        )
        for name, prices in {"real": daily_bars, "altered": altered_bars}.items()
    )
    assert_same_rows(original_scored, altered_scored)


def test_surrogates_outperform_mean_baseline_on_test_split(spark, sample_dir, tmp_path):
    landing = LandingZone(spark, sample_dir)
    actions = landing.table("agent_actions")
    curves = landing.table("candidate_curves")
    scored = forecasts.fit_action_surrogate_model(
        actions, curves, landing.daily_bars(), str(tmp_path)
    )
    by_strategy = scored.toPandas().groupby("strategy")
    assert by_strategy.ngroups == len(list((tmp_path / "models").iterdir())) == 5
    assert all(
        compute_error_ratios(rows, "action")["test"] < 1 for _, rows in by_strategy
    )


def test_strategy_without_training_rows_predicts_zero(spark, awkward_dir, tmp_path):
    landing = LandingZone(spark, awkward_dir)
    actions = landing.table("agent_actions").where(
        "strategy = 0 OR (strategy = 4 AND step >= 30)"
    )
    curves = landing.table("candidate_curves")
    daily_bars = landing.daily_bars()
    scored = forecasts.fit_action_surrogate_model(
        actions, curves, daily_bars, str(tmp_path)
    ).toPandas()
    valid_actions = (
        actions.toPandas()
        .loc[lambda df: np.isfinite(df.action)]
        .merge(curves.toPandas())
    )
    assert len(scored) == len(
        valid_actions.merge(daily_bars.where("close > 0").toPandas()).drop_duplicates()
    )
    assert scored.prediction.between(-1, 1).all()
    assert set(scored[scored.strategy == 4].prediction) == {0}


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_regime_clusters_are_compact_and_ordered_by_duration(
    spark, request, tmp_path, tables
):
    dataset = bar_dataset(spark, request.getfixturevalue(tables))
    labelled = regimes.assign_bar_regimes(dataset, str(tmp_path)).toPandas()
    bars = (
        dataset.toPandas()
        .dropna(subset="cs_vol")
        .drop_duplicates(["basket_id", "bar_id"])
    )
    assert len(labelled) == len(bars)
    bars = bars.merge(labelled)
    features = np.c_[
        bars.hhi, bars.cs_vol, bars.agg_imbalance.clip(-1, 1), np.log(bars.duration)
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[bars.regime == regime].mean(axis=0) for regime in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 3]) > 0).all()
    assert (distances.argmin(axis=1) == bars.regime).mean() >= 0.95
    assert ((features - centroids[bars.regime]) ** 2).sum() <= 0.65 * (
        features**2
    ).sum()
    saved_centroids = (
        pd.read_parquet(tmp_path / "models" / "regime_means")
        .set_index("regime")
        .sort_index()
    )
    assert saved_centroids.to_numpy() == approx(centroids)


@pytest.mark.parametrize("durations", [[], [5], [5, 5, 5], [9, 5, 5]])
def test_regime_count_is_limited_by_distinct_bars(spark, tmp_path, durations):
    schema = """basket_id bigint, bar_id bigint, duration bigint, hhi double, cs_vol double,
        agg_imbalance double"""
    rows = [
        (1, bar_id, duration, 0.1, 0.1, 0.1)
        for bar_id, duration in enumerate(durations)
    ]
    labelled = regimes.assign_bar_regimes(make_df(spark, schema, rows), str(tmp_path))
    assert collect_tuples(labelled, "duration", "regime") == sorted(
        (d, int(d == 9)) for d in durations
    )
