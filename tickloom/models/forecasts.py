"""Models that measure how well the features predict price moves and explain agent actions.

Each function saves its models under `<output>/models`, reports their errors, and returns the
scored rows. Models are trained only on data available before `test_from`.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, greatest, least, lit, log, log1p

from tickloom.functions.numeric import finite_or_null, is_positive
from tickloom.jobs.reports import write_reports
from tickloom.models.linear import (
    PRIOR_ROWS,
    TEST_FROM,
    TRAIN,
    indicator_inputs,
    predict_probability,
    predict_value,
    split_by_outcome,
    compute_mean_squared_errors,
    squashed,
)
from tickloom.operators.bar_studies import with_next_bar_return
from tickloom.operators.bars import TIME_EMBEDDING_COLUMNS, TICKER_BAR_KEY, TICKER_BARS
from tickloom.operators.daily import DAILY_KEY, TICKER_DAYS, select_positive_closes
from tickloom.operators.indicators import add_indicators
from tickloom.session import run_concurrently
from tickloom.workspace import materialize

# Typical magnitudes of a relative price move, used to scale the features.
MINUTE_MOVE = 0.001
BAR_MOVE = 0.005
DAY_MOVE = 0.02

RETURN_HORIZONS = (1, 2, 3, 4, 5)


def fit_next_bar_return_model(
    dataset: DataFrame, output: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Predict the next bar's return from the indicators, with and without the bar features."""
    split = split_by_outcome("date", TICKER_BARS.following("date"), test_from)
    labelled = with_next_bar_return(dataset).withColumn("split", split)
    examples = materialize(labelled.dropna(subset=["split", "target"]))

    baseline_features = indicator_inputs(BAR_MOVE)
    bar_features = [
        squashed(log("duration"), 5),
        squashed(log1p("avg_tick_size"), 5),
        squashed("hhi"),
        squashed("cs_vol", 2 * MINUTE_MOVE),
        squashed("agg_imbalance"),
        *map(squashed, TIME_EMBEDDING_COLUMNS),
    ]

    def fit(name: str, features: list[Column]) -> DataFrame:
        # Tickers within a bar are correlated, which lowers the effective sample size.
        path = f"{output}/models/{name}"
        prior_rows = 5 * PRIOR_ROWS
        return predict_value(examples, features, "target", path, prior_rows).select(
            *TICKER_BAR_KEY,
            lit(name).alias("feature_set"),
            "split",
            "target",
            "prediction",
        )

    fit_tasks = partial(fit, "baseline", baseline_features), partial(
        fit, "full", baseline_features + bar_features
    )
    scored = reduce(
        DataFrame.union, run_concurrently(examples.sparkSession, *fit_tasks)
    )
    write_reports(
        output, errors=compute_mean_squared_errors(scored, ["feature_set"], "target")
    )
    return scored


def fit_next_day_direction_model(
    daily: DataFrame, output: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Estimate the probability that each ticker closes higher on its next trading day."""
    labelled = daily.filter(is_positive("close")).withColumns(
        {
            "went_up": TICKER_DAYS.following("close") > col("close"),
            "split": split_by_outcome("date", TICKER_DAYS.following("date"), test_from),
            "ret": TICKER_DAYS.step_return("close"),
        }
    )
    examples = materialize(
        add_indicators(labelled, TICKER_DAYS).dropna(subset=["split", "went_up"])
    )
    features = [*indicator_inputs(DAY_MOVE), squashed("ret", DAY_MOVE)]
    scored = predict_probability(
        examples, features, "went_up", f"{output}/models/direction"
    )
    write_reports(
        output, errors=compute_mean_squared_errors(scored, [], "went_up", "probability")
    )
    return scored.select("date", "tic", "split", "went_up", "probability")


def fit_action_surrogate_model(
    actions: DataFrame,
    curves: DataFrame,
    daily: DataFrame,
    output: str,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict each strategy's actions from the ticker's recent returns, pooling all ensembles."""
    step_key = ["ensemble_id", "strategy", "step"]
    returns = select_positive_closes(daily).select(
        *DAILY_KEY,
        *(
            TICKER_DAYS.step_return("close", days).alias(f"ret_{days}")
            for days in RETURN_HORIZONS
        ),
    )
    examples = materialize(
        actions.filter(finite_or_null("action").isNotNull())
        .distinct()
        .join(curves.select(*step_key, "date").distinct(), step_key)
        .join(returns, list(DAILY_KEY))
        .withColumn("split", split_by_outcome("date", "date", test_from)),
        partition_by=["strategy"],
    )

    features = [
        squashed(f"ret_{days}", 2 * DAY_MOVE * days**0.5) for days in RETURN_HORIZONS
    ]
    strategies = (
        examples.filter(col("split") == TRAIN).agg(collect_set("strategy")).first()[0]
    )

    def fit(strategy: int) -> DataFrame:
        strategy_examples = examples.filter(col("strategy") == strategy)
        path = f"{output}/models/strategy_{strategy}"
        # Agent actions track their inputs closely, so light regularisation is enough.
        return predict_value(strategy_examples, features, "action", path, prior_rows=5)

    predictions = run_concurrently(
        examples.sparkSession, *(partial(fit, strategy) for strategy in strategies)
    )
    default_predictions = examples.filter(~col("strategy").isin(strategies)).withColumn(
        "prediction", lit(0.0)
    )
    clipped_prediction = greatest(least("prediction", lit(1.0)), lit(-1.0))
    scored = reduce(DataFrame.unionByName, predictions, default_predictions).select(
        *step_key,
        "tic",
        "date",
        "split",
        "action",
        clipped_prediction.alias("prediction"),
    )
    write_reports(
        output, errors=compute_mean_squared_errors(scored, ["strategy"], "action")
    )
    return scored
