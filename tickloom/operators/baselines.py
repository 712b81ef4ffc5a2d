"""Passive baseline portfolios for benchmarking agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by

from tickloom.config import INITIAL_CASH, TRADE_PERIOD, Period
from tickloom.functions.numeric import or_zero, relative_change
from tickloom.operators.daily import (
    attach_latest_close,
    build_basket_calendar,
    select_positive_closes,
)
from tickloom.operators.observations import filter_to_period
from tickloom.operators.skew import fan_out_join, lookup_join
from tickloom.workspace import materialize


def buy_and_hold(
    members: DataFrame,
    daily: DataFrame,
    period: Period = TRADE_PERIOD,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Compute equal- and price-weighted equity curves of members trading on a basket's first date."""
    holdings = _attach_cost_and_prices(members, members, daily, period)
    return holdings.groupBy("basket_id", "date").agg(
        count("*").cast("int").alias("n_tickers"),
        (initial_cash * avg(col("price") / col("cost"))).alias("equal_weight"),
        (initial_cash * (F.sum("price") / F.sum("cost"))).alias("price_weight"),
    )


def buy_and_hold_with_weights(
    weights: DataFrame,
    members: DataFrame,
    daily: DataFrame,
    period: Period = TRADE_PERIOD,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Compute the `account_value` of a portfolio allocated by `weight` on its basket's first date.

    The allocation of a ticker with no price on that date stays in cash. Baskets with no
    purchasable tickers are omitted.
    """
    allocations = weights.filter(col("weight") > 0).select("basket_id", "tic", "weight")
    portfolio_return = F.sum(col("weight") * relative_change("price", "cost"))
    return (
        _attach_cost_and_prices(allocations, members, daily, period)
        .groupBy("basket_id", "date")
        .agg(
            count("*").cast("int").alias("n_tickers"),
            (initial_cash * (1 + portfolio_return)).alias("account_value"),
        )
    )


def compare_runs_to_baskets(
    portfolio_values: DataFrame, members: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compare each run's return with an equal-weight buy-and-hold of its basket over the same steps.

    `portfolio_values` is the output of `compute_portfolio_value`. Runs with the same basket and date
    range share one baseline, which buys the `n_tickers` members that have a price at the first step.
    """
    initial_value = min_by("account_value", "step")
    final_value = max_by("account_value", "step")
    runs = materialize(
        portfolio_values.groupBy("run_id", "basket_id").agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("date"),
            relative_change(final_value, initial_value).alias("run_return"),
        )
    )
    baseline_keys = ["basket_id", "first_date", "date"]
    costs = select_positive_closes(daily).withColumnsRenamed(
        {"date": "first_date", "close": "cost"}
    )
    baseline_members = fan_out_join(
        members, runs.select(*baseline_keys).distinct(), ("basket_id",)
    )
    holdings = attach_latest_close(
        lookup_join(baseline_members, costs, ["tic", "first_date"]), daily
    )
    baselines = holdings.groupBy(*baseline_keys).agg(
        count("*").alias("n_tickers"),
        avg(relative_change("price", "cost")).alias("basket_return"),
    )
    return lookup_join(runs, baselines, baseline_keys, "left").select(
        "run_id",
        or_zero("n_tickers").alias("n_tickers"),
        "run_return",
        "basket_return",
        (col("run_return") - col("basket_return")).alias("excess_return"),
    )


def _attach_cost_and_prices(
    tickers: DataFrame, members: DataFrame, daily: DataFrame, period: Period
) -> DataFrame:
    """Join `tickers` to their `cost` on the basket's first date and their `price` on every date."""
    closes = select_positive_closes(filter_to_period(daily, period))
    calendar = build_basket_calendar(members, closes)
    first_dates = calendar.groupBy("basket_id").agg(F.min("date").alias("date"))
    orders = lookup_join(tickers, first_dates, ["basket_id"])
    holdings = lookup_join(orders, closes, ["tic", "date"]).select(
        *tickers.columns, col("close").alias("cost")
    )
    return attach_latest_close(fan_out_join(holdings, calendar, ("basket_id",)), closes)
