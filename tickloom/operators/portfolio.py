"""Book recorded trades and mark the resulting accounts to market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    last,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.config import FEE_RATE, INDICATORS, INITIAL_CASH, REWARD_SCALE
from tickloom.functions.market_time import in_iso_range
from tickloom.functions.numeric import finite_or_null, or_zero
from tickloom.functions.series import SeriesSpec
from tickloom.operators.daily import (
    DAILY_KEY,
    TICKER_DAYS,
    attach_latest_close,
    build_basket_calendar,
    densify_daily,
    select_positive_closes,
)
from tickloom.operators.indicators import add_indicators
from tickloom.operators.observations import state_vector
from tickloom.operators.reshape import in_slots
from tickloom.operators.skew import lookup_join

ACCEPTED = "ok"
RUN_STEPS = SeriesSpec(("run_id",), "step")
_POSITION_DAYS = SeriesSpec(("run_id", "tic"), "date")


def validate_trades(
    trades: DataFrame,
    backtests: DataFrame,
    members: DataFrame,
    daily: DataFrame,
    fee_rate: float = FEE_RATE,
) -> DataFrame:
    """Deduplicate trades and add a `status`, plus `price`, `fee` and `cash_flow` if accepted.

    Trades are booked at that day's close, and the fee applies to both buys and sells.
    """
    runs = backtests.select("run_id", "basket_id", "start_date", "end_date")
    status = (
        when(col("basket_id").isNull(), "unknown_run")
        .when(~in_iso_range("date", "start_date", "end_date"), "outside_range")
        .when(col("listed").isNull(), "not_member")
        .when(finite_or_null("shares").isNull(), "bad_shares")
        .when(col("close").isNull(), "no_price")
        .otherwise(ACCEPTED)
    )
    trades_with_runs = trades.distinct().join(runs, "run_id", "left")
    membership = members.withColumn("listed", lit(True))
    trades_with_membership = lookup_join(
        trades_with_runs, membership, ["basket_id", "tic"], "left"
    )
    return (
        lookup_join(
            trades_with_membership, select_positive_closes(daily), DAILY_KEY, "left"
        )
        .withColumn("status", status)
        .withColumn("price", when(col("status") == ACCEPTED, col("close")))
        .withColumn("fee", fee_rate * F.abs("shares") * col("price"))
        .withColumn("cash_flow", 0.0 - col("shares") * col("price") - col("fee"))
        .select(*trades.columns, "status", "price", "fee", "cash_flow")
    )


def build_run_calendars(
    backtests: DataFrame, members: DataFrame, daily: DataFrame
) -> DataFrame:
    """Build a sorted `dates` array per run of its basket's trading days within its date range."""
    backtest_members = members.join(backtests, "basket_id", "left_semi")
    calendars = (
        build_basket_calendar(backtest_members, daily)
        .groupBy("basket_id")
        .agg(sort_array(collect_list("date")).alias("dates"))
    )
    dates = F.filter("dates", lambda date: in_iso_range(date, "start_date", "end_date"))
    return lookup_join(backtests, calendars, ["basket_id"]).select(
        "run_id", "basket_id", dates.alias("dates")
    )


def mark_positions_to_market(
    validated_trades: DataFrame, calendars: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return shares `held`, `net_cash` and `price` per run, ticker and step after its first trade.

    Balances exclude the current step's trades. `price` is the latest positive close.
    """
    daily_trades = (
        _filter_accepted(validated_trades)
        .groupBy("run_id", "tic", "date")
        .agg(
            F.sum("shares").alias("shares"),
            F.sum("cash_flow").alias("cash_flow"),
            F.max("price").alias("trade_price"),
        )
    )
    balances = daily_trades.select(
        "run_id",
        "tic",
        "trade_price",
        col("date").alias("traded_on"),
        _POSITION_DAYS.following("date").alias("traded_next"),
        F.sum("shares").over(_POSITION_DAYS.running).alias("held"),
        F.sum("cash_flow").over(_POSITION_DAYS.running).alias("net_cash"),
    )
    # An accepted trade has a price, so its date is always in the run's calendar.
    start = array_position("dates", col("traded_on"))
    end = coalesce(array_position("dates", col("traded_next")), size("dates"))
    effective_dates = F.slice(
        "dates", (start + 1).cast("int"), (end - start).cast("int")
    )
    latest_close = last("close", ignorenulls=True).over(_POSITION_DAYS.running)
    return (
        balances.join(calendars, "run_id")
        .withColumn("date", explode(effective_dates))
        .join(select_positive_closes(daily), list(DAILY_KEY), "left")
        .withColumn("price", coalesce(latest_close, "trade_price"))
        .select("run_id", "date", "tic", "held", "net_cash", "price")
    )


def compute_portfolio_value(
    validated_trades: DataFrame,
    calendars: DataFrame,
    daily: DataFrame,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Compute pre-trade cash, `holdings`, account value and reward for each run and step."""
    accounts = (
        mark_positions_to_market(validated_trades, calendars, daily)
        .groupBy("run_id", "date")
        .agg(
            F.sum("net_cash").alias("net_cash"),
            F.sum(col("held") * col("price")).alias("marked"),
            collect_list(struct("tic", "held")).alias("holdings"),
        )
    )
    portfolio_values = (
        _explode_run_steps(calendars)
        .join(accounts, ["run_id", "date"], "left")
        .withColumn("cash", initial_cash + or_zero("net_cash"))
        .withColumn("holdings_value", or_zero("marked"))
        .withColumn("account_value", col("cash") + col("holdings_value"))
        .drop("net_cash", "marked")
    )
    return with_step_reward(portfolio_values, RUN_STEPS)


def with_step_reward(
    curves: DataFrame, series: SeriesSpec, scale: float = REWARD_SCALE
) -> DataFrame:
    """Add `reward`, the scaled change in account value since the previous step."""
    return curves.withColumn("reward", scale * series.change("account_value"))


def portfolio_states(
    portfolio_values: DataFrame,
    calendars: DataFrame,
    members: DataFrame,
    daily: DataFrame,
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Build the agent's state vector for each `compute_portfolio_value` step.

    Missing values are filled with 0. Market features are built once per basket and date, and
    shared by all runs on that basket.
    """
    fields = ["close", *indicators]
    basket_dates = _explode_run_steps(calendars).select("basket_id", "date").distinct()
    market_features = (
        densify_daily(
            basket_dates, members, add_indicators(daily, TICKER_DAYS, indicators)
        )
        .fillna(0, fields)
        .groupBy("basket_id", "date")
        .agg(sort_array(collect_list(struct("tic", *fields))).alias("slots"))
        .withColumns(
            {"tickers": col("slots.tic"), **{f: col("slots")[f] for f in fields}}
        )
    )
    held = transform(
        in_slots("holdings", "tickers", ["held"]), lambda slot: or_zero(slot.held)
    )
    shares = coalesce(held, array_repeat(lit(0.0), size("tickers")))
    return portfolio_values.join(market_features, ["basket_id", "date"]).select(
        "run_id",
        "step",
        "date",
        size("tickers").alias("n_tickers"),
        state_vector(col("cash"), shares, indicators).alias("state"),
    )


def compute_ticker_pnl(
    validated_trades: DataFrame, calendars: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute trade count, turnover, fees and P&L at end-of-run prices, per run and ticker."""
    totals = (
        _filter_accepted(validated_trades)
        .groupBy("run_id", "tic")
        .agg(
            count("*").alias("n_trades"),
            F.sum(F.abs("shares") * col("price")).alias("turnover"),
            F.sum("fee").alias("fees"),
            F.sum("shares").alias("final_shares"),
            F.sum("cash_flow").alias("net_cash"),
        )
    )
    last_steps = calendars.select("run_id", array_max("dates").alias("date"))
    pnl = col("net_cash") + col("final_shares") * col("price")
    return attach_latest_close(totals.join(last_steps, "run_id"), daily).select(
        "run_id",
        "tic",
        "n_trades",
        "turnover",
        "fees",
        "final_shares",
        pnl.alias("pnl"),
    )


def compute_open_positions(trades: DataFrame, backtests: DataFrame) -> DataFrame:
    """Aggregate deduplicated trades with finite shares and a valid date by run and ticker."""
    valid_trades = (
        trades.filter(finite_or_null("shares").isNotNull())
        .distinct()
        .join(backtests.select("run_id", "start_date", "end_date"), "run_id")
        .filter(in_iso_range("date", "start_date", "end_date"))
    )
    return valid_trades.groupBy("run_id", "tic").agg(
        count("*").alias("n_trades"),
        F.sum("shares").alias("held"),
        F.sum(F.abs("shares")).alias("traded_shares"),
        F.max("date").alias("last_date"),
    )


def _filter_accepted(validated_trades: DataFrame) -> DataFrame:
    return validated_trades.filter(col("status") == ACCEPTED)


def _explode_run_steps(calendars: DataFrame) -> DataFrame:
    steps = calendars.select(
        "run_id", "basket_id", posexplode("dates").alias("step", "date")
    )
    return steps.withColumn("step", col("step").cast("long"))
