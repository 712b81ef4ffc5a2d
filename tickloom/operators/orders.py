"""Convert the strategies' proposed actions into ensemble orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tickloom.config import SHARE_LIMIT
from tickloom.functions.numeric import finite_or_null, non_negative_or_null, or_zero
from tickloom.operators.candidates import DEFAULT_RULE, FIRST_STRATEGY
from tickloom.operators.skew import fan_out_join

# An action large enough to spend all available cash.
BUY_ALL = 1_000_000.0

_PROPOSAL_KEY = ["ensemble_id", "strategy", "step"]
_POSITION_KEY = ["ensemble_id", "step", "tic"]


def select_favourite_tickers(actions: DataFrame) -> DataFrame:
    """Return the ticker with the highest non-negative action per strategy and step, as `favourite`.

    Ties are broken by ticker in ascending order.
    """
    sort_key = struct((-col("action")).alias("reluctance"), "tic")
    eligible_actions = actions.filter(non_negative_or_null("action").isNotNull())
    return eligible_actions.groupBy(*_PROPOSAL_KEY).agg(
        F.min(sort_key)["tic"].alias("favourite")
    )


def sparse_orders(
    actions: DataFrame, holdings: DataFrame, share_limit: int = SHARE_LIMIT
) -> DataFrame:
    """Build an all-in order per proposal: buy the `favourite` and sell all other holdings."""
    proposals = actions.select(*_PROPOSAL_KEY, "tic").distinct()
    return (
        _with_held(proposals, holdings)
        .join(select_favourite_tickers(actions), _PROPOSAL_KEY, "left")
        .select(
            *proposals.columns,
            "held",
            _is_favourite().alias("buy"),
            _all_in_action(share_limit).alias("sparse_action"),
        )
    )


def route_actions(
    schedule: DataFrame,
    actions: DataFrame,
    holdings: DataFrame,
    warmup: int = DEFAULT_RULE.warmup,
    share_limit: int = SHARE_LIMIT,
) -> DataFrame:
    """Return one order per ensemble, scheduled step and ticker.

    The order is the first strategy's proposed action during the warm-up, the selected
    strategy's all-in order on a rebalance, and 0 otherwise.
    """
    phase = (
        when(col("step") < warmup, "warmup")
        .when(col("rebalance"), "rebalance")
        .otherwise("hold")
    )
    steps = schedule.select(*_PROPOSAL_KEY, phase.alias("phase")).join(
        select_favourite_tickers(actions), _PROPOSAL_KEY, "left"
    )
    warmup_actions = (
        actions.filter((col("strategy") == FIRST_STRATEGY) & (col("step") < warmup))
        .groupBy(*_POSITION_KEY)
        .agg(F.max(finite_or_null("action")).alias("proposed"))
    )
    action = (
        when(col("phase") == "warmup", col("proposed"))
        .when(col("phase") == "rebalance", _all_in_action(share_limit))
        .otherwise(0.0)
    )
    ticker_steps = fan_out_join(
        actions.select("ensemble_id", "tic").distinct(), steps, ("ensemble_id",)
    )
    return (
        _with_held(ticker_steps, holdings)
        .join(warmup_actions, _POSITION_KEY, "left")
        .select(*_POSITION_KEY, "phase", "strategy", action.alias("action"))
    )


def _with_held(df: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add `held` from the holdings. Most holdings are 0, so only nonzero rows are shuffled."""
    held = (
        holdings.filter(finite_or_null("held") != 0)
        .groupBy(*_POSITION_KEY)
        .agg(F.max("held").alias("held"))
    )
    return df.join(held, _POSITION_KEY, "left").withColumn("held", or_zero("held"))


def _is_favourite() -> Column:
    return col("tic").eqNullSafe(col("favourite"))


def _all_in_action(share_limit: int) -> Column:
    if share_limit < 1:
        raise ValueError("the share limit must be at least 1")
    return when(_is_favourite(), BUY_ALL).otherwise(0.0 - col("held") / share_limit)
