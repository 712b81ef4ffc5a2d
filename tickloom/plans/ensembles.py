"""Queries over ensembles that switch between candidate strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.ensembles import (
    reconcile_positions,
    value_switched_accounts,
    write_switching_orders,
)
from tickloom.models import forecasts
from tickloom.operators import candidates, orders, switching
from tickloom.operators.candidates import SwitchRule
from tickloom.operators.performance import compute_performance_stats
from tickloom.sources.tables import LandingZone
from tickloom.workspace import scratch_folder

SWEPT_ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
SWEPT_WINDOWS = ((2, 5, 7), (5,), (3, 10))


def trailing_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's wealth, step reward and trailing gains over the switching windows."""
    return candidates.compute_trailing_rewards(_load_candidate_steps(spark, data_dir))


def candidate_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, Sharpe ratio and drawdown per strategy over its ensemble's usable steps."""
    curves = candidates.explode_strategy_curves(_load_candidate_steps(spark, data_dir))
    return compute_performance_stats(curves, candidates.STRATEGY_STEPS)


def leading_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-scoring strategy at each step, assuming the ensemble has never switched."""
    return candidates.select_leading_strategy(
        candidates.compute_switch_scores(_load_candidate_steps(spark, data_dir))
    )


def best_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the window with the highest combined strategy gain per ensemble and step."""
    return candidates.select_best_window(_load_candidate_steps(spark, data_dir))


def switch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ensemble's rebalance schedule with the selected strategy and the next window."""
    return switching.build_switch_schedule(_load_candidate_steps(spark, data_dir)).drop(
        "anchors"
    )


def count_strategy_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rebalances at which each strategy was selected."""
    curves = LandingZone(spark, data_dir).table("candidate_curves")
    return switching.count_selections(switch_schedule(spark, data_dir), curves)


def switching_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess gain of switching over equally weighted candidates at each step."""
    return switching.compute_rule_gains(_load_candidate_steps(spark, data_dir))


def switch_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = SWEPT_ALPHAS,
    window_lists: Sequence[Sequence[int]] = SWEPT_WINDOWS,
) -> DataFrame:
    """Simulate each ensemble's switches and gains for every parameter combination."""
    rules = [
        SwitchRule(alpha, tuple(windows))
        for alpha in alphas
        for windows in window_lists
    ]
    return switching.sweep_rules(_load_candidate_steps(spark, data_dir), rules)


def variant_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agent performance per training price variant and how often it beats raw prices."""
    return candidates.variant_scoreboard(_load_candidate_steps(spark, data_dir))


def sparse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each strategy's actions to orders that fully allocate to its top-ranked ticker."""
    landing = LandingZone(spark, data_dir)
    return orders.sparse_orders(
        landing.table("agent_actions"), landing.table("ensemble_holdings")
    )


def switching_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the orders that each ensemble submits at every step."""
    return write_switching_orders(
        LandingZone(spark, data_dir), scratch_folder(spark, "orders")
    )


def switched_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's equity curve from recorded fills and compare it to its candidates."""
    return value_switched_accounts(
        LandingZone(spark, data_dir), scratch_folder(spark, "accounts")
    )


def reconcile_ensemble_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ensemble's recorded holdings against its fills and report discrepancies."""
    return reconcile_positions(
        LandingZone(spark, data_dir), scratch_folder(spark, "positions")
    )


def predict_surrogate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded action with the prediction of its agent type's linear surrogate."""
    landing = LandingZone(spark, data_dir)
    actions = landing.table("agent_actions")
    curves = landing.table("candidate_curves")
    folder = scratch_folder(spark, "model")
    return forecasts.fit_action_surrogate_model(
        actions, curves, landing.daily_bars(), folder
    )


def _load_candidate_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.select_usable_steps(
        LandingZone(spark, data_dir).table("candidate_curves")
    )
