"""Ensemble jobs: order generation, account valuation and position reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickloom.config import SHARE_LIMIT
from tickloom.jobs.reports import write_reports
from tickloom.operators import ensemble_accounts
from tickloom.operators.candidates import (
    DEFAULT_RULE,
    STRATEGY_STEPS,
    SwitchRule,
    explode_strategy_curves,
    select_usable_steps,
)
from tickloom.operators.orders import route_actions
from tickloom.operators.performance import compute_performance_stats
from tickloom.operators.portfolio import ACCEPTED
from tickloom.operators.switching import count_selections, build_switch_schedule
from tickloom.session import run_concurrently
from tickloom.sources.csv_files import write_csv
from tickloom.sources.result_files import write_result_files
from tickloom.sources.tables import LandingZone
from tickloom.workspace import materialize, save


def write_switching_orders(
    landing: LandingZone,
    output: str,
    rule: SwitchRule = DEFAULT_RULE,
    share_limit: int = SHARE_LIMIT,
) -> DataFrame:
    """Write the orders to `<output>/orders` and report how often each strategy was selected."""
    curves = landing.table("candidate_curves")
    schedule = materialize(
        build_switch_schedule(select_usable_steps(curves), rule).drop("anchors")
    )
    actions = landing.table("agent_actions")
    holdings = landing.table("ensemble_holdings")
    orders = route_actions(schedule, actions, holdings, rule.warmup, share_limit)
    saved_orders, _ = run_concurrently(
        landing.spark,
        lambda: save(orders, f"{output}/orders"),
        lambda: write_reports(output, selections=count_selections(schedule, curves)),
    )
    return saved_orders


def value_switched_accounts(
    landing: LandingZone, output: str, rule: SwitchRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each ensemble's account curve from its fills, with the active strategy per step.

    Writes one result file per curve to `<output>/ensembles` and fills that fail validation to
    `<output>/rejected_fills`. The performance report covers each account and its candidates.
    """
    candidates = landing.table("candidate_curves")
    daily_bars = landing.daily_bars()
    steps = materialize(
        ensemble_accounts.attach_step_dates(select_usable_steps(candidates), candidates)
    )
    fills = ensemble_accounts.validate_fills(
        landing.table("ensemble_trades"), steps, daily_bars
    )
    fills = materialize(fills)
    accounts = ensemble_accounts.compute_account_curves(fills, steps, daily_bars)
    curves = materialize(
        accounts.join(
            build_switch_schedule(steps, rule), ["ensemble_id", "step"]
        ).select(*accounts.columns[:3], "strategy", *accounts.columns[3:])
    )

    rejected_fills = fills.filter(col("status") != ACCEPTED).withColumnRenamed(
        "status", "reason"
    )
    account_values = curves.select("ensemble_id", "step", "account_value")
    stats = compute_performance_stats(
        explode_strategy_curves(steps).unionByName(account_values, True), STRATEGY_STEPS
    )
    account_type = when(col("strategy").isNull(), "switched").otherwise("candidate")
    run_concurrently(
        landing.spark,
        lambda: write_result_files(curves, f"{output}/ensembles", col("ensemble_id")),
        lambda: write_csv(rejected_fills.drop("cash_flow"), f"{output}/rejected_fills"),
        lambda: write_reports(
            output, performance=stats.select(account_type.alias("account"), "*")
        ),
    )
    return curves


def reconcile_positions(landing: LandingZone, output: str) -> DataFrame:
    """Reconcile each ensemble's holdings against its fills and report position breaks."""
    fills = landing.table("ensemble_trades")
    holdings = landing.table("ensemble_holdings")
    reconciled = save(
        ensemble_accounts.reconcile_positions(fills, holdings), f"{output}/positions"
    )
    write_reports(output, position_breaks=reconciled.filter(col("status") == "break"))
    return reconciled
