"""Streaming jobs over the account values and trades of running strategies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.numeric import is_positive
from tickloom.operators.candidates import (
    DEFAULT_RULE,
    STRATEGY_STEPS,
    SwitchRule,
    count_ensemble_strategies,
    select_usable_steps,
)
from tickloom.operators.dedupe import keep_latest
from tickloom.operators.portfolio import compute_open_positions
from tickloom.operators.switching import build_switch_schedule
from tickloom.sources.layout import Layout
from tickloom.sources.store import Store, Table
from tickloom.sources.tables import LandingZone
from tickloom.streaming.base import TableStream
from tickloom.streaming.summaries import find_backlog, update_drawdowns
from tickloom.workspace import materialize

# Append-only. A point that arrives in two batches is stored twice and deduplicated on read.
CURVE_POINTS = Table(
    "points",
    ("ensemble_id", "strategy", "step"),
    "ensemble_id bigint, strategy int, step bigint, account_value double",
    Layout(period="step", sorted_by="ensemble_id"),
)
# The candidate strategies that each ensemble's stored decisions were based on.
ENSEMBLE_STRATEGIES = Table(
    "lineups",
    STRATEGY_STEPS.keys,
    "ensemble_id bigint, strategy int",
    Layout(sorted_by="ensemble_id"),
)
TRADES = Table(
    "trades",
    ("trade_id",),
    "trade_id bigint, run_id bigint, date date, tic string, shares double",
    Layout(sorted_by="trade_id"),
)


def _append_points(store: Store, points: DataFrame) -> DataFrame:
    return store.append(
        CURVE_POINTS, points.select(*CURVE_POINTS.key, "account_value").distinct()
    )


class DrawdownStream(TableStream):
    """Track return and drawdown per strategy. Retains history, as a late step can be a new peak."""

    source = "candidate_curves"
    result = Table(
        "drawdowns",
        STRATEGY_STEPS.keys,
        """ensemble_id bigint, strategy int, n_points bigint, last_step bigint, return_pct double,
        drawdown_pct double, max_drawdown_pct double, first_value double, last_value double,
        peak double""",
    )

    def update(self, store: Store, batch: DataFrame) -> None:
        incoming = _append_points(store, batch.filter(is_positive("account_value")))
        is_late = col("step") <= col("last_step")
        backlog = find_backlog(store, self.result, CURVE_POINTS, incoming, is_late)
        store.upsert(self.result, update_drawdowns(backlog, self.result.key))


class SwitchDecisionStream(TableStream):
    """Write each rebalancing decision once, as soon as all strategies have reported its step.

    The rule resumes from the selection, window and anchors in each ensemble's latest decision.
    `roster` lists each ensemble's strategies and defaults to those with rows in the landing zone
    when the stream starts. If a new strategy reports later, its ensemble's decisions were based on
    an incomplete candidate set, so they are retracted and recomputed from step 0.
    """

    source = "candidate_curves"
    result = Table(
        "decisions",
        ("ensemble_id", "step"),
        """ensemble_id bigint, step bigint, strategy int, switched boolean, switch_window int,
        anchors array<double>""",
        Layout(sorted_by="ensemble_id"),
    )

    def __init__(
        self,
        landing: LandingZone,
        folder: str,
        files_per_batch: int | None = None,
        roster: DataFrame | None = None,
        rule: SwitchRule = DEFAULT_RULE,
    ):
        super().__init__(landing, folder, files_per_batch)
        self.roster = roster
        self.rule = rule
        self._listed: DataFrame | None = None

    def describe(self) -> str:
        return f"{self.result.name} under {self.rule}"

    def start(self, **trigger) -> StreamingQuery:
        roster = self.landing.table(self.source) if self.roster is None else self.roster
        self._listed = materialize(roster.select(*ENSEMBLE_STRATEGIES.key).distinct())
        return super().start(**trigger)

    def update(self, store: Store, batch: DataFrame) -> None:
        incoming = _append_points(store, batch)
        join_keys = ["ensemble_id"]
        batch_strategies = materialize(
            incoming.select(*ENSEMBLE_STRATEGIES.key).distinct()
        )
        expected = self._listed.join(batch_strategies, join_keys, "left_semi").union(
            batch_strategies
        )
        existing = store.lookup(ENSEMBLE_STRATEGIES, batch_strategies, join_keys)
        added = store.append(ENSEMBLE_STRATEGIES, expected.subtract(existing))

        decisions = store.lookup(self.result, batch_strategies, join_keys)
        store.retire(self.result, decisions.join(added, join_keys, "left_semi"))
        latest = keep_latest(
            decisions.join(added, join_keys, "left_anti"), join_keys, "step"
        )
        lookback_start = greatest(col("step") + 1 - self.rule.lookback, lit(0))
        states = count_ensemble_strategies(existing.union(added)).join(
            latest, join_keys, "left"
        )
        states = materialize(states.withColumn("first_step", lookback_start))

        pending = states.select(*join_keys, "n_strategies", "first_step")
        latest = states.dropna()
        step_filter = CURVE_POINTS.layout.onward(
            pending.withColumnRenamed("first_step", "step")
        )
        points = store.read(
            CURVE_POINTS,
            step_filter & CURVE_POINTS.layout.within(join_keys).around(pending),
        )
        recent = points.join(pending, join_keys).filter("step >= first_step")
        schedule = build_switch_schedule(
            select_usable_steps(recent, pending), self.rule, resume=latest
        )
        store.append(self.result, schedule.filter("rebalance"))


class PositionStream(TableStream):
    """Track positions per run by deduplicating trades and adding new ones to the stored totals.

    A streaming `dropDuplicates` would keep every trade in state indefinitely and shuffle all
    duplicates of a trade to a single task.
    """

    source = "executed_trades"
    result = Table(
        "positions",
        ("run_id", "tic"),
        """run_id bigint, tic string, n_trades bigint, held double, traded_shares double,
        last_date date""",
        Layout(sorted_by="run_id"),
    )

    def update(self, store: Store, batch: DataFrame) -> None:
        new_trades = batch.distinct().join(
            store.lookup(TRADES, batch), "trade_id", "left_anti"
        )
        staged_trades = store.append(TRADES, new_trades)
        position_deltas = compute_open_positions(
            staged_trades, self.landing.table("backtests")
        )
        combined = store.lookup(self.result, staged_trades).unionByName(position_deltas)
        totals = combined.groupBy(*self.result.key).agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_trades", "held", "traded_shares")
            ),
            F.max("last_date").alias("last_date"),
        )
        store.upsert(self.result, totals)
