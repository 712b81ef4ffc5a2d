"""Derive signals from the equity curves of an ensemble's candidate strategies.

The curves are first aggregated to one row per ensemble and step, with the array columns `strategies`
and `wealth`. Strategies can then be compared within a row, and lookbacks need only one window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrays_zip,
    avg,
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tickloom.functions.numeric import finite_or_null, relative_change
from tickloom.functions.series import SeriesSpec
from tickloom.operators.portfolio import with_step_reward

# The price variants that strategies 0 to 4 were trained on.
STRATEGY_NAMES = ("Real", "Max", "Min", "Mean", "EMA")
FIRST_STRATEGY = 0

# Compare scores and returns at this precision so that floating-point error does not break ties.
SCORE_DECIMALS = 6
RETURN_DECIMALS = 10

ENSEMBLE_STEPS = SeriesSpec(("ensemble_id",), "step")
STRATEGY_STEPS = SeriesSpec(("ensemble_id", "strategy"), "step")


@dataclass(frozen=True)
class SwitchRule:
    """Parameters that control how an ensemble switches between strategies.

    A score is `alpha` times the mean gain over the last `momentum` steps, plus `1 - alpha` times
    the gain since the last switch. Decisions start at step `warmup`, and `windows` lists the
    candidate intervals between decisions, in steps.
    """

    alpha: float = 0.3
    windows: tuple[int, ...] = (2, 5, 7)
    warmup: int = 10
    momentum: int = 5

    def __post_init__(self) -> None:
        if not self.windows or min(*self.windows, self.momentum) < 1:
            raise ValueError("a rule needs windows of at least one step")
        if self.lookback > self.warmup:
            raise ValueError(
                f"no window may be longer than the warm-up of {self.warmup} steps"
            )

    @property
    def lookback(self) -> int:
        """The number of prior steps required to make a decision."""
        return max(*self.windows, self.momentum)


DEFAULT_RULE = SwitchRule()


def count_ensemble_strategies(curves: DataFrame) -> DataFrame:
    """Count the distinct strategies in each ensemble."""
    return curves.groupBy("ensemble_id").agg(
        count_distinct("strategy").alias("n_strategies")
    )


def select_usable_steps(
    curves: DataFrame, strategy_counts: DataFrame | None = None
) -> DataFrame:
    """Select each ensemble's consecutive steps from 0 until any strategy lacks a finite account value.

    `strategy_counts` defaults to `count_ensemble_strategies(curves)`. If it has a `first_step`
    column, the sequence starts at that step instead of 0.
    """
    strategy_counts = (
        count_ensemble_strategies(curves)
        if strategy_counts is None
        else strategy_counts
    )
    first_step = (
        col("first_step") if "first_step" in strategy_counts.columns else lit(0)
    )
    step_values = (
        curves.filter(finite_or_null("account_value").isNotNull())
        .groupBy("ensemble_id", "step")
        .agg(
            sort_array(collect_set(struct("strategy", "account_value"))).alias(
                "reports"
            )
        )
    )
    return (
        step_values.join(strategy_counts, "ensemble_id")
        .filter((size("reports") == col("n_strategies")) & (col("step") >= first_step))
        .withColumn("expected_step", first_step + ENSEMBLE_STEPS.position())
        .filter(col("step") == col("expected_step"))
        .select(
            "ensemble_id",
            "step",
            col("reports.strategy").alias("strategies"),
            col("reports.account_value").alias("wealth"),
        )
    )


def explode_strategy_curves(steps: DataFrame) -> DataFrame:
    """Explode `select_usable_steps` output to one `account_value` per ensemble, strategy and step."""
    pairs = arrays_zip(
        col("strategies").alias("strategy"), col("wealth").alias("account_value")
    )
    exploded = steps.select("ensemble_id", "step", inline(pairs))
    return exploded.select("ensemble_id", "strategy", "step", "account_value")


def trailing_gains(n_steps: int) -> Column:
    """Return each strategy's gain over the last `n_steps`. Applies to `select_usable_steps` output."""
    lagged_wealth = ENSEMBLE_STEPS.previous("wealth", n_steps)
    return zip_with(
        "wealth", lagged_wealth, lambda current, previous: current - previous
    )


def compute_trailing_rewards(
    steps: DataFrame, windows: Sequence[int] = DEFAULT_RULE.windows
) -> DataFrame:
    """Compute each strategy's step reward and its trailing `gain_<w>` for each window."""
    rewards = with_step_reward(explode_strategy_curves(steps), STRATEGY_STEPS)
    return rewards.withColumns(
        {f"gain_{w}": STRATEGY_STEPS.change("account_value", w) for w in windows}
    )


def with_window_totals(steps: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add `total_<w>`, the sum of all strategies' trailing gains, for each window."""
    totals = {
        f"total_{w}": aggregate(
            trailing_gains(w), lit(0.0), lambda acc, gain: acc + gain
        )
        for w in windows
    }
    return steps.withColumns(totals)


def argmax_window(windows: Sequence[int]) -> Column:
    """Return the window with the largest total from `with_window_totals`, breaking ties by list order."""
    totals = array(*(F.round(f"total_{w}", SCORE_DECIMALS) for w in windows))
    return get(lit(list(windows)), _argmax(totals))


def select_best_window(steps: DataFrame, rule: SwitchRule = DEFAULT_RULE) -> DataFrame:
    """Return the window totals and the best `switch_window` for each step after the warm-up."""
    return (
        with_window_totals(steps, rule.windows)
        .filter(col("step") >= rule.warmup)
        .withColumn("switch_window", argmax_window(rule.windows))
        .drop("strategies", "wealth")
    )


def compute_switch_scores(
    steps: DataFrame, rule: SwitchRule = DEFAULT_RULE
) -> DataFrame:
    """Compute strategy `scores` for each step after the warm-up, assuming no prior switch."""
    scores = zip_with(
        trailing_gains(rule.momentum),
        "wealth",
        lambda gain, wealth: rule.alpha * gain / rule.momentum
        + (1 - rule.alpha) * wealth,
    )
    return steps.withColumn("scores", scores).filter(col("step") >= rule.warmup)


def select_leading_strategy(scored_steps: DataFrame) -> DataFrame:
    """Select the top-scoring strategy at each step, with its margin over the runner-up.

    `scored_steps` is the output of `compute_switch_scores`. Ties go to the lowest strategy ID.
    """
    ranking = sort_array(
        zip_with(
            "scores",
            "strategies",
            lambda score, strategy: struct(
                (-F.round(score, SCORE_DECIMALS)).alias("standing"),
                strategy.alias("strategy"),
                score.alias("score"),
            ),
        )
    )
    best = get("ranking", 0)
    runner_up = get("ranking", 1)
    margin = when(best.standing == runner_up.standing, 0.0).otherwise(
        best.score - runner_up.score
    )
    return scored_steps.withColumn("ranking", ranking).select(
        "ensemble_id",
        "step",
        best.strategy.alias("strategy"),
        best.score.alias("score"),
        margin.alias("margin"),
    )


def variant_scoreboard(steps: DataFrame) -> DataFrame:
    """Summarize each strategy's performance across ensembles.

    Only includes ensembles in which every curve has at least two steps and stays positive.
    """
    curve_stats = (
        explode_strategy_curves(steps)
        .withColumn("drawdown", STRATEGY_STEPS.drawdown("account_value"))
        .groupBy(*STRATEGY_STEPS.keys)
        .agg(
            ((count("*") >= 2) & (F.min("account_value") > 0)).alias("sound"),
            min_by("account_value", "step").alias("first"),
            max_by("account_value", "step").alias("last"),
            F.min("drawdown").alias("drawdown"),
        )
        .withColumn("ret", relative_change("last", "first"))
        .withColumn("score", F.round("ret", RETURN_DECIMALS))
    )
    ensemble_window = Window.partitionBy("ensemble_id")
    baseline_score = F.max(when(col("strategy") == FIRST_STRATEGY, col("score"))).over(
        ensemble_window
    )
    ranked = curve_stats.withColumns(
        {
            "kept": bool_and("sound").over(ensemble_window),
            "place": row_number().over(
                ensemble_window.orderBy(desc("score"), "strategy")
            ),
            "beats_real": col("score") > baseline_score,
        }
    )
    return (
        ranked.filter("kept")
        .groupBy("strategy")
        .agg(
            count("*").alias("n_curves"),
            avg("ret").alias("mean_return"),
            avg("drawdown").alias("mean_drawdown"),
            count_if(col("place") == 1).alias("n_best"),
            count_if("beats_real").alias("n_beats_real"),
        )
    )


def _argmax(values: Column) -> Column:
    return array_position(values, array_max(values)).cast("int") - 1
