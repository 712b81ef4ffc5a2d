"""Apply the switching rule that decides when an ensemble rebalances and which strategy it follows.

Gains and best windows are window expressions. Only the selected strategy, the anchors and the
current window depend on earlier decisions. Each task carries that state across its ensembles' steps
one batch at a time, so memory use does not grow with curve length.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    map_from_arrays,
    map_values,
    max_by,
    size,
    struct,
    try_element_at,
    when,
)

from tickloom.functions.numeric import or_zero
from tickloom.functions.series import SeriesSpec
from tickloom.operators.candidates import (
    DEFAULT_RULE,
    ENSEMBLE_STEPS,
    FIRST_STRATEGY,
    SCORE_DECIMALS,
    STRATEGY_NAMES,
    SwitchRule,
    trailing_gains,
    argmax_window,
    with_window_totals,
)
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

_REPLAY_STEPS = SeriesSpec(("ensemble_id", "rule"), "step")
_DECISION_SCHEMA = pa.schema(
    {
        "rebalance": pa.bool_(),
        "previous_strategy": pa.int32(),
        "strategy": pa.int32(),
        "switch_window": pa.int32(),
        "anchors": pa.list_(pa.float64()),
    }
)
_DECISION_DDL = (
    "rebalance boolean, previous_strategy int, strategy int, switch_window int, "
    "anchors array<double>"
)
_SIGNAL_COLUMNS = ("strategies", "wealth", "momentum", "best_window", "start")


def build_switch_schedule(
    steps: DataFrame, rule: SwitchRule = DEFAULT_RULE, resume: DataFrame | None = None
) -> DataFrame:
    """Return `rebalance`, `switched` and the post-step state for each `select_usable_steps` row.

    After the warm-up, a rebalance occurs at each step that is a multiple of the current window. It
    selects the top-scoring strategy and adopts the best window. The `anchors` are the baselines for
    long-term gains; they reset only on a strategy change and are reported on rebalances. `resume`
    holds at most one earlier rebalance per ensemble, after which its schedule continues.
    """
    return _replay(steps, [rule], resume).select(
        "ensemble_id",
        "step",
        "rebalance",
        "switched",
        "strategy",
        "switch_window",
        "anchors",
    )


def sweep_rules(steps: DataFrame, rules: Sequence[SwitchRule]) -> DataFrame:
    """Replay every rule on every ensemble, and sum the gains of the strategies it followed."""
    outcomes = (
        _replay_with_gains(steps, rules)
        .groupBy("ensemble_id", "rule")
        .agg(
            count_if("rebalance").alias("n_rebalances"),
            count_if("switched").alias("n_switches"),
            max_by("strategy", "step").alias("final_strategy"),
            or_zero(F.sum("followed")).alias("followed_gain"),
        )
    )
    alphas = lit([float(rule.alpha) for rule in rules])
    window_labels = lit([",".join(map(str, rule.windows)) for rule in rules])
    return outcomes.select(
        "ensemble_id",
        get(alphas, "rule").alias("alpha"),
        get(window_labels, "rule").alias("windows"),
        *outcomes.columns[2:],
    )


def compute_rule_gains(steps: DataFrame, rule: SwitchRule = DEFAULT_RULE) -> DataFrame:
    """Compute the rule's cumulative gain and the candidates' mean cumulative gain at each step.

    Each step earns the gain of the `strategy` that was active before it, with no switching costs.
    """
    total_gain = aggregate(
        map_values("step_gains"), lit(0.0), lambda acc, gain: acc + gain
    )
    mean_gain = total_gain / size("step_gains")
    cumulative_gains = _replay_with_gains(steps, [rule]).select(
        "ensemble_id",
        "step",
        col("previous_strategy").alias("strategy"),
        or_zero(F.sum("followed").over(ENSEMBLE_STEPS.running)).alias("followed_gain"),
        or_zero(F.sum(mean_gain).over(ENSEMBLE_STEPS.running)).alias("mean_gain"),
    )
    return cumulative_gains.withColumn(
        "advantage", col("followed_gain") - col("mean_gain")
    )


def count_selections(schedule: DataFrame, curves: DataFrame) -> DataFrame:
    """Count the rebalances that selected each strategy per ensemble, including zero counts."""
    keys = ["ensemble_id", "strategy"]
    selection_counts = (
        schedule.filter("rebalance").groupBy(*keys).agg(count("*").alias("wins"))
    )
    ensemble_window = SeriesSpec(("ensemble_id",), "strategy").whole
    return (
        curves.select(*keys)
        .distinct()
        .join(selection_counts, keys, "left")
        .select(
            *keys,
            get(lit(list(STRATEGY_NAMES)), "strategy").alias("name"),
            or_zero("wins").alias("n_selected"),
            or_zero(F.sum("wins").over(ensemble_window)).alias("n_rebalances"),
        )
    )


def _replay_with_gains(steps: DataFrame, rules: Sequence[SwitchRule]) -> DataFrame:
    """Run `_replay`, adding all `step_gains` and the active strategy's gain as `followed`."""
    with_gains = steps.withColumn(
        "step_gains", map_from_arrays("strategies", trailing_gains(1))
    )
    decisions = _replay(with_gains, rules, kept=["step_gains"])
    return decisions.withColumn(
        "followed", try_element_at("step_gains", "previous_strategy")
    )


def _build_signals(steps: DataFrame, rules: Sequence[SwitchRule]) -> DataFrame:
    """Build the stateless decision inputs, with one row per step and `rule` index."""
    lookbacks = {rule.momentum for rule in rules}
    window_cols = {rule.windows: f"best_{index}" for index, rule in enumerate(rules)}
    rule_structs = (
        struct(
            lit(index).alias("rule"),
            col(f"gains_{rule.momentum}").alias("momentum"),
            lit(rule.windows[0]).alias("first_window"),
            col(window_cols[rule.windows]).alias("best_window"),
        )
        for index, rule in enumerate(rules)
    )
    return (
        with_window_totals(steps, sorted(set().union(*window_cols)))
        .withColumns(
            {f"gains_{lookback}": trailing_gains(lookback) for lookback in lookbacks}
        )
        .withColumns(
            {
                name: or_zero(argmax_window(windows))
                for windows, name in window_cols.items()
            }
        )
        .select(*steps.columns, inline(array(*rule_structs)))
    )


def _replay(
    steps: DataFrame,
    rules: Sequence[SwitchRule],
    resume: DataFrame | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return one decision per step and `rule` index, passing through the `kept` columns."""
    signals = _build_signals(steps, rules)
    initial_state = struct(
        lit(FIRST_STRATEGY).alias("strategy"),
        col("first_window").alias("switch_window"),
        array_repeat(lit(0.0), size("strategies")).alias("anchors"),
    )
    if resume is not None:
        saved_state = resume.select(
            "ensemble_id",
            col("step").alias("decided_step"),
            struct("strategy", "switch_window", "anchors").alias("saved"),
        )
        is_pending = col("step") > coalesce("decided_step", lit(-1))
        signals = signals.join(saved_state, "ensemble_id", "left").filter(is_pending)
        initial_state = coalesce("saved", initial_state)

    passthrough = signals.select("ensemble_id", "rule", "step", *kept)
    settings = [(rule.alpha, rule.momentum, rule.warmup) for rule in rules]
    return (
        signals.withColumn("start", when(_REPLAY_STEPS.position() == 0, initial_state))
        .select(*passthrough.columns, *_SIGNAL_COLUMNS)
        .sortWithinPartitions(*_REPLAY_STEPS.keys, "step")
        .mapInArrow(
            partial(_compute_decisions, settings),
            f"{passthrough.schema.toDDL()}, {_DECISION_DDL}",
        )
        .withColumn("switched", col("strategy") != col("previous_strategy"))
    )


def _compute_decisions(
    settings: Sequence[tuple[float, int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute decisions over sorted steps, initializing each replay from its first `start`."""
    strategy = window = anchors = None
    for batch in batches:
        decisions = []
        rows = zip(
            *(
                batch[c].to_numpy(zero_copy_only=False)
                for c in ("rule", "step", *_SIGNAL_COLUMNS)
            )
        )
        for (
            rule_index,
            step,
            strategies,
            wealth,
            momentum,
            best_window,
            initial_state,
        ) in rows:
            if initial_state is not None:
                strategy, window, anchors = initial_state.values()
            alpha, lookback, warmup = settings[rule_index]
            previous_strategy = strategy
            rebalance = step >= warmup and step % window == 0
            if rebalance:
                scores = alpha * momentum / lookback + (1 - alpha) * (wealth - anchors)
                strategy = strategies[scores.round(SCORE_DECIMALS).argmax()]
                window = best_window
                if strategy != previous_strategy:
                    anchors = wealth
            output_anchors = anchors if rebalance else None
            decisions.append(
                (rebalance, previous_strategy, strategy, window, output_anchors)
            )
        result = batch.drop_columns(list(_SIGNAL_COLUMNS))
        for field, values in zip(_DECISION_SCHEMA, zip(*decisions)):
            result = result.append_column(field, pa.array(values, field.type))
        yield result
