"""Tests for the strategy switching rule and order generation."""

import pytest
from pytest import approx

from tests.builders import NAN, collect_column, make_df, collect_tuples
from tickloom.operators.candidates import (
    SwitchRule,
    compute_switch_scores,
    select_usable_steps,
)
from tickloom.operators.orders import sparse_orders
from tickloom.operators.switching import count_selections, build_switch_schedule
from tickloom.sources.tables import SCHEMAS

STEADY_GROWTH = [100.0 + step for step in range(16)]
DELAYED_GROWTH = [100.0 + 4 * max(step - 8, 0) for step in range(16)]


def make_candidate_curves(spark, *curves):
    rows = [
        (1, strategy, step, value)
        for strategy, values in enumerate(curves)
        for step, value in enumerate(values)
    ]
    return make_df(
        spark,
        "ensemble_id bigint, strategy int, step bigint, account_value double",
        rows,
    )


def collect_rebalances(schedule_df):
    return collect_tuples(
        schedule_df.filter("rebalance"), "step", "strategy", "switch_window", "anchors"
    )


def test_scores_combine_momentum_and_account_value(spark):
    scored_df = compute_switch_scores(
        select_usable_steps(make_candidate_curves(spark, STEADY_GROWTH, DELAYED_GROWTH))
    )
    scores = collect_column(scored_df.filter("step IN (10, 14)"), "scores", "step")
    assert scores == [approx([77.3, 76.08]), approx([80.1, 88.0])]


def test_anchors_reset_only_when_selected_strategy_changes(spark, tiny_batches):
    candidates_df = make_candidate_curves(spark, STEADY_GROWTH, DELAYED_GROWTH)
    schedule_df = build_switch_schedule(select_usable_steps(candidates_df))
    assert collect_rebalances(schedule_df) == [
        (10, 0, 7, [0, 0]),
        (14, 1, 7, [114, 124]),
    ]
    counts_df = count_selections(schedule_df, candidates_df)
    assert collect_tuples(counts_df, "name", "n_selected", "n_rebalances") == [
        ("Max", 1, 2),
        ("Real", 1, 2),
    ]


def test_ties_resolve_to_lowest_strategy_id_and_first_window(spark):
    steps_df = select_usable_steps(
        make_candidate_curves(spark, [1.0] * 16, [1.0 + 1e-9] * 16)
    )
    schedule_df = build_switch_schedule(steps_df, SwitchRule(windows=(5, 2)))
    assert collect_rebalances(schedule_df) == [(10, 0, 5, [0, 0]), (15, 0, 5, [0, 0])]


def test_missing_value_truncates_ensemble_schedule(spark):
    curve_with_nan = [*STEADY_GROWTH[:9], NAN, *STEADY_GROWTH[10:]]
    schedule_df = build_switch_schedule(
        select_usable_steps(make_candidate_curves(spark, STEADY_GROWTH, curve_with_nan))
    )
    assert collect_tuples(schedule_df, "step", "rebalance") == [
        (step, False) for step in range(9)
    ]


@pytest.mark.parametrize("windows", [(2, 11), (), (0, 5)])
def test_switch_rule_rejects_invalid_windows(windows):
    with pytest.raises(ValueError):
        SwitchRule(windows=windows)


@pytest.mark.parametrize(
    ("proposed", "orders"),
    [
        ([0.2, 0.7, 0.7], [-0.5, 1e6, -2]),
        ([-0.2, -0.7, -0.1], [-0.5, 0, -2]),
        ([NAN, None, 0.0], [-0.5, 0, 1e6]),
    ],
)
def test_sparse_orders_liquidate_holdings_and_buy_top_ticker(spark, proposed, orders):
    actions = [(1, 0, 0, tic, action) for tic, action in zip("ABC", proposed)]
    holdings_df = make_df(
        spark, SCHEMAS["ensemble_holdings"], [(1, 0, "A", 50.0), (1, 0, "C", 200.0)]
    )
    result_df = sparse_orders(
        make_df(spark, SCHEMAS["agent_actions"], actions), holdings_df
    )
    assert collect_column(result_df, "sparse_action", "tic") == orders
