"""Queries for backtest valuation, performance metrics and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backtests import (
    publish_backtests,
    read_ledger,
    report_backtests,
    quarantine_rejected_trades,
)
from tickloom.operators import baselines, min_variance, performance, portfolio, risk
from tickloom.operators.portfolio import RUN_STEPS
from tickloom.sources.tables import LandingZone
from tickloom.workspace import materialize, scratch_folder


def screen_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trade and return its price, fee and cash flow, or its rejection reason."""
    validated_trades = read_ledger(LandingZone(spark, data_dir)).screened
    return quarantine_rejected_trades(
        validated_trades, scratch_folder(spark, "trades")
    ).drop("shares")


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash, holdings value, account value and reward per run and step."""
    return portfolio.compute_portfolio_value(
        *read_ledger(LandingZone(spark, data_dir))
    ).select(
        "run_id", "step", "date", "cash", "holdings_value", "account_value", "reward"
    )


def portfolio_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent's observation vector per run and step, with its actual cash and shares."""
    landing = LandingZone(spark, data_dir)
    ledger = read_ledger(landing)
    values = portfolio.compute_portfolio_value(*ledger)
    return portfolio.portfolio_states(
        values, ledger.calendars, landing.members(), ledger.daily
    )


def ticker_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P&L, turnover and fees per run and ticker."""
    return portfolio.compute_ticker_pnl(*read_ledger(LandingZone(spark, data_dir)))


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's return, volatility, Sharpe ratio and maximum drawdown."""
    return report_backtests(
        LandingZone(spark, data_dir), scratch_folder(spark, "backtests")
    )


def publish_backtest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's equity curve to its own result file and read it back for comparison."""
    folder = scratch_folder(spark, "published")
    return publish_backtests(
        LandingZone(spark, data_dir), folder, f"{folder}/comparison"
    )


def backtest_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Sortino, Omega and Calmar ratios, stability, tail metrics and VaR."""
    return risk.compute_risk_profile(portfolio_value(spark, data_dir), RUN_STEPS)


def backtest_versus_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run to an equal-weight buy-and-hold of its basket over the same dates."""
    landing = LandingZone(spark, data_dir)
    ledger = read_ledger(landing)
    values = portfolio.compute_portfolio_value(*ledger)
    return baselines.compare_runs_to_baskets(values, landing.members(), ledger.daily)


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's excess return, beta and tracking error against the market index."""
    quotes = LandingZone(spark, data_dir).table("index_quotes")
    return performance.benchmark_comparison(
        portfolio_value(spark, data_dir), RUN_STEPS, quotes
    )


def backtest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by return, Sharpe ratio and drawdown within each test period."""
    backtests = LandingZone(spark, data_dir).table("backtests")
    return performance.build_leaderboard(
        _compute_performance_stats(spark, data_dir), backtests
    )


def hyperparameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize performance per hyperparameter combination and test period."""
    backtests = LandingZone(spark, data_dir).table("backtests")
    return performance.hyperparameter_summary(
        _compute_performance_stats(spark, data_dir), backtests
    )


def buy_and_hold_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal- and price-weighted buy-and-hold curves per basket for the trading period."""
    landing = LandingZone(spark, data_dir)
    return baselines.buy_and_hold(landing.members(), landing.daily_bars())


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's long-only minimum-variance weights over the training period."""
    landing = LandingZone(spark, data_dir)
    return min_variance.compute_min_variance_weights(
        landing.members(), landing.daily_bars()
    )


def compute_min_variance_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's minimum-variance buy-and-hold baseline over the trading period."""
    landing = LandingZone(spark, data_dir)
    weights = materialize(min_variance_weights(spark, data_dir))
    return baselines.buy_and_hold_with_weights(
        weights, landing.members(), landing.daily_bars()
    )


def _compute_performance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.compute_performance_stats(
        portfolio_value(spark, data_dir), RUN_STEPS
    )
