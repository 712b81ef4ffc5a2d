"""Long-only minimum-variance portfolios, solved by column generation.

After centring and scaling, a ticker's returns form a vector whose squared norm is its variance.
The optimal portfolio is the minimum-norm point in the convex hull of these vectors. It needs at
most one more ticker than there are dates, regardless of basket size, so each task solves only a
small candidate set. Spark then evaluates all other tickers against that solution and adds those
that would improve it, repeating until none remain.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    var_samp,
    zip_with,
)

from tickloom.config import TRAIN_PERIOD, Period
from tickloom.operators.daily import build_basket_calendar, compute_basket_returns
from tickloom.operators.observations import filter_to_period
from tickloom.operators.ordering import top_n_per_group
from tickloom.session import register_module_by_value
from tickloom.workspace import materialize

register_module_by_value(__name__)

CANDIDATES_PER_PASS = 256

# A portfolio has converged once no ticker's covariance with it is below its variance by more than
# this tolerance. The variance is then within twice the tolerance of the optimum.
RELATIVE_MARGIN = 1e-6
ABSOLUTE_MARGIN = 1e-13

_POINT_COLUMNS = ("basket_id", "tic", "point")


def compute_min_variance_weights(
    members: DataFrame,
    daily: DataFrame,
    period: Period = TRAIN_PERIOD,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Compute weights for members that have a return on each of their basket's dates in `period`."""
    points = materialize(_build_return_vectors(members, daily, period))
    candidates = top_n_per_group(
        points, ["basket_id"], ["ticker_variance", "tic"], candidates_per_pass
    )
    solutions = unconverged = materialize(
        _solve_baskets(candidates.select(*_POINT_COLUMNS))
    )
    converged = []
    while not (
        candidates := _find_improving_tickers(points, unconverged, candidates_per_pass)
    ).isEmpty():
        candidates = materialize(candidates)
        converged.append(solutions.join(candidates, "basket_id", "left_anti"))
        holdings = _explode_holdings(
            solutions.join(candidates, "basket_id", "left_semi")
        )
        active_points = points.join(holdings, ["basket_id", "tic"], "left_semi")
        previous_variances = solutions.select(
            "basket_id", col("portfolio_variance").alias("before")
        )
        solutions = materialize(
            _solve_baskets(candidates.union(active_points.select(*_POINT_COLUMNS)))
        )
        # If the variance did not decrease, only rounding error remains. Treating those baskets as
        # converged guarantees termination.
        unconverged = solutions.join(previous_variances, "basket_id").filter(
            "portfolio_variance < before"
        )
    return _attach_weights(points, reduce(DataFrame.union, converged, solutions))


def _build_return_vectors(
    members: DataFrame, daily: DataFrame, period: Period
) -> DataFrame:
    calendar = build_basket_calendar(members, daily)
    date_counts = (
        filter_to_period(calendar, period)
        .groupBy("basket_id")
        .agg(count("*").alias("n_dates"))
    )
    return_histories = (
        filter_to_period(compute_basket_returns(members, daily, calendar), period)
        .groupBy("basket_id", "tic")
        .agg(
            count("*").alias("n_dates"),
            avg("ret").alias("mean"),
            var_samp("ret").alias("ticker_variance"),
            sort_array(collect_list(struct("date", "ret")))["ret"].alias("returns"),
        )
    )
    point = transform(
        "returns", lambda ret: (ret - col("mean")) / sqrt(col("n_dates") - 1)
    )
    return (
        return_histories.join(date_counts, ["basket_id", "n_dates"])
        .filter(col("n_dates") >= 2)
        .select("basket_id", "tic", "n_dates", "ticker_variance", point.alias("point"))
    )


def _solve_baskets(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("basket_id").applyInArrow(
        _solve_basket,
        "basket_id bigint, tickers array<string>, weights array<double>, "
        "portfolio array<double>, portfolio_variance double",
    )


def _explode_holdings(solutions: DataFrame) -> DataFrame:
    ticker_weights = arrays_zip(
        col("tickers").alias("tic"), col("weights").alias("weight")
    )
    return solutions.select("basket_id", inline(ticker_weights))


def _find_improving_tickers(
    points: DataFrame, solutions: DataFrame, max_candidates: int
) -> DataFrame:
    threshold = col("portfolio_variance") * (1 - RELATIVE_MARGIN) - ABSOLUTE_MARGIN
    candidates = (
        points.join(solutions, "basket_id")
        .withColumn("covariance", _dot("point", "portfolio"))
        .filter(
            (col("covariance") < threshold) & ~array_contains("tickers", col("tic"))
        )
    )
    return top_n_per_group(
        candidates, ["basket_id"], ["covariance", "tic"], max_candidates
    ).select(*_POINT_COLUMNS)


def _attach_weights(points: DataFrame, solutions: DataFrame) -> DataFrame:
    return (
        points.join(solutions, "basket_id")
        .join(_explode_holdings(solutions), ["basket_id", "tic"], "left")
        .fillna(0, ["weight"])
        .select(
            "basket_id",
            "tic",
            "n_dates",
            "ticker_variance",
            "weight",
            "portfolio_variance",
        )
    )


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _solve_basket(candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("tic")
    points = (
        candidates["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(candidates), -1)
    )
    active_indices, weights = find_min_norm_point(points)
    portfolio = weights @ points[active_indices]
    solution = {
        "basket_id": candidates["basket_id"][0].as_py(),
        "tickers": candidates["tic"].take(active_indices).to_pylist(),
        "weights": weights,
        "portfolio": portfolio,
        "portfolio_variance": portfolio @ portfolio,
    }
    return pa.Table.from_pylist([solution])


def find_min_norm_point(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and weights of the minimum-norm convex combination.

    Implements Wolfe's method, "Finding the nearest point in a polytope" (1976).
    """
    active_indices = np.array([np.argmin((points**2).sum(axis=1))])
    weights = np.ones(1)
    previous_variance = np.inf
    while True:
        portfolio = weights @ points[active_indices]
        variance = portfolio @ portfolio
        covariances = points @ portfolio
        entering_index = covariances.argmin()
        can_improve = (
            2 * (variance - covariances.min())
            > variance * RELATIVE_MARGIN + ABSOLUTE_MARGIN
        )
        # The last two conditions occur only when the remaining improvement is rounding error.
        if (
            not can_improve
            or entering_index in active_indices
            or variance >= previous_variance
        ):
            return active_indices, weights / weights.sum()
        previous_variance = variance
        active_indices = np.append(active_indices, entering_index)
        weights = np.append(weights, 0.0)
        while (target := _solve_affine_min_norm(points[active_indices])).min() < 0:
            # Step towards the target until a weight reaches 0, then drop it from the active set.
            negative_indices = np.flatnonzero(target < 0)
            step_sizes = weights[negative_indices] / (
                weights[negative_indices] - target[negative_indices]
            )
            weights = np.maximum(weights + step_sizes.min() * (target - weights), 0.0)
            leaving_index = negative_indices[step_sizes.argmin()]
            active_indices = np.delete(active_indices, leaving_index)
            weights = np.delete(weights, leaving_index)
        weights = target


def _solve_affine_min_norm(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm affine combination. They sum to 1 and may be negative."""
    coefficients = np.linalg.lstsq((points[1:] - points[0]).T, -points[0], rcond=None)[
        0
    ]
    return np.concatenate([[1 - coefficients.sum()], coefficients])
