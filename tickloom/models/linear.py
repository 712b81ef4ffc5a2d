"""Fit, save and score regularised linear models on DataFrames with a `split` column."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    tanh,
    try_divide,
    var_pop,
    when,
)

from tickloom.config import TRADE_PERIOD
from tickloom.functions.market_time import to_iso_string
from tickloom.functions.numeric import (
    ColumnOrName,
    as_column,
    finite_or_null,
    or_zero,
    relative_change,
)

TRAIN, TEST = "train", "test"
TEST_FROM = TRADE_PERIOD.start

# Price moves are nearly all noise. The penalty acts like this many zero-effect pseudo-observations,
# so it prevents overfitting on small samples and weakens as the data grows.
PRIOR_ROWS = 1000


def squashed(value: ColumnOrName, scale: float = 1.0) -> Column:
    """Scale a feature to [-1, 1] with tanh so outliers can't dominate a fit; 0 if missing."""
    return or_zero(finite_or_null(tanh(as_column(value) / scale)))


def indicator_inputs(typical_move: float) -> list[Column]:
    """Build eight indicator features independent of price level, so tickers can share a model."""
    price_columns = ("boll_ub", "boll_lb", "close_30_sma", "close_60_sma")
    return [
        squashed(try_divide("macd", "close"), typical_move),
        squashed(col("rsi_30") - 50, 25),
        squashed("cci_30", 200),
        squashed("dx_30", 50),
        *(
            squashed(relative_change(name, "close"), 4 * typical_move)
            for name in price_columns
        ),
    ]


def split_by_outcome(
    date: ColumnOrName, outcome_date: ColumnOrName, test_from: str
) -> Column:
    """Return `train` if `outcome_date < test_from`, `test` if `date >= test_from`, else null."""
    return when(to_iso_string(outcome_date) < test_from, TRAIN).when(
        to_iso_string(date) >= test_from, TEST
    )


def predict_value(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    path: str,
    prior_rows: int = PRIOR_ROWS,
) -> DataFrame:
    """Fit a ridge regression, save it to `path` and add `prediction` (0 without training rows)."""
    df = _with_features(df, features)
    train_df = df.filter(col("split") == TRAIN)
    n_rows, label_stddev = train_df.agg(count("*"), stddev_pop(label_col)).first()
    if not n_rows:
        return df.withColumn("prediction", lit(0.0)).drop("features")
    # MLlib divides the penalty by the standard deviation of the label.
    penalty = label_stddev * prior_rows / n_rows
    estimator = LinearRegression(
        labelCol=label_col, regParam=penalty, standardization=False, solver="normal"
    )
    model = estimator.fit(train_df)
    model.save(path)
    return model.transform(df).drop("features")


def predict_probability(
    df: DataFrame, features: Sequence[Column], label_col: str, path: str
) -> DataFrame:
    """Fit a logistic model, save it to `path` and add `probability` (0.5 without training rows)."""
    labelled = _with_features(df, features).withColumn(
        "label", col(label_col).cast("double")
    )
    train_df = labelled.filter(col("split") == TRAIN)
    if not (n_rows := train_df.count()):
        return df.withColumn("probability", lit(0.5))
    # Near p = 0.5, the logistic loss has a quarter of the curvature of the squared loss.
    penalty = PRIOR_ROWS / n_rows / 4
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, family="binomial"
    )
    estimator.fit(train_df).save(path)
    # Reload because a freshly fitted model references its session, which is not always serializable.
    model = LogisticRegressionModel.read().session(df.sparkSession).load(path)
    probability = vector_to_array(col("probability"))[1]
    return model.transform(labelled).select(
        *df.columns, probability.alias("probability")
    )


def compute_mean_squared_errors(
    scored: DataFrame,
    keys: Sequence[str],
    label_col: str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute the MSE per model and split, with label variance as a constant-predictor baseline."""
    label = col(label_col).cast("double")
    return scored.groupBy(*keys, "split").agg(
        count("*").alias("n_rows"),
        avg((label - col(prediction_col)) ** 2).alias("mean_squared_error"),
        var_pop(label).alias("label_variance"),
    )


def _with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*features)))
