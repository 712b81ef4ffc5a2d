"""Daily bars: vendor corrections, basket calendars and the returns on those calendars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, last, lit, weekday

from tickloom.config import DAILY_FIELDS
from tickloom.functions.numeric import finite_or_null, is_positive, non_negative_or_null
from tickloom.functions.series import SeriesSpec
from tickloom.operators.dedupe import keep_latest
from tickloom.operators.skew import fan_out_join

DAILY_KEY = ("tic", "date")
TICKER_DAYS = SeriesSpec(("tic",), "date")
BASKET_DAYS = SeriesSpec(("basket_id",), "date")


def clean_measures(raw: DataFrame) -> DataFrame:
    """Set NaN, infinite and negative prices and volumes to null."""
    return raw.withColumns(
        {field: non_negative_or_null(field) for field in DAILY_FIELDS}
    )


def correct_daily_bars(raw: DataFrame) -> DataFrame:
    """Clean the bars, keep the latest fetch per ticker and date, and add the weekday (Monday is 0)."""
    return keep_latest(clean_measures(raw), DAILY_KEY).select(
        "date",
        "tic",
        "close",
        "high",
        "low",
        "open",
        "volume",
        weekday("date").alias("day"),
    )


def select_positive_closes(daily: DataFrame) -> DataFrame:
    """Return the positive closes, which are valid for trading and valuation."""
    return daily.filter(is_positive("close")).select(*DAILY_KEY, "close")


def select_index_closes(
    index_quotes: DataFrame, index_name: str, output_col: str
) -> DataFrame:
    """Return one index's close per date. With at most one row per day, it is safe to broadcast."""
    quotes = index_quotes.filter(col("index_name") == index_name)
    return broadcast(
        quotes.groupBy("date").agg(F.max(finite_or_null("close")).alias(output_col))
    )


def filter_to_member_tickers(members: DataFrame, daily: DataFrame) -> DataFrame:
    """Filter daily bars to tickers that belong to any basket, without duplicating rows."""
    return daily.join(members.select("tic").distinct(), "tic", "left_semi")


def join_member_rows(members: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each basket's members to their daily rows."""
    return fan_out_join(members, daily, ("tic",))


def build_basket_calendar(members: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the distinct dates on which any member of each basket has a row."""
    return (
        join_member_rows(members, daily.select(*DAILY_KEY))
        .select("basket_id", "date")
        .distinct()
    )


def compute_basket_returns(
    members: DataFrame, daily: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each member's return `ret` between consecutive `calendar` dates, with its `step`.

    A row is omitted if either close is missing or the previous close is 0.
    """
    ticker_returns = daily.select(
        *DAILY_KEY,
        TICKER_DAYS.previous("date").alias("since"),
        finite_or_null(TICKER_DAYS.step_return("close")).alias("ret"),
    ).filter(col("ret").isNotNull())
    steps = calendar.withColumns(
        {"since": BASKET_DAYS.previous("date"), "step": BASKET_DAYS.position()}
    )
    return (
        join_member_rows(members, ticker_returns)
        .join(steps, ["basket_id", "date", "since"])
        .select("basket_id", "step", "date", "tic", "ret")
    )


def densify_daily(
    calendar: DataFrame, members: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return one row per `calendar` row and basket member, excluding members with no daily bars.

    `observed` is true where the ticker has a bar on that date; otherwise its columns are null.
    """
    members_with_bars = members.join(daily.select("tic").distinct(), "tic", "left_semi")
    observed_bars = daily.withColumn("observed", lit(True))
    return fan_out_join(members_with_bars, calendar, ("basket_id",)).join(
        observed_bars, list(DAILY_KEY), "left"
    )


def attach_latest_close(df: DataFrame, daily: DataFrame) -> DataFrame:
    """Add `price` with an as-of join: the latest positive close of `tic` on or before `date`.

    Lookup keys are deduplicated, so the calendar length bounds the window even for a skewed ticker.
    """
    lookup_keys = df.select(*DAILY_KEY).distinct().withColumn("asked", lit(True))
    asof_series = SeriesSpec(("tic",), "date", "asked")
    asof_prices = (
        select_positive_closes(daily)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("price", last("close", ignorenulls=True).over(asof_series.running))
        .filter("asked")
        .select(*DAILY_KEY, "price")
    )
    return df.join(asof_prices, list(DAILY_KEY))
