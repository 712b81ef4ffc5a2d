"""Upsert new, late-arriving and corrected rows into the stored daily bars table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tickloom.config import DAILY_FIELDS
from tickloom.operators.daily import DAILY_KEY, clean_measures
from tickloom.sources.layout import Layout
from tickloom.sources.store import Store, Table

DAILY_BARS = Table(
    "daily_bars",
    DAILY_KEY,
    """tic string, date date, open double, high double, low double, close double, volume double,
    fetched_at timestamp_ntz, first_fetched_at timestamp_ntz""",
    Layout(bucket="tic", sorted_by="date"),
)


def merge_daily_load(store: Store, batch_df: DataFrame) -> DataFrame:
    """Stage and return a merged row per batch key, taking all measures from the latest fetch.

    The merge is idempotent and independent of batch order.
    """
    incoming_df = clean_measures(batch_df).withColumn(
        "first_fetched_at", col("fetched_at")
    )
    existing_df = store.lookup(DAILY_BARS, batch_df)
    merged_df = (
        existing_df.unionByName(incoming_df)
        .groupBy(*DAILY_KEY)
        .agg(
            *(max_by(field, "fetched_at").alias(field) for field in DAILY_FIELDS),
            F.max("fetched_at").alias("fetched_at"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
    )
    return store.upsert(DAILY_BARS, merged_df)


def upsert_daily_bars(store: Store, batch_df: DataFrame) -> DataFrame:
    """Upsert one batch, commit it and return the full table."""
    merge_daily_load(store, batch_df)
    store.commit()
    return store.read(DAILY_BARS)
