"""Default configuration. Operators accept these values as overridable arguments."""

from dataclasses import dataclass
from datetime import time
from typing import NamedTuple


@dataclass(frozen=True)
class TradingSession:
    """An exchange's regular trading hours in local time. Open and close are both inclusive."""

    zone: str = "America/New_York"
    open: time = time(9, 30)
    close: time = time(16, 0)

    def __post_init__(self) -> None:
        if self.close < self.open:
            raise ValueError("a session must close on the day on which it opens")

    @property
    def first_minute(self) -> int:
        """Session open, in minutes after midnight."""
        return self.open.hour * 60 + self.open.minute

    @property
    def last_minute(self) -> int:
        """Session close, in minutes after midnight."""
        return self.close.hour * 60 + self.close.minute

    @property
    def n_minutes(self) -> int:
        """Number of minutes in the session grid, including the open and close."""
        return self.last_minute - self.first_minute + 1


class Period(NamedTuple):
    """A half-open ISO date range. Bounds are compared as strings and need not be valid dates."""

    start: str
    end: str


NEW_YORK_SESSION = TradingSession()

# Training and trading periods for agents.
TRAIN_PERIOD = Period("2026-01-01", "2026-04-31")
TRADE_PERIOD = Period("2026-05-01", "2026-05-31")

# Bar measure columns.
MINUTE_FIELDS = ("open", "high", "low", "close", "volume", "trade_count", "vwap")
PRICE_FIELDS = ("open", "high", "low", "close", "vwap")
SIZE_FIELDS = ("volume", "trade_count")
DAILY_FIELDS = ("open", "high", "low", "close", "volume")

# Feature columns, in the order they appear in an agent's observation vector.
INDICATORS = (
    "macd",
    "boll_ub",
    "boll_lb",
    "rsi_30",
    "cci_30",
    "dx_30",
    "close_30_sma",
    "close_60_sma",
)
BAR_FEATURES = (
    "duration",
    "avg_tick_size",
    "hhi",
    "cs_vol",
    "agg_imbalance",
    "time_sin",
    "time_cos",
    "day_sin",
    "day_cos",
)

# Dow Jones Industrial Average constituents, the default tickers for ad hoc requests.
DOW_30 = (
    "AAPL",
    "AMGN",
    "AMZN",
    "AXP",
    "BA",
    "CAT",
    "CRM",
    "CSCO",
    "CVX",
    "DIS",
    "GS",
    "HD",
    "HON",
    "IBM",
    "JNJ",
    "JPM",
    "KO",
    "MCD",
    "MMM",
    "MRK",
    "MSFT",
    "NKE",
    "NVDA",
    "PG",
    "SHW",
    "TRV",
    "UNH",
    "V",
    "VZ",
    "WMT",
)
# The `basket_id` assigned to ad hoc requests and to panel files without that column.
SINGLE_BASKET_ID = 0

# Defaults for dataset requests that do not specify these settings.
BARS_PER_DAY = 10
CHUNK_MONTHS = 1

# Account settings: initial cash, buy and sell fee rate, shares per unit of action, reward scale.
INITIAL_CASH = 1_000_000.0
FEE_RATE = 0.001
SHARE_LIMIT = 100
REWARD_SCALE = 1e-4

TRADING_DAYS_PER_YEAR = 252
