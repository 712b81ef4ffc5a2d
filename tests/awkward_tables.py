"""Generate landing tables that satisfy their key constraints but are otherwise full of edge cases.

All data here, including the corrupted file contents, is synthetic.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from tests.builders import INF, NAN, make_basket, make_minute_bar, new_york_to_utc

# Covers case, whitespace, CSV syntax, and two characters whose sort order is reversed in UTF-16.
EDGE_CASE_TICKERS = ["AAA", "aaa", "AAA ", 'B,"B"', "C\nC", "", "Ａ", "\U0001d400"]
SESSION_DATES = [
    "2026-01-02",
    "2026-01-31",
    "2026-03-06",
    "2026-03-08",
    "2026-04-30",
    "2026-05-04",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every landing table, shuffled and with exact duplicates where allowed."""
    rng = Random(seed)
    tables_with_duplicates = {
        "basket_members": _make_basket_members(),
        "minute_bars": _make_minute_bars(rng),
        "daily_bars": _make_daily_bars(rng),
        "index_quotes": _make_index_quotes(rng),
        "executed_trades": _make_trades(rng),
        **_make_ensemble_tables(rng),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    static_tables = {
        "baskets": _make_baskets(),
        "backtests": _make_backtests(),
        "run_files": _make_experiment_files(),
    }
    return {
        **tables_with_duplicates,
        **static_tables,
        "ensemble_trades": _make_fills(rng),
    }


def _maybe_corrupt(rng: Random, value: float, rate: float = 0.06) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF, -1.0, 0.0]) if rng.random() < rate else value
    )


def _make_baskets() -> list[tuple]:
    return [
        make_basket(1, "2025-12-31", bars_per_day=6),
        make_basket(2, bars_per_day=0, chunk_months=-3),
        make_basket(3, "2026-01-31", "2026-05-04", 500, 2),
        make_basket(4),
        make_basket(5),
        make_basket(6, "2026-05-01", "2026-01-01"),
        make_basket(7, chunk_months=600),
        make_basket(8, "2024-01-31", "2029-03-01", 1, 12),
        make_basket(9, "2026-03-01", "2026-03-01"),
        make_basket(10),
    ]


def _make_basket_members() -> list[tuple]:
    symbols_by_basket = {
        1: [*EDGE_CASE_TICKERS, "AAA", "UNKNOWN"],
        2: ["AAA", "aaa"],
        3: ["aaa", "AAA"],
        4: ["AAA", "LATE"],
        5: ["AAA", "FLAT", "TWIN"],
        6: ["AAA"],
        8: ["FLAT"],
        10: ["AAA", "ONCE"],
        99: ["AAA", "RISING", "TWIN"],
    }
    return [
        (basket_id, symbol)
        for basket_id, symbols in symbols_by_basket.items()
        for symbol in symbols
    ]


def _make_minute_bars(rng: Random) -> list[tuple]:
    late_fetched_at = datetime(2026, 5, 20)
    rows = [
        # A late-arriving ticker with no VWAP invalidates one chunk; a late VWAP repairs another.
        make_minute_bar("AAA", "2026-02-02 10:00", basket_id=4),
        make_minute_bar(
            "LATE",
            "2026-02-02 10:05",
            basket_id=4,
            fetched_at=late_fetched_at,
            vwap=None,
        ),
        make_minute_bar("AAA", "2026-03-02 10:00", basket_id=4, vwap=None),
        make_minute_bar(
            "AAA", "2026-03-02 11:00", basket_id=4, fetched_at=late_fetched_at
        ),
        make_minute_bar("AAA", "2026-02-02 10:00", basket_id=5, volume=0.0),
        make_minute_bar("FLAT", "2026-02-02 09:30", basket_id=8, open=7.0),
        make_minute_bar("AAA", "2026-05-04 16:00", basket_id=10),
        make_minute_bar(
            "ONCE", "2026-05-04 12:00", basket_id=10, close=None, open=None
        ),
        make_minute_bar("AAA", "2026-02-02 10:00", basket_id=99),
    ]
    basket_symbols = [(1, symbol) for symbol in EDGE_CASE_TICKERS] + [
        (b, s) for b in (2, 3) for s in EDGE_CASE_TICKERS[:3]
    ]
    for basket_id, symbol in basket_symbols:
        price = rng.uniform(20, 200)
        for day in sorted(rng.sample(SESSION_DATES, 4)):
            for minute in sorted(
                {569, 570, 960, 961, *rng.sample(range(571, 960), 25)}
            ):
                price = round(price * rng.uniform(0.99, 1.01), 2)
                offset_micros = rng.choices([0, 1, 30_000_000], [40, 1, 1])[0]
                local_time = datetime.fromisoformat(day) + timedelta(
                    0, 60 * minute, offset_micros
                )
                for delay_days in rng.sample([1, 2, 70], rng.choice([0, 1, 1, 1, 2])):
                    fetched_at = datetime.fromisoformat(day) + timedelta(delay_days)
                    rows.append(
                        (
                            basket_id,
                            symbol,
                            new_york_to_utc(local_time),
                            *_make_measures(rng, price),
                            fetched_at,
                        )
                    )
    return rows


def _make_measures(rng: Random, price: float) -> tuple:
    close = round(price + rng.uniform(-0.3, 0.3), 2)
    volume = float(rng.choices([rng.randint(1, 900), 60_000], [60, 1])[0])
    ohlcv = (price, max(price, close) + 0.125, min(price, close) - 0.125, close, volume)
    trade_count = rng.choices([rng.randint(1, 9), 0, -1, None], [30, 1, 1, 1])[0]
    vwap = _maybe_corrupt(rng, round((price + close) / 2, 4))
    return (*(_maybe_corrupt(rng, value) for value in ohlcv), trade_count, vwap)


def _trading_days() -> list[date]:
    days = (date(2025, 5, 1) + timedelta(offset) for offset in range(400))
    return [day for day in days if day.weekday() < 5]


def _make_daily_bars(rng: Random) -> list[tuple]:
    rows = [("ONCE", date(2026, 5, 2), 5.0, 5.0, 5.0, 5.0, 1.0, datetime(2026, 5, 3))]
    prices = dict.fromkeys(EDGE_CASE_TICKERS, 50.0)
    for day_index, day in enumerate(_trading_days()):
        fetched_at = datetime.combine(day, time(23))
        prices = {
            tic: round(p * rng.uniform(0.97, 1.03), 2) for tic, p in prices.items()
        }
        clean_prices = {
            "AAA": prices["AAA"],
            "TWIN": prices["AAA"],
            "FLAT": 10.1,
            "RISING": 9.0 + day_index,
        }
        rows += [
            (tic, day, p, p + 1, p - 1, p, 10.0, fetched_at)
            for tic, p in clean_prices.items()
        ]
        for tic in EDGE_CASE_TICKERS[1:] if day_index > 160 else ():
            p = prices[tic]
            for delay_days in rng.sample([0, 3, 150], rng.choice([0, 1, 1, 1, 1, 2])):
                ohlcv = (
                    _maybe_corrupt(rng, value)
                    for value in (p, p * 1.01, p * 0.98, p, 10.0)
                )
                rows.append((tic, day, *ohlcv, fetched_at + timedelta(delay_days)))
    return rows


def _make_index_quotes(rng: Random) -> list[tuple]:
    return [
        (name, day, _maybe_corrupt(rng, rng.uniform(15, 16)))
        for name in ("volatility", "market", "Market")
        for day in rng.sample(_trading_days(), 260)
    ]


def _make_backtests() -> list[tuple]:
    hyperparams = {
        "learning_rate": 0.001,
        "ent_coef": None,
        "n_steps": 64,
        "batch_size": 8,
    }
    may_range = ("2026-05-01", "2026-05-31")
    return [
        (1, 1, "base", *may_range, hyperparams),
        (2, 1, "base", *may_range, hyperparams),
        (3, 2, "leveraged", *may_range, None),
        (4, 5, "spring", "2026-04", "2026-04-31", dict.fromkeys(hyperparams)),
        (5, 2, "one day", "2026-05-04", "2026-05-04 ", None),
        (6, 2, "reversed", "2026-05-31", "2026-05-01", None),
        (7, 404, "no basket", *may_range, None),
        (8, 99, "any text", "", "z", None),
        (20, 3, "idle", *may_range, dict.fromkeys(hyperparams)),
        (21, 10, "idle", *may_range, None),
    ]


def _make_trades(rng: Random) -> list[tuple]:
    rows = []
    for trade_id in range(900):
        run_id = rng.randint(1, 9)
        shares = rng.randint(-400, 400) / 4 * (20_000 if run_id == 3 else 1)
        day = date(2026, 4, 22) + timedelta(rng.randrange(42))
        tic = rng.choice([*EDGE_CASE_TICKERS, "AAA", "AAA", "aaa", "FLAT", "UNKNOWN"])
        rows.append((trade_id, run_id, day, tic, _maybe_corrupt(rng, shares)))
    return rows


def _make_ensemble_tables(rng: Random) -> dict[str, list[tuple]]:
    strategies_by_ensemble = {
        1: range(5),
        2: (2, 7),
        3: (0,),
        4: (-1, 0, 1),
        5: (0, 1),
        6: (0, 1),
        7: (0, 3),
    }
    steps_by_ensemble = {1: range(60), 2: range(-2, 30), 5: range(1, 20), 6: range(4)}
    curves, actions, holdings = [], [], []
    for ensemble, strategies in strategies_by_ensemble.items():
        account_values = dict.fromkeys(strategies, 3.0 if ensemble == 7 else 100.0)
        for step in steps_by_ensemble.get(ensemble, range(30)):
            day = date(2026, 4, 1) + timedelta(step)
            holdings += [
                (ensemble, step, tic, _maybe_corrupt(rng, 50.0, 0.3))
                for tic in rng.sample(EDGE_CASE_TICKERS, 4)
            ]
            for strategy in strategies:
                # Integer increments make tied scores and tied windows common.
                account_values[strategy] += rng.randint(-2, 2)
                value = (
                    INF
                    if (ensemble, strategy, step) == (4, 1, 21)
                    else account_values[strategy]
                )
                if (ensemble, strategy, step) != (1, 3, 50):
                    curves.append((ensemble, strategy, step, day, value))
                for tic in rng.sample(EDGE_CASE_TICKERS, 0 if ensemble == 3 else 3):
                    action = _maybe_corrupt(rng, rng.randint(-2, 1) / 2, 0.2)
                    actions.append((ensemble, strategy, step, tic, action))
    return {
        "candidate_curves": curves,
        "agent_actions": actions,
        "ensemble_holdings": holdings,
    }


def _make_fills(rng: Random) -> list[tuple]:
    rows = [
        (
            ensemble,
            step,
            tic,
            _maybe_corrupt(rng, rng.choice([50.0, -50.0, 1e5, 5e-5]), 0.2),
        )
        for ensemble in (1, 2, 4, 7, 99)
        for step in rng.sample(range(-2, 62), 12)
        for tic in rng.sample([*EDGE_CASE_TICKERS, "UNKNOWN"], 3)
    ]
    return rows + rng.choices(rows, k=20)


def _make_experiment_files() -> list[tuple]:
    results_csv = "date,account_value\n2026-01-02,100\n2026-01-05,90\n2026-01-06,100\n2026-01-07,95\n"
    progress_csv = "time/total_timesteps,train/loss,train/reward_mean\n10,,1\n20,0.5,2\n10,0.25,4\n30,1,8"
    content_by_path = {
        "p/exp/base/results/results.csv": results_csv,
        "q/exp/base/results/results.csv": results_csv.replace("\n", "\r\n\r\n"),
        "q/exp/Base/results/results.csv": "account_value,account_value\n0,1\n5\n-5,2\n4\n4\n5\n",
        "q/exp/e0/results.csv": results_csv,
        "exp/base/results.csv": ",account_value,date\n0,,2026-02-30\n1,1e2,2026-01-02 09:30:00,x\n",
        "exp/ré glage/results.csv": (
            "\n\ndate,account_value\n2026-1-2,+.5\n,5.\n \n2026-01-02T00, 7\n"
            "2026-01-02 25:00:00,1e999\nx,nan\nx,0x10\nx,1d\nx,1_0\nx,١\n2026-01-09,3\r"
        ),
        "results/results.csv": results_csv,
        "results.csv": results_csv,
        "r/results/results/results.csv": "date, account_value\n2026-01-02,1\n",
        "r/a/results/results.csv": None,
        "r/b/results/results.csv": "\r\n\n",
        "r/c/results/results.csv": "date,account_value",
        "r//results/results.csv": "date,account_value\n2026-01-02,7",
        "r/d/results/Results.csv": results_csv,
        "p/exp/base/results/ppo/progress.csv": progress_csv,
        "p/exp/base/results/ppo_ema/progress.csv": progress_csv.replace(
            "time/total", "total"
        ),
        "q/exp/base/results/ppo/progress.csv": progress_csv.replace("8", "inf"),
        "q/other/results/ppo/progress.csv": (
            "train/value_loss,,train/value_loss,time/total_timesteps\n"
            "1,2,3,10\n-2E-1,2,3,1e3\n3,2,3,1234567890123456789\n4\n5,2,3,007,9\n"
        ),
        "q/none/results/ppo/progress.csv": None,
        "results/ppo/progress.csv": progress_csv,
        "ppo/progress.csv": progress_csv,
        "s//results/PPO/progress.csv": progress_csv,
        "progress.csv": progress_csv,
        "s/plot.png": None,
    }
    return [
        (path, content, datetime(2026, 6, 1))
        for path, content in content_by_path.items()
    ]
