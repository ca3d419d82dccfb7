"""Synthetic CSV dataset for a migration of eight trades, small enough to verify by hand.

Trades 4 and 8 are missing from the target, trade 2 is duplicated with a mismatched amount, and
trade 8 has an unknown commodity.
"""

from __future__ import annotations

import csv
import json
from pathlib import Path

from reconkit.schemas import SCHEMAS

DAY = "2024-01-15"

# Keyed by trade ID: commodity name, commodity code, amount, direction and desk.
TRADE_TERMS = {
    1: ("COPPER", "CU", "10000.00", "BUY", "DESK_A"),
    2: ("ALUMINIUM", "AL", "25000.50", "SELL", "DESK_B"),
    3: ("ZINC", "ZN", "8500.00", "BUY", "DESK_C"),
    4: ("COPPER", "CU", "15000.00", "BUY", "DESK_A"),
    5: ("NICKEL", "NI", "32000.00", "SELL", "DESK_B"),
    6: ("ALUMINIUM", "AL", "5000.00", "BUY", "DESK_B"),
    7: ("ZINC", "ZN", "60000.00", "BUY", "DESK_C"),
    8: ("UNKNOWN", "XX", "9999.00", "BUY", "DESK_A"),
}
# Code, name and lot size.
COMMODITIES = [
    ("CU", "COPPER", 25),
    ("AL", "ALUMINIUM", 20),
    ("ZN", "ZINC", 25),
    ("NI", "NICKEL", 6),
    ("PB", "LEAD", 25),
    ("SN", "TIN", 5),
]
# Trade ID, amount, status and time of each version in the audit history.
VERSIONS = [
    (1, 10000, "NEW", "09:00"),
    (1, 10500, "AMENDED", "11:00"),
    (1, 10500, "CONFIRMED", "14:00"),
    (2, 25000, "NEW", "09:30"),
    (2, 24000, "AMENDED", "10:00"),
    (3, 8500, "NEW", "08:00"),
    (3, 8500, "AMENDED", "08:30"),
    (3, 9000, "AMENDED", "09:00"),
    (3, 9000, "AMENDED", "09:30"),
    (3, 9100, "CONFIRMED", "10:00"),
]
LEGACY_ROWS = [
    (1, "Copper", "10000.00", DAY, "DESK_A"),
    (2, "ALUMINIUM", "25000.50", DAY, "DESK_B"),
    (3, "copper", "N/A", DAY, "DESK_A"),
    (4, "Zinc", "", "2024-01-16", "DESK_C"),
    (5, "NICKEL", "32000.00", "", "DESK_B"),
    (6, "aluminium", "15000.00", "2024-01-16", "DESK_B"),
    (2, "ALUMINIUM", "25000.50", DAY, "DESK_B"),
    (7, "ZINC", "8500.00", "2024-01-16", "DESK_C"),
]
# Keyed by trade ID: counterparty, settlement date, currency and broker ID.
METADATA = {
    1: ("BANK_A", "2024-01-17", "USD", "BRK01"),
    2: ("BANK_B", "2024-01-17", "GBP", "BRK02"),
    3: (None, "2024-01-17", "EUR", "BRK01"),
    4: ("BANK_C", "2024-01-18", "USD", "BRK03"),
}
# Trade ID, amount, status, desk and current-version flag.
HISTORY = [
    (1, "10000.00", "CONFIRMED", "DESK_A", True),
    (2, "25000.50", "CONFIRMED", "DESK_B", True),
    (3, "8500.00", "PENDING", "DESK_C", True),
    (5, "500.00", "PENDING", "DESK_C", False),
]
CHANGES = [
    (2, "26000.00", "CONFIRMED", "DESK_B"),
    (3, "8500.00", "SETTLED", "DESK_C"),
    (4, "15000.00", "CONFIRMED", "DESK_A"),
    (1, "10000.00", "CONFIRMED", "DESK_A"),
]


def write_example(output_dir: Path) -> str:
    tables = {
        "oracle_trades": [_make_trade_row(trade_id) for trade_id in TRADE_TERMS],
        "sqlserver_trades": [
            *(_make_trade_row(trade_id) for trade_id in (1, 3, 5, 6, 7)),
            *(_make_trade_row(2, "25001.50", second) for second in (2, 45)),
        ],
        "commodity_ref": [(*commodity, "USD") for commodity in COMMODITIES],
        "trade_history": [
            _with_trade_ref(*row, f"{DAY} {time}:00") for *row, time in VERSIONS
        ],
        "dirty_trades": LEGACY_ROWS,
        "trades_with_json": [
            _with_trade_ref(i, _make_metadata_json(row), DAY)
            for i, row in METADATA.items()
        ],
        "current_trades": [
            _with_trade_ref(*row, "2024-01-01", None) for row in HISTORY
        ],
        "new_trades": [_with_trade_ref(*row) for row in CHANGES],
    }
    for name, rows in tables.items():
        with (output_dir / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([SCHEMAS[name].names[: len(rows[0])], *rows])
    return str(output_dir)


def _with_trade_ref(trade_id: int, *values) -> tuple:
    return (trade_id, f"TRD-{trade_id:03}", *values)


def _make_trade_row(
    trade_id: int, amount_override: str | None = None, second: int | None = None
) -> tuple:
    commodity, code, amount, *rest = TRADE_TERMS[trade_id]
    terms = (commodity, code, amount_override or amount, *rest)
    return _with_trade_ref(
        trade_id, *terms, DAY, "CONFIRMED", f"{DAY} 06:00:{second or trade_id:02}"
    )


def _make_metadata_json(values: tuple) -> str:
    keys = ["counterparty", "settlement_date", "currency", "broker_id"]
    return json.dumps({key: value for key, value in zip(keys, values) if value})
