"""Small, low-cardinality input tables with many nulls, ties, duplicates and hot keys.

All names, trade references and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from reconkit.schemas import TRADES

HOT_ID = 7
IDS = [
    -(2**63),
    -70000,
    -17,
    -16,
    -1,
    *range(0, 90),
    4096,
    65535,
    65536,
    2**40,
    2**63 - 1,
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0 0.01 1.00 1.50 -1.50 2.99 3.00 100.10 150.00 50000.00 50000.01".split(),
    ),
    *map(Decimal, "-49999.99 9999999999999999.99 -9999999999999999.99".split()),
]
CODES = [None, "CU", "CU", "cu", "CU ", "AL", "ZN", "NI", "XX", ""]
NAMES = [
    None,
    "",
    "COPPER",
    "Copper",
    " COPPER",
    "RÖSTERZ",
    'ROD, 1"',
    "LINE\nBREAK",
    "\U0001d400",
]
DESKS = [None, "A", "A", "B", "a", "", "Ａ"]
STATUSES = [None, "NEW", "SETTLED", "SETTLED", "settled", ""]
SYSTEMS = ["oracle", "oracle", "sqlserver", "sqlserver", "Oracle"]
DAYS = [
    date(2023, 10, 29) + timedelta(days) for days in (0, 1, 2, 3, 4, 9, 32, 33, 79, 80)
]

# Timestamps around New York's DST gap, its DST overlap, and the cutover.
ANCHORS = [
    datetime(2023, 3, 12, 2),
    datetime(2023, 11, 5, 1),
    datetime(2023, 11, 30, 12),
]
OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (-30, 0, 10, 30, 60, 90, 24 * 60)
    for micros in (0, 0, 1)
]

AMOUNT_TEXTS = [
    None,
    "",
    "  ",
    "N/A",
    "NULL",
    "nan",
    "Infinity",
    "-",
    "1.2.3",
    "12",
    " 12.5 ",
    "+.5",
    "7.",
    "0.005",
    "-0.005",
    "0.0049",
    "2.25E+03",
    "1e2",
    "1e17",
    "1,250.00",
    "12,50",
    "(75.10)",
    "(1,250)",
    "(-3)",
    "\t4",
    "4\n",
    "1_000",
    "0x10",
    "5d",
    "9999999999999999.99",
    "9999999999999999.995",
    "١٢",
]
DATE_TEXTS = [
    None,
    "",
    "   ",
    "\t",
    "2023-10-31",
    " 2023-10-31 ",
    "2023-02-29",
    "2024-02-29",
    "2023-1-5",
    "31/10/2023",
    "10/31/2023",
    "31-OCT-2023",
    "31-oct-2023",
    "31-NOV-2023",
    "01-XYZ-2023",
    "0000-00-00",
    "2023",
    "2023-10-31 10:00:00",
    "unknown",
]
SPELLINGS = [
    *NAMES,
    "COPER",
    "CPOPER",
    "copper\xa0",
    "ROSTERZ",
    "ZIN",
    "Z",
    "TINS",
    "ALUMINUM",
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "12",
    '"text"',
    "see ticket",
    '{"counterparty":"A"',
    '[{"counterparty":"A"}]',
    '{"counterparty":"A"} x',
    '{"counterparty":"A"}{"currency":"B"}',
    "{'counterparty':'A'}",
    '{"counterp\\u0061rty":"A","replaces\\u005fref":"T1"}',
]
JSON_KEYS = [
    "counterparty",
    "currency",
    "settlement_date",
    "broker_id",
    "Counterparty",
    "",
    'é"',
]
JSON_VALUES = [
    None,
    "",
    "A",
    " B",
    "12",
    12,
    1.5,
    True,
    "null",
    'q"\\\n',
    [1, "x"],
    {"currency": "A"},
]
FIELD_TEXTS = {
    "trade_id": [
        "1",
        "+2",
        "-3",
        "007",
        "4000000000",
        "9223372036854775808",
        " 4",
        "1.0",
    ],
    "amount": ["1", "2.5", "-2.50", "2.505", "1e3", "99999999999999999", '"1,000"'],
    "trade_date": ["2023-10-31", "2024-02-29", "2023-02-29", "2023-1-5"],
    "loaded_at": [
        "2023-03-12 02:30:00",
        "2023-10-31 23:59:59",
        "2023-10-31",
        "2023-10-31 24:00:00",
    ],
    "flag": ["true", "FALSE", "True"],
    "other": [
        "x",
        '"a,b"',
        '"say ""hi"""',
        '""',
        " y ",
        "é\\",
        '"open',
        'stray"',
        '"a"b',
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    source_rows = gen.trades(IDS[:-20] + IDS[-4:], 260)
    migrated_rows = [
        gen.migrated(trade)
        for trade in source_rows
        if trade[0] % 4 and gen.random() < 0.7
    ]
    return {
        "oracle_trades": source_rows + gen.near_twins(range(1000, 1040)),
        "sqlserver_trades": [
            *migrated_rows,
            *gen.trades([None, None, *IDS[-24:]], 50),
            *gen.near_twins(range(2000, 2040)),
        ],
        "commodity_ref": [
            ("CU", "COPPER", 4, "USD"),
            ("AL", " aluminium", 0, None),
            ("ZN", "ZINC", None, "EUR"),
            ("NI", None, 2**31 - 1, "USD"),
            ("SN", "TIN", 5, "USD"),
            ("RZ", "RÖSTERZ", 7, "EUR"),
        ],
        "trade_history": gen.rows(400, lambda: (*gen.version(), gen.time())),
        "dirty_trades": gen.rows(400, gen.legacy_row),
        "trades_with_json": gen.rows(250, gen.document_row),
        "current_trades": gen.rows(220, gen.period),
        "new_trades": gen.rows(300, gen.change),
        "positions": gen.rows(250, gen.position),
        "settlements": gen.rows(400, gen.payment),
        "counterparties": gen.rows(150, gen.firm),
        "extract_lines": gen.deliveries(40),
    }


class _DataGenerator(random.Random):
    def rows(self, count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += self.choices(rows[: count // 10], k=count // 5)
        self.shuffle(rows)
        return rows

    def trade_id(self, ids=IDS) -> int:
        return HOT_ID if self.random() < 0.3 else self.choice(ids)

    def ticket(self) -> str | None:
        return self.choice([None, *(f"T{number}" for number in range(60))])

    def day(self) -> date | None:
        return self.choice([None, *DAYS])

    def time(self) -> datetime | None:
        return (
            None if self.random() < 0.1 else self.choice(ANCHORS) + self.choice(OFFSETS)
        )

    def trades(self, ids: list, count: int) -> list[tuple]:
        def make_trade() -> tuple:
            value_pools = [
                [None, "T1", "T2"],
                NAMES,
                CODES,
                AMOUNTS,
                [None, "BUY", "BUY", "SELL", "buy"],
            ]
            values = [self.choice(pool) for pool in (*value_pools, DESKS)]
            return (
                self.trade_id(ids),
                *values,
                self.day(),
                self.choice(STATUSES),
                self.time(),
            )

        return self.rows(count, make_trade)

    def migrated(self, trade: tuple) -> tuple:
        (random_trade,) = self.trades([trade[0]], 1)
        values = [
            new if self.random() < 0.08 else old
            for old, new in zip(trade[1:-1], random_trade[1:])
        ]
        return (trade[0], *values, trade[-1] and trade[-1] + self.choice(OFFSETS))

    def near_twins(self, ids) -> list[tuple]:
        """Generate near-duplicate trades with identical terms and similar amounts."""
        amounts = [
            Decimal(base) + Decimal(step) / 2
            for base in (0, 120)
            for step in range(-9, 10)
        ]
        rows = [
            (i, "T", "ZINC", "ZN", self.choice(amounts), "BUY", self.choice("AB"))
            for i in ids
        ]
        return [(*row, DAYS[0], "NEW", None) for row in rows]

    def version(self, ids=IDS) -> tuple:
        amount = self.choice(AMOUNTS if self.random() < 0.2 else AMOUNTS[:2])
        trade_id = self.trade_id(ids)
        trade_ref = self.choice([None, "T1", "T2"])
        return (trade_id, trade_ref, amount, self.choice(STATUSES[:3]))

    def period(self) -> tuple:
        is_current = self.random() < 0.5
        valid_to = None if is_current and self.random() < 0.8 else self.day()
        return (
            *self.version(),
            self.choice(DESKS),
            is_current,
            self.choice(DAYS),
            valid_to,
        )

    def change(self) -> tuple:
        received_at = datetime(2024, 1, self.randint(8, 11), self.choice([0, 12, 23]))
        return (*self.version([None, None, *IDS]), self.choice(DESKS), received_at)

    def legacy_row(self) -> tuple:
        value_pools = [
            [None, "1", " 1", "?"],
            SPELLINGS,
            AMOUNT_TEXTS,
            DATE_TEXTS,
            DESKS,
        ]
        return tuple(self.choice(pool) for pool in value_pools)

    def document_row(self) -> tuple:
        entries = [(self.choice(JSON_KEYS), self.choice(JSON_VALUES)) for _ in range(5)]
        if self.random() < 0.4:
            entries.append(
                ("replaces_ref", self.choice([self.ticket(), self.ticket(), "lost", 5]))
            )
        text = ",".join(
            f"{json.dumps(key)}: {json.dumps(value)}" for key, value in entries
        )
        text = (
            self.choice(MALFORMED_DOCUMENTS)
            if self.random() < 0.25
            else f" {{{text}}}\r\n"
        )
        return (self.trade_id(), self.ticket(), text, self.day())

    def position(self) -> tuple:
        key = (self.randint(1, 5), self.choice(SYSTEMS), self.choice(CODES[:4]))
        values = (
            self.choice(DESKS),
            self.choice([None, 1, 2**31 - 1]),
            self.choice(AMOUNTS[:3]),
        )
        return (*key, self.choice([None, *DAYS[:3]]), *values)

    def firm_code(self) -> str:
        return f"F{self.randint(0, 45)}"

    def payment(self) -> tuple:
        return (
            self.randint(1, 50),
            self.choice(SYSTEMS),
            self.trade_id([None, *IDS]),
            self.choice([None, "unknown", *[self.firm_code()] * 8]),
            self.choice(AMOUNTS[:5] + AMOUNTS),
            self.choice([None, "USD", "USD", "usd"]),
            self.day(),
        )

    def firm(self) -> tuple:
        name = "".join(self.choices("abÉ1", k=self.randint(2, 4)))
        variants = [
            None,
            "",
            "?.",
            "Métaux",
            " Métaux ",
            "MÉTAUX",
            "M?taux",
            "Mét",
            "Metaux",
        ]
        return (
            self.firm_code(),
            self.choice(SYSTEMS),
            self.choice([name, name + "-\U0001d400", self.choice(variants)]),
            self.choice([None, "XA", "XB", "XC"]),
            self.choice(
                [None, None, None, self.firm_code(), self.firm_code(), "outsider"]
            ),
        )

    def deliveries(self, count: int) -> list[tuple]:
        rows, latest_lines_by_name = [], {}
        for file_id in range(count):
            name = f"file_{self.randint(0, 7)}.csv"
            is_redelivery = name in latest_lines_by_name and self.random() < 0.5
            lines = dict(latest_lines_by_name[name]) if is_redelivery else self.file()
            if self.random() < 0.2:
                last_line_no = max(lines)
                lines[last_line_no + self.randint(0, 1)] = lines.pop(
                    last_line_no
                ).swapcase()
            latest_lines_by_name[name] = lines
            delivered_at = datetime(2024, 1, 1) + timedelta(hours=file_id // 3)
            rows += [(file_id, name, delivered_at, *line) for line in lines.items()]
        self.shuffle(rows)
        return rows

    def file(self) -> dict[int, str]:
        columns = self.choice(
            [
                TRADES.names,
                self.sample(TRADES.names, 10),
                self.choices([*TRADES.names, "AMOUNT", "flag", '"a,b"', ""], k=4),
                self.choice([[""], ['"open'], ["trade_id"]]),
            ]
        )

        def make_field(column: str) -> str:
            values = FIELD_TEXTS.get(column.lower(), FIELD_TEXTS["other"])
            return self.choice(["", *values] if self.random() < 0.15 else values[:2])

        records = [
            ",".join(map(make_field, columns)) for _ in range(self.randint(0, 12))
        ]
        lines = [",".join(columns), *records, *self.sample(["", "cut,off", ","], 1)]
        return dict(list(enumerate(lines, 1))[self.random() < 0.1 :])
