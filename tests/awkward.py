"""Generate a small test dataset covering a wide range of edge cases.

All values, including the malformed CSV lines, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallygate.functions.parsing import MISSING_TOKENS
from tallygate.queries.dataset import TABLES
from tallygate.schemas import (
    ACCOUNTS,
    CHANNELS,
    MONEY,
    STATUSES,
    TEXT,
    TRANSACTIONS,
    Layout,
)

DAYS = [date(2023, 12, 1) + timedelta(days) for days in (0, 30, 31, 62)]
ACCOUNT_IDS = ["A1"] * 8 + ["A1 ", "a1", "Ａ", "😀", *(f"A{n}" for n in range(2, 20))]
CATEGORIES = ["Food", "Food", "food", "Salary", "Fares", "(missing)", "Unweighted"]
MERCHANTS = [
    "Corner Shop",
    "corner\t shop ",
    "Cornre Shop",
    "Café 😀",
    "CAFÉ",
    "Bus",
    "B",
    "Ｂus",
]
REASONS = [
    "negative_amount",
    "future_dated",
    "Future_Dated",
    "a;;b",
    "",
    "(none)",
    None,
]

EDGE_CASE_STRINGS = [
    *(
        " x ",
        "NA ",
        "\t",
        '"',
        '""',
        '"a"',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "#1",
        "é",
        "é",
    ),
    *("a\nb", "a\r\nb", "a\rb", "\n", "x\r", '",\n"', " ", "123-456\n", "0", "000"),
    *(
        char * length
        for char in "x😀"
        for length in (3, 4, 7, 8, 10, 11, 20, 21, 36, 37, 101)
    ),
    'long "text", ' * 2000,
]
EDGE_CASE_AMOUNTS = [
    *(
        "0",
        "-0",
        "-0.004",
        "0.005",
        "-0.005",
        "+7",
        "007.50",
        "0.499",
        "1000000",
        "-1000000.01",
    ),
    *(
        "1000000.000000000000000001",
        "9999999999.994",
        "9999999999.995",
        "-9999999999.995",
    ),
    *("-" + "9" * 20 + "." + "9" * 18, "9" * 21, "0." + "1" * 19),
    *("1.", ".5", "1e3", "12d", "1,250.00", " 5", "5 ", "5\n", "٥", "Infinity", "--1"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-02-01",
        "2024-02-01 00:00:00.000001",
        "2019-02-02",
        "2019-02-01 23:59:59.999999",
    ),
    *(
        "2023-12-01T06:00:00",
        "2023-12-01 06:00:00.1",
        "2018-12-02 06:00:00",
        "2020-02-29",
    ),
    *(
        "2023-10-01 02:30:00",
        "0001-01-01",
        "1500-03-01 01:02:03",
        "9999-12-31 23:59:59",
    ),
    *(
        "0000-01-01",
        "2023-02-29",
        "2023-13-01",
        "2023-1-1",
        "2024",
        "2023-11-20 24:00:00",
    ),
    *(
        "2023-11-20 10:00",
        "2023-11-20 10:00:60",
        "2023-11-20 10:00:00Z",
        "2023-11-20\n",
    ),
    *("2023-11-20 10:00:00.1234567", "2023-11-20 10:00:00+10:00", "20/11/2023"),
]


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


def nullify_nullable_columns(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with nullable fields omitted, so that they are written as null."""
    metadata_columns = {
        "line_id",
        "batch_date",
        "entry_id",
        "fix_id",
        "run_id",
        "run_date",
    }
    required_columns = {
        "stored_transactions": {
            field.name for field in TRANSACTIONS.fields if field.required
        },
        "stored_accounts": {field.name for field in ACCOUNTS.fields if field.required},
        **{
            name: set(TABLES[name].names)
            for name in ("source_lines", "merchant_profiles")
        },
    }
    return {
        table: [
            {
                column: row[column]
                for column in row.keys() & required_columns.get(table, metadata_columns)
            }
            for row in rows
        ]
        for table, rows in tables.items()
    }


class EdgeCaseGenerator(random.Random):
    """Seeded random generator for the edge-case test tables."""

    def tables(self) -> dict[str, list[dict]]:
        stored_transactions = [self.stored_transaction(n) for n in range(600)]
        # Arrival order is deliberately independent of the batch date.
        line_ids = self.sample(range(1, 10**12), 1200)
        fixes = [self.fix(n) for n in range(150)]
        return {
            "stored_transactions": stored_transactions,
            "stored_accounts": list(
                map(self.stored_account, sorted(set(ACCOUNT_IDS))[::2])
            ),
            "transaction_feed": [
                self.feed_transaction(line_id, stored_transactions)
                for line_id in line_ids
            ],
            "account_feed": [
                {
                    **self.account(),
                    "line_id": line_id,
                    "batch_date": self.choice(DAYS[1:] + DAYS[:3]),
                }
                for line_id in line_ids[:70]
            ]
            + [{**self.account(), "line_id": 0, "batch_date": date(2023, 12, 15)}],
            "stored_quarantine": [self.entry(n) for n in range(1, 200)],
            "quarantine_fixes": fixes + fixes[:20],
            "load_runs": [self.run(n) for n in range(1, 60, 2)],
            "source_lines": self.deliveries(),
            "merchant_profiles": self.profiles(),
        }

    def maybe(self, value: object, probability: float = 0.9) -> object:
        return value if self.random() < probability else None

    def moment(self) -> datetime:
        base_time = self.choice(
            [datetime(2023, 6, 30, 23, 59), datetime(2023, 10, 1, 1, 58)]
        )
        seconds = self.choice([0, 30, 60, 60.000001, 120, 180, 1800.5])
        return base_time + timedelta(
            days=self.choice([0, 0, 0, 1, 2, 40]), seconds=seconds
        )

    def spoil(self, row: dict, layout: Layout) -> dict:
        for field in layout.fields:
            edge_cases = {TEXT: EDGE_CASE_STRINGS, MONEY: EDGE_CASE_AMOUNTS}.get(
                field.type, EDGE_CASE_TIMESTAMPS
            )
            if self.random() < (0.03 if field.type == TEXT else 0.12):
                row[field.name] = self.choice(edge_cases)
            elif self.random() < 0.015:
                row[field.name] = self.choice([None, *MISSING_TOKENS])
        return row

    def stored_transaction(self, id_suffix: int) -> dict:
        event_time = self.moment()
        return {
            "transaction_id": self.choice(["S", "s", "😀", "Ｓ"]) + str(id_suffix),
            "account_id": self.choice(ACCOUNT_IDS),
            "bsb": self.choice(["012-345"] * 8 + ["012-345\n", "012345"]),
            "account_number": self.choice(["0001234567"] * 6 + ["1234567", "0", "9"]),
            "transaction_date": event_time,
            "amount": Decimal(
                self.choice(["0", "1", "1", "1", "2.50", "-1", "10000", "10000.01"])
            ),
            "transaction_type": self.choice(
                ["DEBIT", "DEBIT", "CREDIT", "CREDIT", "credit"]
            ),
            "merchant_name": self.maybe(self.choice([*MERCHANTS, ""]), 0.6),
            "merchant_category": self.maybe(self.choice(CATEGORIES)),
            "merchant_state": self.choice(["NSW", "NT", "nsw", "NA", "", None]),
            "description": self.maybe(self.choice([*EDGE_CASE_STRINGS, "", "NA"])),
            "balance_after": self.maybe(Decimal(self.randrange(-12, 12))),
            "channel": self.maybe(self.choice([*CHANNELS, "atm"])),
            "status": self.maybe(self.choice([*STATUSES, "pending"])),
            "loaded_at": self.maybe(
                event_time + timedelta(hours=self.choice([-1, 0, 24, 48]))
            ),
        }

    def stored_account(self, account_id: str) -> dict:
        return {
            "account_id": account_id,
            "customer_id": f"CUS{self.randrange(300):08d}",
            "bsb": self.choice(["012-345", "12345", f"{self.randrange(99)}"]),
            "account_number": self.choice(["0001234567", "000", *map(str, range(20))]),
            "account_type": self.choice(["SAVINGS", "OFFSET"]),
            "open_date": self.choice([date(2021, 3, 4), date(2023, 10, 1)]),
            "balance": Decimal(self.choice(["-5", "0", "3.50"])),
            "credit_limit": self.maybe(Decimal(self.choice(["2", "10000"])), 0.5),
            "loaded_at": self.choice(
                [None, datetime(2023, 11, 9), datetime(2024, 2, 1)]
            ),
        }

    def account(self) -> dict:
        stored_row = self.stored_account(self.choice(ACCOUNT_IDS))
        return self.spoil(stringify_row(stored_row, ACCOUNTS), ACCOUNTS)

    def transaction(self, batch_date: date) -> dict:
        row = stringify_row(self.stored_transaction(self.randrange(1200)), TRANSACTIONS)
        event_time = datetime.combine(batch_date, datetime.min.time()) - timedelta(
            hours=self.randrange(900)
        )
        row["transaction_date"] = (
            str(event_time) if self.random() < 0.85 else row["transaction_date"]
        )
        row["bsb"] = self.choice(["012-345", "999-000"])
        if self.random() < 0.4:
            row["transaction_id"] = self.choice(
                ["HOT", "HOT", "HOT ", f"R{self.randrange(40)}"]
            )
        return self.spoil(row, TRANSACTIONS)

    def feed_transaction(self, line_id: int, stored_transactions: list[dict]) -> dict:
        batch_date = self.choice(DAYS)
        row = self.transaction(batch_date)
        if self.random() < 0.15:
            row = self.spoil(
                stringify_row(self.choice(stored_transactions[:60]), TRANSACTIONS),
                TRANSACTIONS,
            )
            row["status"] = self.choice([row["status"], *STATUSES])
        return {**row, "line_id": line_id, "batch_date": batch_date}

    def entry(self, entry_id: int) -> dict:
        return {
            **self.transaction(DAYS[0]),
            "entry_id": entry_id,
            "failure_reasons": self.maybe(self.choices(REASONS, k=self.randrange(4))),
            "quarantined_at": self.maybe(self.moment()),
            "dag_run_id": self.maybe(
                self.choice(["first", "second", "manual__2024-02-01"])
            ),
        }

    def fix(self, fix_id: int) -> dict:
        column = self.choice(TRANSACTIONS.names)
        return {
            "fix_id": fix_id,
            "entry_id": self.choice([1, self.randrange(220)]),
            "column_name": self.choice(
                [column] * 6 + [column.upper(), "entry_id", None]
            ),
            "new_value": self.maybe(self.transaction(DAYS[0])[column]),
        }

    def run(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "dag_id": self.maybe("daily_ingest"),
            "run_date": self.moment().date(),
            "rows_ingested": self.maybe(self.randrange(2)),
            "rows_rejected": self.maybe(self.randrange(2)),
            "status": self.choice(["SUCCESS", "FAILED", "FAILED", "success", None]),
            "started_at": self.maybe(self.moment()),
            "completed_at": self.maybe(self.moment()),
        }

    def deliveries(self) -> list[dict]:
        header_builders = {
            "plain": lambda names: names,
            "001": lambda names: self.sample(names, len(names)),
            "é/😀 +%41=": lambda names: ['ex"tra', *names, names[0], "", 'ex"tra'],
            "_short": lambda names: names[:-1],
            "": lambda names: [*names[:-1], names[-1].upper()],
        }
        files = {
            (delivery, layout.file_name): self.csv_file(
                layout, build_header(layout.names)
            )
            for delivery, build_header in header_builders.items()
            for layout in (TRANSACTIONS, ACCOUNTS)
        }
        files["lone", "transactions.csv"] = self.csv_file(
            TRANSACTIONS, TRANSACTIONS.names
        )
        files["broken", "transactions.csv"] = [
            '"' + ",".join(TRANSACTIONS.names),
            "a,b",
        ]
        files["broken", "accounts.csv"] = [",".join(ACCOUNTS.names)]
        files["blank", "accounts.csv"] = ["", "x", "x,y"]
        files["other", "Accounts.csv"] = ["a,b", "1,2"]
        interleaved_keys = [
            file_key for file_key, lines in files.items() for _ in lines
        ]
        self.shuffle(interleaved_keys)
        return [
            {
                "line_id": line_id,
                "delivery": file_key[0],
                "file_name": file_key[1],
                "line": files[file_key].pop(0),
            }
            for line_id, file_key in enumerate(interleaved_keys, start=1)
        ]

    def csv_file(self, layout: Layout, header: list[str]) -> list[str]:
        def format_csv_line(values: list[str | None]) -> str:
            fields = [value or "" for value in values]
            return ",".join(
                (
                    '"{}"'.format(field.replace('"', '""'))
                    if set(field) & set('",\r\n') or self.random() < 0.02
                    else field
                )
                for field in fields
            )

        lines = [format_csv_line(header)]
        for _ in range(60):
            row = (
                self.transaction(DAYS[1]) if layout is TRANSACTIONS else self.account()
            )
            valid_line = format_csv_line([row.get(name, "x") for name in header])
            malformed_lines = [
                "",
                " ",
                lines[0],
                valid_line[:40],
                valid_line + ",",
                valid_line + "\r",
                f'a"{valid_line}',
            ]
            lines.append(
                valid_line
                if self.random() < 0.8
                else self.choice([*malformed_lines, f'"a"b{valid_line}'])
            )
        return lines

    def profiles(self) -> list[dict]:
        rows = [
            (
                "Food",
                6,
                30.0,
                10.0,
                ["Corner Shop", "CORNER SHOP", "Café", None],
                ["EFTPOS"],
            ),
            ("Salary", 1, 3000.0, 0.0, ["Corner Shop"], ["ONLINE", "BPAY"]),
            ("Fares", 3, 0.1, 1.0, ["Bus", "Bis"], ["EFTPOS"]),
            ("Unweighted", 0, 5.0, 1.0, ["Nobody"], ["ATM"]),
            ("Unlisted", 2, 5.0, 1.0, [], ["ATM"]),
        ]
        return [
            dict(zip(TABLES["merchant_profiles"].names, row, strict=True))
            for row in rows
        ]


def stringify_row(row: dict, layout: Layout) -> dict:
    return {
        name: None if row[name] is None else str(row[name]) for name in layout.names
    }
