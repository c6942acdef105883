"""Generate small versions of all ten tables with frequent edge cases and invalid values.

All data is synthetic, and some documents are deliberately malformed. Keys are skewed: one plan accounts for
a third of the transactions and plan changes, one user for a third of the plans, one transaction for a third
of its change feed, and one name for a third of the users. Timestamps cluster on the jobs' time boundaries.
"""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from random import Random

from nestegg import tables
from nestegg.functions.times import EPOCH
from tests.rows import may

WATERMARK = may(32)
EXPORT_TIMES = [may(-60), may(-20), may(3), may(20, hours=5)]
UIDS = [f"u{i}" for i in range(100)] + ["U1", " u2", "ü😀", "～"]
PLAN_IDS = [f"p{i:03d}" for i in range(150)]
TRANSACTION_IDS = [f"t{i:04d}" for i in range(900)]

FIRST_NAMES = [
    "Ada",
    " ada ",
    "ADÉ",
    "Adé",
    "Adé",
    "o'NEIL-smith 3rd",
    "\tbo bo",
    "A😀a",
    "Aa",
    "",
    "  ",
]
LAST_NAMES = [
    "Obi",
    "Obii",
    "Ob",
    "obe",
    "bi",
    'O"b\\i/',
    "x" * 300,
    "x" * 150 + "y" + "x" * 149,
]
OCCUPATIONS = ["Baker", " baker", "PILOT ", ""]
STATES = ["Velmora", " VELMORA ", "Sé", ""]
EXTRA_FIELDS = {
    "tier": [1, "1", 2, None],
    "verified": [True, False],
    "prefs": [
        {"b": True, "a": [1, None]},
        {"a": [1, None], "b": True},
        {"_id": "kept"},
        {},
    ],
    "tags": [["a", "b"], ["b", "a"], []],
}
EDGE_CASE_TIMESTAMPS = [
    EPOCH,
    datetime(1969, 12, 31, 23, 45, tzinfo=timezone.utc),
    datetime(2019, 12, 31, 23, 59, 59, 999999, timezone.utc),
    datetime(2020, 1, 1, tzinfo=timezone.utc),
    datetime(2023, 6, 30, 12, tzinfo=timezone.utc),
    datetime(2030, 12, 31, 23, tzinfo=timezone.utc),
    datetime(2031, 1, 1, tzinfo=timezone.utc),
    may(-60),
    may(-29),
    WATERMARK - timedelta(days=7),
    WATERMARK - timedelta(microseconds=1),
    WATERMARK,
    WATERMARK + timedelta(microseconds=1),
]


class EdgeCaseGenerator(Random):
    def or_null(self, *values):
        return None if self.random() < 0.08 else self.choice(values)

    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def most_of(self, rows: list) -> list:
        return [row for row in rows if self.random() < 0.9]

    def time(self) -> datetime:
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        day = self.choice([3, 3, 3, 4, 10, self.randint(-130, 60), self.randint(1, 40)])
        minutes = self.choice([0, 0, 1, 2, 30, 60, 61, 121, 1439])
        return may(day, minutes=minutes, microseconds=self.choice([0, 0, 0, 1]))

    def change_times(self) -> dict:
        deleted_at = self.time() if self.random() < 0.15 else None
        return {"updated_at": self.or_null(self.time()), "deleted_at": deleted_at}

    def person(self) -> dict:
        if self.random() < 1 / 3:
            return {
                "firstName": "Ada",
                "lastName": "Obi",
                "occupation": "Baker",
                "state": "Velmora",
            }
        choices = {
            "firstName": FIRST_NAMES,
            "lastName": LAST_NAMES,
            "occupation": OCCUPATIONS,
            "state": STATES,
        }
        fields = {
            name: self.or_null(*values)
            for name, values in choices.items()
            if self.random() < 0.95
        }
        return fields | {
            name: self.choice(values)
            for name, values in EXTRA_FIELDS.items()
            if self.random() < 0.4
        }

    def document(self, doc_id: str, content: dict) -> dict:
        fields = [("_id", doc_id), *content.items()]
        self.shuffle(fields)
        separators = self.choice([(",", ":"), (" , ", " : ")])
        text = json.dumps(
            dict(fields), ensure_ascii=self.random() < 0.5, separators=separators
        )
        malformed_variants = [
            text[:-1],
            text[:20],
            f"{text} x",
            f"[{text}]",
            text.replace('"Uid"', '"uid"'),
            "null",
            "{}",
            "",
        ]
        return {
            "doc_id": doc_id,
            "document": (
                self.choice(malformed_variants) if self.random() < 0.1 else text
            ),
        }

    def revised(self, content: dict) -> dict:
        name, values = self.choice(list(EXTRA_FIELDS.items()))
        rekeyed = {**content, "Uid": self.or_null(self.choice(UIDS), "", 7)}
        return self.choice(
            [
                *[content] * 5,
                {**content, name: self.choice(values)},
                content | self.person(),
                rekeyed,
            ]
        )

    def plan(self, plan_id: str) -> dict:
        start_date = date(2025, 1, 1) + timedelta(
            self.choice([10 * self.randint(0, 16), self.randint(0, 160)])
        )
        return {
            "plan_id": plan_id,
            "product_type": self.or_null(*["fixed"] * 5, "Fixed", "flex"),
            "customer_uid": self.or_null(*[self.skewed(UIDS)] * 12, "", "stranger"),
            "amount": self.or_null(
                *map(Decimal, ["0", "-5", "10", "20", "20.01", "5000"])
            ),
            "frequency": self.or_null(
                "daily", "DAILY", "weekly", "monthly", " daily", "yearly"
            ),
            "start_date": self.or_null(
                *[start_date] * 15, date(2019, 12, 1), date(2031, 2, 1)
            ),
            "end_date": self.or_null(
                start_date + timedelta(self.choice([-3, 0, 2, 3, 7, 10, 10, 90, 4000]))
            ),
            "status": self.or_null(
                "active",
                "Active",
                " active",
                "paused",
                "completed",
                "cancelled",
                "",
                "frozen",
            ),
            "created_at": self.or_null(self.time()),
            **self.change_times(),
        }

    def transaction(self, txn_id: str) -> dict:
        return {
            "txn_id": txn_id,
            "plan_id": self.or_null(
                *[self.skewed(PLAN_IDS)] * 20, "", "nowhere", "P000"
            ),
            "amount": self.or_null(
                *map(
                    Decimal,
                    [*["10"] * 8, "0", "-10", "0.01", "12.34", "9999999999999.99"],
                )
            ),
            "currency": self.or_null(
                "NGN", "NGN", "NGN", "ngn", "USD", "usd", "EUR", " GBP", "", "XXX"
            ),
            "side": self.or_null(
                "buy", "buy", "buy", "BUY", "sell", "Sell", "buy ", "", "hold"
            ),
            "rate": self.or_null(
                *map(
                    Decimal,
                    ["1", "1", "1", "1", "1.10", "1.11", "0", "-1", "99999999.99"],
                )
            ),
            "txn_timestamp": self.or_null(self.time()),
            **self.change_times(),
        }

    def edited(self, row: dict, replacements: dict) -> dict:
        """Return a copy of ``row`` with zero to two random fields taken from ``replacements``."""
        return row | {
            name: replacements[name]
            for name in self.sample(list(replacements), self.choice([0, 0, 1, 2]))
        }

    def loaded(self, rows: list[dict], row_factory, key: str) -> list[dict]:
        """Build a stale raw table from the source ``rows``, excluding updates and transactions after the watermark."""
        versions = [
            self.edited(row, row_factory(row[key])) for row in self.most_of(rows)
        ]
        timestamp_columns = ("updated_at", "txn_timestamp")
        ingested_rows = [
            row
            for row in versions
            if all((row.get(name) or EPOCH) <= WATERMARK for name in timestamp_columns)
        ]
        return [{**row, "extracted_at": self.load_time()} for row in ingested_rows]

    def load_time(self) -> datetime | None:
        return self.or_null(may(-40), may(5, hours=2), may(6), WATERMARK, WATERMARK)

    def feed(
        self, rows: list[dict], row_factory, key: str, n_changes: int
    ) -> list[dict]:
        latest_by_key = {row[key]: row for row in rows}
        changes = []
        for i in range(n_changes):
            changed_key = self.skewed(list(latest_by_key))
            latest_by_key[changed_key] = self.edited(
                latest_by_key[changed_key], row_factory(changed_key)
            )
            changes.append(
                {
                    **latest_by_key[changed_key],
                    "change_id": 3 * i,
                    "captured_at": self.time(),
                }
            )
        changes_with_duplicates = (
            changes + self.choices(changes, k=n_changes // 10) + [changes[5]] * 60
        )
        return self.sample(changes_with_duplicates, len(changes_with_duplicates))


def python_fingerprint(content: dict) -> str:
    fields = {name: value for name, value in content.items() if name != "_id"}
    return hashlib.md5(json.dumps(fields, sort_keys=True).encode()).hexdigest()


@cache
def odd_tables(seed: int = 1) -> dict[tables.Table, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    contents = {
        f"d{i:03d}": {"Uid": uid, **generator.person()}
        for i, uid in enumerate(UIDS + UIDS[:1] * 40)
    }
    users = [
        {
            "uid": content["Uid"],
            "first_name": content.get("firstName"),
            "last_name": content.get("lastName"),
            "occupation": content.get("occupation"),
            "state": content.get("state"),
            "record_hash": generator.or_null(python_fingerprint(content)),
            "extracted_at": generator.load_time(),
            "updated_at": generator.choice([generator.load_time(), None]),
        }
        for content in [
            *list(contents.values())[10 : len(UIDS)],
            contents["d000"],
            {"Uid": ""},
        ]
    ]
    snapshots = []
    for exported_at in EXPORT_TIMES:
        snapshot_rows = [
            generator.document(*item) | {"exported_at": exported_at}
            for item in generator.most_of(list(contents.items()))
        ]
        snapshots += snapshot_rows + generator.choices(snapshot_rows, k=10)
        contents = {
            doc_id: generator.revised(content) for doc_id, content in contents.items()
        }
    plans = list(map(generator.plan, PLAN_IDS))
    transactions = list(map(generator.transaction, TRANSACTION_IDS))
    successful_extraction = {
        "last_extracted_timestamp": WATERMARK,
        "last_extraction_status": "success",
        "records_extracted": 3,
    }
    return {
        tables.USER_DOCUMENTS: [
            generator.document(*item)
            for item in generator.most_of(list(contents.items()))
        ],
        tables.SOURCE_PLANS: [plans[0], *generator.most_of(plans[1:])],
        tables.SOURCE_TRANSACTIONS: generator.most_of(transactions),
        tables.RAW_USERS: users,
        tables.RAW_PLANS: [
            plans[0],
            *generator.loaded(plans[1:], generator.plan, "plan_id"),
        ],
        tables.RAW_TRANSACTIONS: generator.loaded(
            transactions, generator.transaction, "txn_id"
        ),
        tables.CONTROL: [
            {"source_name": "postgres_savingstransaction", **successful_extraction},
            {"source_name": "postgres_savings_plan"},
            {"source_name": "Mongodb_users", **successful_extraction},
        ],
        tables.USER_SNAPSHOTS: snapshots,
        tables.PLAN_CHANGES: generator.feed(plans, generator.plan, "plan_id", 450),
        tables.TRANSACTION_CHANGES: generator.feed(
            transactions[:300], generator.transaction, "txn_id", 700
        ),
    }
