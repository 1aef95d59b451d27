"""Generate a random snapshot of dirty data that satisfies only the key constraints.

All names, addresses, passwords and texts are synthetic test data.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from fallow.sources import schemas
from tests.support.tables import utc

BUCKET_NAME_PREFIX = "Purge Eligible - "
SHORTNAMES = [
    "ROCKVL",
    "ROCKVL ",
    "rockvl",
    "O'NEIL",
    "A\\B'\\",
    'THE "HUT", too',
    "two\nlines');\r\nSELECT 1;",
    "Ö_50%📚$1",
    "",
    None,
    "TWIN",
    "TWIN",
]
EMAILS = [
    "ann@example.org",
    " ANN@Example.org ",
    "k@example.org",
    "K@example.org",
    "@",
    "none",
    "a@b.",
]
WORDS = [
    *EMAILS,
    "xann@example.org",
    "ann@example.org...",
    "<K@EXAMPLE.ORG>",
    "é@",
    "\n",
    "..",
    "x" * 500,
]
BOUNDARY_TIMESTAMPS = [
    utc(text) + timedelta(microseconds=offset)
    for text in (
        "2016-02-29 12:00",
        "2019-02-28 12:00",
        "2020-02-28 12:00",
        "2021-01-01",
        "1970-01-01",
    )
    for offset in (-1, 0, 1)
]
ACCOUNT_IDS = [*range(1, 400), 0, -5, 2**40, 1916108]


def generate_messy_tables(seed):
    return _MessyTableGenerator(seed).tables()


class _MessyTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def account(self):
        return 3 if self.chance(0.3) else self.pick([*ACCOUNT_IDS, 9001, 9002])

    def moment(self):
        if self.chance(0.2):
            return self.pick([*BOUNDARY_TIMESTAMPS, utc("2026-06-30 23:30")])
        return utc("2008-01-01") + timedelta(days=5900 * self.random.random() ** 2)

    def value(self, column, dtype):
        if column in schemas.ACCOUNT_COLUMNS:
            return self.account()
        choices = {
            "timestamp": [self.moment()],
            "date": [
                date(self.pick([1950, 1987]), self.pick([1, 6]), self.pick([1, 30]))
            ],
            "boolean": [True, False],
            "string": ["", " padded ", "Zoë"],
            "decimal(12,2)": [Decimal("12.50")],
        }
        return self.pick(choices.get(dtype, [1, 2, 3]))

    def row(self, table, **overrides):
        """Generate a random row with overrides. Any non-key value, even an override, may be nulled."""
        columns = schemas.COLUMNS[table].items()
        row = {
            name: overrides[name] if name in overrides else self.value(name, dtype)
            for name, dtype in columns
        }
        key_columns = ("id", "event_id", "source_table")
        return {
            name: v if name in key_columns or self.chance(0.95) else None
            for name, v in row.items()
        }

    def tables(self):
        buckets = self.buckets()
        items = self.items(buckets)
        return {
            schemas.UNITS: self.units(),
            schemas.GROUPS: self.groups(),
            schemas.ACCOUNTS: [
                self.account_row(account_id) for account_id in ACCOUNT_IDS
            ],
            schemas.ADDRESSES: [
                self.address(address_id) for address_id in range(1, 500)
            ],
            schemas.COPIES: [
                self.row(
                    schemas.COPIES, id=copy_id, status=3 if copy_id % 15 == 0 else 0
                )
                for copy_id in range(60)
            ],
            schemas.LOANS: [
                self.row(
                    schemas.LOANS,
                    id=2**33 + offset,
                    target_copy=self.random.randrange(64),
                )
                for offset in range(900)
            ],
            schemas.HOLDS: [
                self.row(schemas.HOLDS, id=hold_id) for hold_id in range(250)
            ],
            schemas.BILLS: [
                self.row(
                    schemas.BILLS,
                    id=2**62 - offset,
                    xact_finish=self.pick([None, self.moment()]),
                )
                for offset in range(160)
            ],
            schemas.BUCKETS: buckets,
            schemas.ITEMS: items,
            schemas.EVENTS: self.events(items),
            schemas.LINKED: self.linked(),
        }

    def units(self):
        """Generate a unit hierarchy with a deep chain, a second root, an orphan and two cycles."""
        parents = {unit_id: unit_id - 1 or None for unit_id in range(1, 26)}
        parents |= {
            30: None,
            31: 30,
            32: 99,
            33: 32,
            34: 35,
            35: 36,
            36: 34,
            37: 36,
            38: 38,
        }
        return [
            {
                "id": unit_id,
                "parent_ou": parent,
                "shortname": SHORTNAMES[unit_id % len(SHORTNAMES)],
                "name": self.pick([None, "Ash", "ash", "Éire", "Ａ", "📚"]),
            }
            for unit_id, parent in parents.items()
        ]

    def groups(self):
        """Generate a group hierarchy in which the borrower group is part of a cycle."""
        parents = {1: None, 2: 12, 3: 1, 10: 2, 11: 2, 12: 10, 13: 12, 20: 77, 21: 21}
        return [
            {"id": group_id, "parent": parent} for group_id, parent in parents.items()
        ]

    def account_row(self, account_id):
        name = self.pick(
            [f"{account_id}-PURGED-2019", "PURGED", "purged", *["plain"] * 17]
        )
        address_id = account_id % 1000
        next_address_id = account_id % 1000 + 1
        return self.row(
            schemas.ACCOUNTS,
            id=account_id,
            usrname=name,
            first_given_name=name,
            email=self.pick(EMAILS),
            profile=self.pick([10, 11] * 10 + [1, 2, 3, 3, 12, 13, 20, 21, 55]),
            home_ou=self.random.randrange(40),
            deleted=self.chance(0.9),
            mailing_address=self.pick([address_id] * 6 + [None, None, None, 4]),
            billing_address=self.pick(
                [address_id, address_id, address_id, None, None, None, next_address_id]
            ),
        )

    def address(self, address_id):
        replaces = self.pick(
            [None] * 8 + [address_id - 1] * 3 + [address_id, self.random.randrange(520)]
        )
        if address_id > 440:
            replaces = address_id - 1
        owner = address_id if self.chance(0.85) else self.account()
        return self.row(schemas.ADDRESSES, id=address_id, usr=owner, replaces=replaces)

    def buckets(self):
        rows = []
        for bucket_id in range(670, 720):
            library_id = self.random.randrange(40)
            campaign_name = BUCKET_NAME_PREFIX + (
                SHORTNAMES[library_id % len(SHORTNAMES)] or ""
            )
            name = self.pick(
                [campaign_name] * 8
                + [
                    BUCKET_NAME_PREFIX.strip(),
                    BUCKET_NAME_PREFIX.lower(),
                    "Gifts",
                    "Gifts (3)",
                ]
            )
            owner = self.pick([1916108, 1916108, 1, self.account()])
            rows.append(
                self.row(
                    schemas.BUCKETS,
                    id=bucket_id,
                    owning_lib=library_id,
                    owner=owner,
                    name=name,
                )
            )
        return rows

    def items(self, buckets):
        bucket_ids = [bucket["id"] for bucket in buckets] + [692] * 20 + [720]
        rows = [
            self.row(schemas.ITEMS, bucket=self.pick(bucket_ids)) for _ in range(600)
        ]
        return (
            rows
            + rows[:40]
            + [{"bucket": bucket_id, "target_user": 1} for bucket_id in bucket_ids[:6]]
        )

    def events(self, items):
        rows = []
        for event_id in range(700):
            item = (
                self.pick(items[:150])
                if self.chance(0.8)
                else {"bucket": self.random.randrange(670, 724)}
            )
            event_time = utc("2024-02-01") + timedelta(
                hours=12 * self.random.randint(-4, 3)
            )
            change_type = self.pick(["add", "remove"] * 8 + ["REMOVE", " add", ""])
            rows.append(
                self.row(
                    schemas.EVENTS,
                    event_id=event_id,
                    change_type=change_type,
                    event_time=event_time,
                    **item,
                )
            )
        rows += self.random.sample(rows, 80) + rows[:1] * 200
        self.random.shuffle(rows)
        return rows

    def linked(self):
        sources = {
            **schemas.LINKED_SOURCES,
            "unheard_of": ("usr", "owner", "name", "notes"),
        }
        rows = []
        for source, columns in sources.items():
            for row_id in range(
                2,
                40 if {"name", "message", "notes", "address_id"} & set(columns) else 12,
            ):
                row = self.row(
                    schemas.LINKED,
                    id=row_id,
                    source_table=source,
                    owner=self.pick([1, self.account()]),
                    address_id=self.account(),
                    name=self.pick(
                        [
                            "Gifts",
                            "Gifts",
                            "Gifts ",
                            "",
                            "Gifts (3)" + " " * self.pick([0, 1, 3, 4]),
                        ]
                    ),
                    message=self.pick([" ", ","]).join(self.random.choices(WORDS, k=4)),
                    notes="".join(self.random.choices(WORDS, k=2)),
                )
                # Occasionally populate columns that are not in the source table's schema.
                source_columns = ("id", "source_table", *columns)
                rows.append(
                    {
                        name: v if name in source_columns or self.chance(0.04) else None
                        for name, v in row.items()
                    }
                )
        return rows
