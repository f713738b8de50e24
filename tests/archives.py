"""Builders for small test archives. All names, IDs and malformed strings are synthetic."""

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tellerlake.model import codes
from tellerlake.model.feeds import FEEDS, GATEWAY_PAYMENTS
from tellerlake.sources import archive
from tellerlake.sources.frames import to_arrow_table
from tellerlake.sources.logs import FileLog, RunLog

Rows = list[dict[str, object]]

SCHEMAS = {
    **{f"raw_{feed.name}": feed.drops_schema for feed in FEEDS},
    "gateway_payments": GATEWAY_PAYMENTS.drops_schema,
    "txn_reviews": archive.REVIEWS_SCHEMA,
    "legacy_customer_history": archive.LEGACY_CUSTOMER_HISTORY_SCHEMA,
    "landing_files": archive.LANDING_LISTING_SCHEMA,
    "file_status_events": FileLog.schema,
    "run_log_events": RunLog.schema,
    "layer_control": archive.LAYER_CONTROL_SCHEMA,
}

# Drop dates on and around every date that a job special-cases, plus dates before and after the usual period.
DROP_DATES = [
    date.fromisoformat(day)
    for day in (
        "2025-11-10 2025-11-20 2025-12-31 2026-01-31 2026-03-31 2026-04-01 2026-04-02 2026-05-18 2026-05-19 "
        "2026-05-31 2026-06-01 2026-06-15 2026-06-16 2026-06-17 2026-06-18 2026-06-19 2026-06-25"
    ).split()
]
DATE_TEXTS = (
    "20251130 2025-12-01 20260131 20260418 20260419 20260519 20260520 2026-05-20 20260531 20260615 20260616 "
    "20260617 20260617 20260618 20260618 2026-06-18 20260619 20270105 15000301"
).split()
BAD_DATE_TEXTS = [
    None,
    "",
    " 20260618",
    "20260618\n",
    "20260231",
    "2026-6-18",
    "2026-0618",
    "00000101",
    "２０２６０６１８",
]
BAD_TIME_TEXTS = [
    None,
    "",
    "2026-06-18 24:00:00",
    "2026-06-18 10:00:60",
    "2026-06-18T10:00:00",
    "2026-06-18 10:00:S%",
]
AMOUNTS = [
    12.5,
    1.005,
    2.675,
    25000.0,
    25000.01,
    40000.0,
    50000.0,
    50000.004,
    50000.005,
    60000.0,
    99999.995,
    2e5,
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.004,
    -1.005,
    -70000.0,
    9e15,
    1e16,
    1e18,
    float("nan"),
    float("inf"),
    5e-324,
]
ACCOUNTS = [f"ACC{number:09d}" for number in range(1, 13)]
EDGE_CASE_ACCOUNTS = [
    None,
    "",
    "acc2",
    " ACC03 ",
    "ACC000",
    "ACC0012345678901",
    "ACC1\n",
    "EXT-1",
    "a,b",
    "Ａ",
    "\U0001f600",
]
CUSTOMERS = [f"CUST{number:09d}" for number in range(1, 10)] + [
    "",
    "a,b",
    "Ａ",
    "\U0001f600",
]
LOG_TIMES = [
    *"20260605_235959 20260606_000000 20260606_000130 20260606_101010 20260606_250000 None".split(),
    None,
]


def write_archive(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write the given tables as a Parquet archive. Omitted tables are empty and missing columns are null."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate tables with low-cardinality IDs, nulls, ties, duplicates, boundary values and a hot key each."""
    rng = random.Random(seed)
    tables = {
        **_generate_feeds(rng),
        **_generate_reviews_and_history(rng),
        **_generate_logs(rng),
    }

    def make_payment() -> dict:
        transaction = rng.choice(tables["raw_transactions"])
        return transaction | {
            "is_instant": rng.choice([True, False, None]),
            "settled_on": rng.choice([None, DROP_DATES[0]]),
        }

    return tables | {
        "gateway_payments": _generate_deliveries(
            rng, [{"payment_id": n} for n in range(-20, 300)], make_payment, 3
        )
    }


def _sample_value(
    rng: random.Random,
    typical_values: Sequence,
    edge_cases: Sequence = (None, "", "other"),
) -> object:
    return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)


def _generate_deliveries(
    rng: random.Random, keys: Rows, make_attributes: Callable[[], dict], max_drops: int
) -> Rows:
    """Generate rows for each key across random drops, including unchanged, reverted and duplicate records."""
    rows = []
    for key in keys:
        base = make_attributes()
        versions = [
            base,
            base,
            make_attributes(),
            base | dict([rng.choice(list(make_attributes().items()))]),
        ]
        for drop_date in rng.sample(DROP_DATES, rng.randint(1, max_drops)):
            rows += [
                {**key, **rng.choice(versions), "drop_date": drop_date}
            ] * rng.choice([1, 1, 1, 3])
    rows += rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_feeds(rng: random.Random) -> dict[str, Rows]:
    def sample_date_string() -> object:
        return _sample_value(rng, DATE_TEXTS, BAD_DATE_TEXTS)

    def make_transaction() -> dict:
        offset = timedelta(
            hours=12 * rng.randrange(32),
            seconds=rng.choice([0, 0, 0, 1, 1799, 1800, 3600]),
        )
        return {
            "transaction_date": sample_date_string(),
            "transaction_timestamp": _sample_value(
                rng, [str(datetime(2026, 6, 1) + offset)], BAD_TIME_TEXTS
            ),
            "account_from": _sample_value(
                rng, ACCOUNTS[:1] * 6 + ACCOUNTS, EDGE_CASE_ACCOUNTS
            ),
            "account_to": _sample_value(rng, ACCOUNTS, EDGE_CASE_ACCOUNTS),
            "amount": _sample_value(rng, AMOUNTS, EDGE_CASE_AMOUNTS),
            "currency": _sample_value(rng, codes.TRANSACTION_CURRENCIES),
            "transaction_type": _sample_value(rng, codes.TRANSACTION_TYPES),
            "description": _sample_value(
                rng, ["Rent", 'a,"b"\nc'], [None, "", "\U0001f600" * 500, "é" * 501]
            ),
            "channel": _sample_value(rng, codes.CHANNELS),
        }

    def make_customer() -> dict:
        nationality, occupation = rng.choice(
            [("US", None), (None, "US"), ("US", "Clerk"), ("us", ""), (None, None)]
        )
        return {
            "full_name": _sample_value(
                rng, ["Ada, Zed"], [None, "", "Absent", "x" * 501]
            ),
            "date_of_birth": _sample_value(
                rng, [date(1980, 2, 29)], [None, date(2050, 1, 1)]
            ),
            "nationality": nationality,
            "occupation": occupation,
            "risk_score": _sample_value(
                rng, [39, 40, 59, 60, 79, 80, 80], [None, -1, 0, 999, 1000, 2**40]
            ),
            "record_date": _sample_value(rng, ["20260618"], BAD_DATE_TEXTS),
        }

    def make_account() -> dict:
        return {
            "account_type": _sample_value(rng, codes.ACCOUNT_TYPES[:2]),
            "currency": _sample_value(rng, codes.ACCOUNT_CURRENCIES[:2]),
            "open_date": rng.choice([date(2020, 1, 1), None]),
            "status": _sample_value(rng, codes.ACCOUNT_STATUSES, [None, "closed"]),
            "balance": rng.choice(AMOUNTS + EDGE_CASE_AMOUNTS),
            "record_date": sample_date_string(),
        }

    def make_relationship_factory(
        relationship_types: Sequence[str],
    ) -> Callable[[], dict]:
        return lambda: {
            "relationship_type": _sample_value(rng, relationship_types),
            "start_date": sample_date_string(),
        }

    chain = [f"LINK{number:02d}" for number in rng.sample(range(12), 12)]
    pairs = {(rng.choice(CUSTOMERS), rng.choice(CUSTOMERS)) for _ in range(8)} | {
        ("ALONE", "ALONE")
    }
    pairs = [
        {"customer_id1": id1, "customer_id2": id2}
        for id1, id2 in sorted(pairs) + list(zip(chain, chain[1:]))
    ]
    links = {
        (rng.choice(ACCOUNTS[:10] + ["", "a,b"]), rng.choice(CUSTOMERS + ["UNKNOWN"]))
        for _ in range(24)
    }
    links = [
        {"account_id": account_id, "customer_id": customer_id}
        for account_id, customer_id in sorted(links)
    ]
    shifted_column_rows = [
        {
            "customer_id": chain[0],
            "nationality": "US",
            "risk_score": 90,
            "drop_date": DROP_DATES[1],
        },
        {
            "customer_id": chain[0],
            "occupation": "US",
            "risk_score": 90,
            "drop_date": DROP_DATES[2],
        },
        {"customer_id": chain[-1], "drop_date": DROP_DATES[2]},
    ]
    return {
        "raw_transactions": _generate_deliveries(
            rng, [{"transaction_id": f"TX{n}"} for n in range(900)], make_transaction, 3
        ),
        "raw_customers": _generate_deliveries(
            rng, [{"customer_id": name} for name in CUSTOMERS], make_customer, 12
        )
        + shifted_column_rows,
        "raw_accounts": _generate_deliveries(
            rng,
            [{"account_id": name} for name in ACCOUNTS[:11] + [""]],
            make_account,
            14,
        ),
        "raw_account_customer": _generate_deliveries(
            rng, links, make_relationship_factory(codes.ACCOUNT_ROLES), 10
        ),
        # Generate deliveries twice per pair so that some records conflict within a drop.
        "raw_customer_customer": _generate_deliveries(
            rng, pairs * 2, make_relationship_factory(codes.CUSTOMER_RELATIONSHIPS), 8
        ),
    }


def _generate_reviews_and_history(rng: random.Random) -> dict[str, Rows]:
    def sample_validity_date() -> object:
        return _sample_value(
            rng,
            [date(2025, 1, day) for day in range(1, 12)],
            [None, date(9999, 12, 31)],
        )

    reviews = [
        {
            "review_id": review_id,
            "transaction_id": f"TX{rng.choice([0, rng.randrange(920), rng.randrange(40)])}",
            "reviewed_at": datetime(2026, 6, 1, rng.randrange(3), tzinfo=timezone.utc),
            "status": rng.choice(["In Review", "Escalated", "Dismissed", "", None]),
            "is_suspicious_flag": rng.choice([0, 0, 0, 1, 2, None]),
        }
        for review_id in rng.sample(range(-50, 250), 300)
    ]
    history = [
        {
            "customer_id": f"C{rng.choice([0, rng.randrange(60), rng.randrange(60)])}",
            "nationality": rng.choice(["US", "", None]),
            "occupation": rng.choice(["US", None]),
            "risk_score": rng.choice([10, None]),
            "rec_start": sample_validity_date(),
            "rec_end": sample_validity_date(),
            "is_active": rng.random() < 0.4,
        }
        for _ in range(240)
    ]
    return {"txn_reviews": reviews, "legacy_customer_history": history + history[:20]}


def _generate_logs(rng: random.Random) -> dict[str, Rows]:
    def make_filename() -> str:
        table = rng.choice(
            [
                "accounts",
                "accounts",
                "customer_customer",
                "b1_x_20260101",
                "a\nb",
                " ",
                "",
            ]
        )
        date_suffix = _sample_value(
            rng,
            [f"202606{day:02d}" for day in range(3, 21)],
            ["20260631", "2026061", "20250101"],
        )
        return f"{table}_{date_suffix}" + _sample_value(
            rng, [".parquet"], [".PARQUET", ".parquet\n", ".csv", "xparquet"]
        )

    filenames = (make_filename() for _ in range(150))
    locations = {
        (name, _sample_value(rng, [name[-16:-8]], ["20260610", "incoming"]))
        for name in filenames
    }
    locations |= {
        ("old_20240101.parquet", "20240101"),
        ("new_20260618.parquet", "2026-06-18"),
    }
    listing = [
        {
            "file_path": f"landing/{folder}/{name}",
            "folder": folder,
            "filename": name,
            "size_bytes": _sample_value(rng, [100], [0, -1]),
            "modified_at": datetime(2026, 6, 19, tzinfo=timezone.utc),
        }
        for name, folder in sorted(locations)
    ]
    file_events = [
        {
            "event_id": event_id,
            "event_type": rng.choice(
                ["insert", "INSERT", "update", "Update", "delete", " insert"]
            ),
            "run_id": rng.choice(["r1", "r2"]),
            "event_time": rng.choice(LOG_TIMES),
            "filename": rng.choice(
                ["customers_20260618.parquet", make_filename(), make_filename()]
            ),
            "status": rng.choice(
                ["success", "success", "failed", "Success", "None", None]
            ),
        }
        for event_id in rng.sample(range(-100, 400), 500)
    ]
    run_events = [
        {
            "event_id": event_id,
            "event_type": rng.choice(["start", "START", "end", "End", "retry", "None"]),
            "run_id": _sample_value(rng, ["r1", "r2"], ["", "NULL"]),
            "event_time": rng.choice(LOG_TIMES),
            "schema_name": _sample_value(rng, ["bronze", "silver"], ["None"]),
            "object_name": _sample_value(
                rng,
                ["accounts", "silver.accounts"],
                ["silver.", "a.b.c", "b.c", "silver.NULL", ""],
            ),
            "start_date": _sample_value(
                rng, ["20260618"], ["2026-06-18", "NULL", None]
            ),
            "end_date": _sample_value(rng, ["20260618"], ["None", "null"]),
            "filename": rng.choice(["", "NULL", None]),
            "inserted_records": rng.choice(
                ["5", "007", "-1", "+3", " 4", "1.0", "9" * 20, "NULL", None]
            ),
            "updated_records": rng.choice(["0", "-0", "-", ""]),
            "comments": rng.choice(["success", "failed", "SUCCESS", "NULL", None]),
        }
        for event_id in rng.sample(range(-100, 400), 500)
    ]
    watermarks = [
        ("bronze", "20260616"),
        ("bronze", "2026-06-17"),
        ("bronze", "2026-6-1"),
        ("silver", "2026-06-17"),
    ]
    return {
        "landing_files": listing,
        "file_status_events": file_events,
        "run_log_events": run_events,
        "layer_control": [
            {"layer_name": layer, "run_date": run_date}
            for layer, run_date in watermarks + [("silver", None)]
        ],
    }
