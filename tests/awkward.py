"""Small synthetic input tables that exercise edge cases.

Covers hot keys, heavily duplicated rows, nulls, malformed text, ties, fractional seconds,
timestamps in the test time zone's DST gap, and time gaps at and around every boundary.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from peerwatch.sources.schemas import PAYMENT_FIELDS
from tests.builders import merchant, payment, user

LAST_TIME = datetime(2026, 3, 20, 0, 5)
# DST gap: clocks in New York skip from 02:00 to 03:00 on this date.
SKIPPED_TIME = datetime(2026, 3, 8, 2, 30)

_CITIES = (
    ["Alton"] * 8
    + ["Brim"] * 3
    + ["alton", "Alton ", "", "NA", None, 'Flat "2",\r\nRow\\ 1']
)
_CITIES += ["Caf\N{LATIN SMALL LETTER E WITH ACUTE}", "Cafe\N{COMBINING ACUTE ACCENT}"]
_STATUSES = (
    ["approved"] * 9 + ["declined"] * 4 + ["pending", "APPROVED", "approved ", None]
)
_AMOUNTS = ["10", "10", "10.01", "0", "-5.55", "0.03", "999999.99", None]
_MICROSECOND = timedelta(microseconds=1)
_GAP_BOUNDARIES = [timedelta(seconds=seconds) for seconds in (0, 60, 1800, 3600, 86400)]
_GAPS = [
    gap + offset
    for gap in _GAP_BOUNDARIES
    for offset in (-_MICROSECOND, timedelta(), timedelta(), _MICROSECOND)
]
_USER_IDS = [f"u{i}" for i in range(36)]
_USER_IDS += ["both", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
_MERCHANT_IDS = [f"m{i}" for i in range(26)] + ["both", "#hash"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    payments = _payments(rng)
    labels = [
        ("user", "u0"),
        ("user", "u0"),
        ("user", "u3"),
        ("user", "both"),
        ("user", "nobody"),
    ]
    labels += [
        ("User", "u4"),
        ("merchant", "m0"),
        ("merchant", "m2"),
        ("merchant", "m5"),
    ]
    return {
        "card_transactions": payments,
        "card_users": [_random_user(rng, user_id) for user_id in [*_USER_IDS, "idle"]],
        "merchants": [
            _random_merchant(rng, merchant_id)
            for merchant_id in [*_MERCHANT_IDS, "idle"]
        ],
        "injected_cases": [
            {"object_type": kind, "object_id": obj_id} for kind, obj_id in labels
        ],
        "tx_corrections": _random_corrections(rng, payments),
        "user_updates": _random_updates(rng, payments),
        "tx_csv_lines": _lines(rng),
    }


def _random_profile(rng: random.Random) -> dict:
    return {
        "city": rng.choice(_CITIES),
        "segment": rng.choice(["retail"] * 4 + ["youth", None]),
        "risk_profile": rng.choice(["low", "low", None]),
    }


def _random_user(rng: random.Random, user_id: str) -> dict:
    signup_date = rng.choice([date(2020, 1, 1), date(2026, 1, 15), None])
    return user(user_id, signup_date=signup_date, **_random_profile(rng))


def _random_merchant(rng: random.Random, merchant_id: str) -> dict:
    return merchant(
        merchant_id,
        category=(
            "alone"
            if merchant_id == "m7"
            else rng.choice(["food"] * 4 + ["Food", None])
        ),
        city=rng.choice(_CITIES),
        merchant_size=rng.choice(["small", "small", None]),
        registration_date=rng.choice([date(2025, 6, 30), date(2026, 1, 31), None]),
        base_amount=rng.choice([10, 700, 700, 0, None]),
    )


def _payments(rng: random.Random) -> list[dict]:
    rows = [payment(LAST_TIME, user="stranger"), payment(SKIPPED_TIME, "u1", "m1")]
    for _ in range(420):
        days_ago = rng.choice([rng.uniform(4, 190), rng.uniform(4, 30), 12, 90, 91])
        timestamp = LAST_TIME - timedelta(days=days_ago, minutes=5)
        payer = rng.choice(["u0"] * 20 + _USER_IDS + ["stranger", None])
        payee, amount = None, None
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            if payee is None or rng.random() < 0.4:
                payee = rng.choice(["m0"] * 14 + _MERCHANT_IDS + ["stranger", None])
                random_amount = Decimal(rng.randrange(1, 50_000)) / 100
                amount = rng.choice(_AMOUNTS) if rng.random() < 0.4 else random_amount
            shared_devices = [
                f"pair{rng.randrange(150)}",
                "unknown",
                "",
                None,
                " NA",
                'a,"b"\n',
            ]
            overrides = {
                "status": rng.choice(_STATUSES),
                "channel": rng.choice(["card_present"] * 3 + ["online", "", None]),
                "device_id": rng.choice([f"own-{payer}"] * 3 + shared_devices),
                "injected_scenario": rng.choice(["normal"] * 8 + ["user_burst", None]),
                "posted_at": timestamp
                + rng.choice([*_GAPS, timedelta(days=9), -timedelta(days=2)]),
            }
            tx_timestamp = rng.choice([timestamp] * 40 + [None, datetime(2000, 1, 1)])
            rows.append(payment(tx_timestamp, payer, payee, amount, **overrides))
            timestamp += rng.choice(_GAPS)
    tx_numbers = rng.sample(range(10 * len(rows)), len(rows))
    rows = [
        {**row, "tx_id": f"t{tx_number}"} for row, tx_number in zip(rows, tx_numbers)
    ]
    rows += [rows[1]] * 150 + rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _random_corrections(rng: random.Random, payments: list[dict]) -> list[dict]:
    week = timedelta(hours=168)
    delays = [
        -_MICROSECOND,
        timedelta(),
        timedelta(seconds=1.5),
        week,
        week + _MICROSECOND,
        2 * week,
    ]
    targets = rng.sample(payments, 45)
    targets += [payment("2026-03-25", tx_id=f"new{n}") for n in range(5)]
    rows = []
    for correction_id in rng.sample(range(500), 120):
        target = rng.choice(targets)
        change = {"change_type": "delete", "tx_id": target["tx_id"]}
        if rng.random() < 0.7:
            change_type = rng.choice(["upsert", "upsert", "DELETE"])
            change = {
                **target,
                "change_type": change_type,
                "status": rng.choice(_STATUSES),
            }
        posted_at = target["posted_at"] + rng.choice(delays)
        rows.append({**change, "correction_id": correction_id, "posted_at": posted_at})
    return rows + rows[:10]


def _random_updates(rng: random.Random, payments: list[dict]) -> list[dict]:
    timestamps = [row["tx_timestamp"] for row in payments if row["user_id"] == "u0"]
    timestamps = [timestamp for timestamp in timestamps if timestamp][:25]
    rows = [
        {
            "update_id": update_id,
            "user_id": rng.choice(["u0"] * 10 + _USER_IDS[:12] + ["stranger"]),
            "effective_at": rng.choice(timestamps),
            **rng.choice([_random_profile(rng), {}]),
        }
        for update_id in range(90)
    ]
    return rows + rows[:8]


def _lines(rng: random.Random) -> list[dict]:
    times = ["2026-03-08 02:30:00"] * 4 + [
        "2026-02-30 10:00:00",
        "2026-03-01 24:00:00",
        "NA",
        "",
    ]
    times += ["2026-3-1 10:00:00", "01.03.2026 10:00", '"2026-03-01 10:00:00\n"']
    times += ["2026-03-01 23:59:60"]
    amounts = ["12.5", "-3", "7", '"1,5"', "1.234", "1e3", " 4", "9" * 16, "9" * 17]
    amounts += ["9" * 19, "None", "\N{ARABIC-INDIC DIGIT THREE}", ".5"]
    texts = [
        "x",
        '"x"',
        '"a,b"',
        '"say ""hi"""',
        '""',
        '"NA"',
        '""""',
        '"two\nlines"',
        " x ",
        "\\",
    ]
    texts = texts * 4 + ['bad"quote', '"open', '"a"b', "one,too many"]
    header = ",".join(PAYMENT_FIELDS)
    rows = []
    for line_no in range(240):
        tx_id = rng.choice(
            ["hot"] * 10 + [f"p{n}" for n in range(20)] + ["", "null", '"p1"']
        )
        fields = [tx_id, str(line_no), "N/A", rng.choice(times), rng.choice(amounts)]
        record = ",".join([*fields, "online", rng.choice(texts), rng.choice(texts), ""])
        text = rng.choice(
            [record] * 16 + ["", header, f'"tx_id"{header[5:]}', "tx_id,short"]
        )
        bom_prefix = rng.choice([""] * 8 + ["\N{BOM}", "\N{BOM}\N{BOM}"])
        line = bom_prefix + text + rng.choice(["", "", "\r", "\r\r"])
        file_name = rng.choice(["big.csv"] * 20 + [f"{n}.csv" for n in range(40)])
        rows.append(
            {
                "line_id": line_no,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": line,
            }
        )
    return rows
