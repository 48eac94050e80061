"""Generate small versions of the insurer's tables, filled with the edge cases their schemas allow.

All people, numbers and malformed strings are synthetic. Values are drawn from low-cardinality
domains so that ties, duplicates, nulls and near matches are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

DATES = [None, date(1500, 3, 1), date(2025, 12, 31), date(9999, 12, 31)]
DATES += [date(2024, 1, 27) + timedelta(n) for n in range(9)]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0.00",
            "5.00",
            "-5.00",
            "10.00",
            "10.01",
            "15.00",
            "9999999999.99",
            "-9999999999.99",
        ],
    ),
]
CODES = [None, "", "  ", "A", " A ", "a", "A\t", "A\xa0", "B", "\U0001f600", "\uff5e"]
# 2024-03-31 02:30 falls in the Central European daylight saving time gap.
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1969, 12, 31, 23, 59, 59),
    *(
        datetime(2024, 3, 31, 2, 30) + timedelta(hours=h, microseconds=m)
        for h in (0, -1, 14, 15)
        for m in (0, 250000)
    ),
]
REMARKS = [None, "", " ", "x", " x", '"', '""', "\\", "\\N", "\\n"]
REMARKS += ["a\nb", "a\r\nb\r", "a,b;c", "\0", "#", "\ufeff", "null"]
NAMES = [None, "", "Zo\xe9", "Zoe\u0301", "Zo?", "ZO\xc9", " Zo\xe9 ", "Z o\xe9", "Zo"]
NAMES += ["Annika", "Anika", "Anikka", "\U0001f600a"]
DOUBLES = [None, 0.0, -0.0, 0.004, 0.006, 10.0, 10.01, 1e9, 1e9 + 900, 1e9 + 1100]
DOUBLES += [float("nan"), float("inf"), float("-inf")]
JSON_TEXTS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"a":1}',
    '{ "a": 1.0 }',
    '{"a":true}',
    '{"a":"1"}',
    '{"a":1} x',
    '{"a":NaN}',
    '{"a":null,"b":[1,{"c":100}]}',
    '{"b":[1,{"\\u0063":1e2}]}',
    '{"b":[{"c":100},1]}',
]
NARRATIVES = [
    None,
    "",
    " ",
    "aaa",
    "aaaa",
    " aaa ",
    "abca",
    "aba",
    "a\U0001f600b",
    "a\U0001f601b",
]
NARRATIVES += ["x" * 70, "x" * 33 + "y" + "x" * 36]
BIRTH_DATE_STRINGS = [
    None,
    "",
    "1980-01-31",
    " 31.01.1980 ",
    "31.02.1980",
    "1980-1-31",
    "1980-01-31\n",
    "0000-01-01",
    "junk",
]
EXPORT_FIELDS = [
    ["D", "D", "D", "D", " D ", "d", "X"],
    ["1", "1", " 2 ", "", "007", "-1", "1" * 19, "\u0661"],
    [
        "27.01.2024",
        "28.01.2024 ",
        "27.01.2024",
        "",
        "30.02.2024",
        "1.1.2024",
        "27.01.2024\n",
    ],
    ["A", " A ", "", "a"],
    ["5,00", " -5,00", "10,01", "", "5.00", "5,0", "9" * 11 + ",00", "9" * 16 + ",00"],
    ["EUR", "", "B"],
    ["A", "", "B;extra"],
]
VERSION_IDS = [None, 100000001, 100000002, -3, 2**63 - 1, *range(1, 40)]
CONTRACT_IDS = [None, 500000001, 1, 2]
HOLDER_IDS = [None, 700000001, *range(1, 60)]


def write_edge_case_tables(output_dir: Path, template_dir: str, seed: int = 0) -> str:
    """Write all tables to ``output_dir``, using the schemas of the tables in ``template_dir``."""
    rng = Random(seed)
    rows_by_table = {
        **_generate_policies(rng),
        **_generate_postings(rng),
        **_generate_holders(rng),
        **_generate_claims(rng),
        **_generate_logs(rng),
    }
    return write_tables(output_dir, template_dir, rows_by_table)


def write_tables(
    output_dir: Path, template_dir: str, rows_by_table: dict[str, list[dict]]
) -> str:
    """Write the given rows as Parquet. Omitted tables are written empty and omitted columns are null."""
    for table in TABLES:
        schema = pq.read_schema(f"{template_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def _generate_table_pair(
    rng: Random, domains: dict[str, list], num_rows: int
) -> tuple[list[dict], list[dict]]:
    """Return two copies of a random table, each with some rows dropped, duplicated or modified in up to two columns."""
    base_rows = [
        {name: rng.choice(values) for name, values in domains.items()}
        for _ in range(num_rows)
    ]

    def mutate_row(row: dict) -> dict:
        column_names = rng.sample(list(domains), rng.choice([0, 0, 1, 2]))
        return row | {name: rng.choice(domains[name]) for name in column_names}

    def make_corrupted_copy() -> list[dict]:
        return [
            mutate_row(row)
            for row in base_rows
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ]

    return make_corrupted_copy(), make_corrupted_copy()


def _generate_policies(rng: Random) -> dict[str, list[dict]]:
    domains = {
        "version_id": [None] * 5 + VERSION_IDS,
        "contract_id": [*CONTRACT_IDS, *range(3, 9)],
        "prev_version_id": [None] * 30 + VERSION_IDS,
        "holder_id": HOLDER_IDS[:14],
        "product_code": CODES[:6],
        "status": [None, "ACTIVE", "ACTIVE", " ACTIVE ", "active"],
        "valid_from": DATES,
        "valid_to": DATES,
        "premium": AMOUNTS,
        "currency": CODES,
        "channel_name": [None, "", "AGT", "AGT ", "agent", "WWW", "online"],
        "editor_login": CODES,
        "modified_at": TIMESTAMPS,
        "remark": REMARKS,
        "load_batch": [None, "B1", "B1 "],
        "branchcode": [None, 1, 2],
    }
    new, old = _generate_table_pair(rng, domains, 70)
    for rows in (new, old):
        rows[0].update(
            version_id=100000001,
            contract_id=500000001,
            product_code="MOTOR",
            currency="EUR",
        )
        rows[1].update(version_id=100000002, contract_id=None)
    new.append({**old[2], "version_id": 77})
    old.append({**old[2], "version_id": 78})
    return {
        "policy_new": new,
        "policy_old": [{**row, "editorlogin": row["editor_login"]} for row in old],
    }


def _generate_postings(rng: Random) -> dict[str, list[dict]]:
    domains = {
        "contract_id": CONTRACT_IDS[:3],
        "booked_on": DATES,
        "entry_type": [None, "A", " A ", "a"],
        "amount": AMOUNTS[:7],
        "currency": [None, "EUR", "EUR "],
        "doc_ref": CODES,
    }
    new, old = _generate_table_pair(rng, domains, 120)
    export_rows = []
    trailers = [
        "T;1;5,00",
        "T; 1 ;5,00 ",
        "T;2;5,00",
        "T;1;6,00",
        "T;1",
        "T;x;5,00",
        "T;1;5,00;",
        "H;LEDGER;1",
        "",
    ]
    for file_index in range(24):
        details = ["D;1;27.01.2024;A;5,00;A;A"]
        for _ in range(0 if file_index % 3 else 25):
            details.append(
                ";".join(map(rng.choice, EXPORT_FIELDS))[: rng.choice([99, 99, 99, 12])]
            )
        lines = [
            "H;LEDGER;1",
            *details,
            *rng.sample(trailers, rng.choice([0, 1, 1, 1, 1, 2])),
        ]
        file_rows = [
            {"file_name": f"f{file_index}", "line_no": n, "raw_line": line}
            for n, line in enumerate(lines, 1)
        ]
        export_rows += file_rows * rng.choice([1, 1, 2])
    return {"posting_new": new, "posting_old": old, "posting_export": export_rows}


def _generate_holders(rng: Random) -> dict[str, list[dict]]:
    domains = {
        "holder_id": HOLDER_IDS,
        "given_name": NAMES,
        "family_name": NAMES,
        "birth_date": [None, date(1980, 1, 31)],
        "tax_no": [*[None] * 9, "", *(f"T{n}" for n in range(90)), "T1 "],
        "email": [None, "", *["shared"] * 6, "Annika"],
        "phone": [None] * 60 + [f"T{n}" for n in range(30)],
        "street": NAMES,
        "city": [None, "", "Zo\xe9", "ZO\xc9 ", "zo\xe9", "Annika"],
        "bonus_class": [None, 1, 4],
        "consent": [None, True, False],
    }
    new, old = _generate_table_pair(rng, domains, 70)
    new[0]["holder_id"] = old[0]["holder_id"] = 700000001
    old += [{**row, "holder_id": 2000 + n} for n, row in enumerate(old[:40])]
    for row in new[::5]:
        row["given_name"], row["family_name"] = row["family_name"], row["given_name"]
    legacy_rows = [
        {
            **row,
            "holderid": row["holder_id"],
            "firstname": row["given_name"],
            "surname": row["family_name"],
            "taxno": row["tax_no"],
            "town": row["city"],
            "birthdate": rng.choice(BIRTH_DATE_STRINGS),
            "bonusclass": rng.choice([None, " ", "01", "4 ", "+4", "4.0", "1" * 10]),
            "consentflag": rng.choice([None, "", "Y", " N", "y", "true"]),
        }
        for row in old
    ]
    rekeyed_rows = [{**row, "holder_id": 1000 + n} for n, row in enumerate(new[:40])]
    return {"holder_new": new + rekeyed_rows, "holder_old": legacy_rows}


def _generate_claims(rng: Random) -> dict[str, list[dict]]:
    payout = {"payee": "a", "cents": 1}
    other_payout = {"payee": "a ", "cents": None}
    domains = {
        "claim_id": [None, *range(25)],
        "contract_id": [*CONTRACT_IDS, 9],
        "loss_date": DATES,
        "injured": [None, 0, 1],
        "paid": AMOUNTS,
        "reserve": DOUBLES,
        "perils": [
            None,
            [],
            [None],
            ["a"],
            ["a "],
            ["a", "b"],
            ["b", "a"],
            ["a", None],
        ],
        "site": [
            None,
            {"city": None, "zone_no": None},
            {"city": "a", "zone_no": 1},
            {"city": "a ", "zone_no": 2},
        ],
        "payouts": [
            None,
            [],
            [None],
            [payout],
            [other_payout],
            [payout, other_payout],
            [None, payout],
        ],
        "extras": JSON_TEXTS,
        "narrative": NARRATIVES,
    }
    new, old = _generate_table_pair(rng, domains, 60)
    for row in old:
        row["loss_date"] = row["loss_date"] and datetime.fromordinal(
            row["loss_date"].toordinal()
        )
        row["paid"] = None if row["paid"] is None else float(row["paid"])
    return {"claim_new": new, "claim_old": old}


def _generate_logs(rng: Random) -> dict[str, list[dict]]:
    start = datetime(2024, 3, 31, 1, 30)

    def generate_timestamp() -> datetime:
        return start + timedelta(
            minutes=5 * rng.randrange(30), microseconds=rng.choice([0, 0, 0, 1])
        )

    events = []
    for event_id in range(200):
        event_time = generate_timestamp()
        event = {
            "event_id": event_id,
            "origin": rng.choice(["new", "new", "old", "old", "other"]),
            "op": rng.choice(["upsert"] * 8 + ["delete", "touch"]),
            "version_id": rng.choice([1, 1, 1, 2, 2, 3, 99, *VERSION_IDS[5:14]]),
            "contract_id": rng.choice(CONTRACT_IDS),
            "status": rng.choice([None, "ACTIVE", "ACTIVE", "ACTIVE", " ACTIVE "]),
            "premium": rng.choice([None, *[Decimal("5.00")] * 4]),
            "event_time": event_time,
            "arrived_at": event_time
            + timedelta(hours=rng.choice([0, 2, 72]), microseconds=rng.choice([0, 1])),
        }
        events += [event] * rng.choice([1, 1, 2])
    rng.shuffle(events)
    merges = [
        {
            "merge_id": n,
            "from_id": rng.randrange(1, 12),
            "to_id": rng.randrange(1, 16),
            "merged_at": generate_timestamp().replace(minute=0),
        }
        for n in range(18)
    ]
    reviews = [
        {
            "review_id": n,
            "version_id": rng.choice(VERSION_IDS[1:]),
            "contract_id": rng.choice(CONTRACT_IDS[1:]),
            "verdict": rng.choice(
                [None, "defect", "benign", "benign ", "DEFECT", "defect", "benign"]
            ),
            "reviewed_at": start + timedelta(days=rng.randrange(2)),
        }
        for n in range(200)
    ]
    return {"policy_feed": events, "holder_merges": merges, "diff_reviews": reviews}
