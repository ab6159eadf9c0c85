"""Small CRM and intake tables covering the edge cases their schemas allow.

All names, chat messages and corrupted replies here are synthetic. The first value of every list is
sampled for over a third of the rows, so that each column has a hot key.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom import schemas
from leadloom.intake.rules import INSTRUMENTS

AGENTS = ["Ada", "Bo", "Cy", "Di", "ada", " Bo", "NA", "", 'Zoë, "Z"', None]
PRODUCTS = [
    "AX Pro",
    "axpro",
    "AX\tPro",
    "ÉL Mini",
    "élmini",
    "Solo",
    "Free",
    "Unlisted",
    " ",
    "",
    "null",
    None,
]
ACCOUNTS = [
    "Big Co",
    "big co ",
    "Bg Co",
    "Line\nBreak",
    "\U0001f33f Ltd",
    "Ａ Ltd",
    "R0",
    "C3",
    "C11",
    "",
    "Gone",
    None,
]
STAGES = [
    "Won",
    "Lost",
    "Lost",
    "Engaging",
    "Engaging",
    "Prospecting",
    "won",
    "Won ",
    "",
    None,
]
AMOUNTS = [
    *map(
        Decimal,
        ["100.00", "0.00", "0.50", "2.50", "-0.30", "-1234.50", "98765432109876.53"],
    ),
    None,
]
NAMES = [
    "Ann Lee",
    " ann \t LEE\n",
    "Ann Lee",
    'Q "x", \\ y',
    "a\r\nb\x01\x1f\x7f",
    "\U0001f33f",
    "n/a",
    " ",
    "",
    None,
]
AGES = [
    "45",
    "44",
    "64",
    "65",
    "045",
    " 45 yrs",
    "\v70.9",
    "+30",
    "-3",
    "1e2",
    "45\n",
    "４２",
    "2147483648",
    "",
    None,
]
MARITAL_STATUSES = ["Married", "Single", "married", "Married ", "", None]
FLAGS = [
    "",
    "TRUE",
    "true",
    "FALSE",
    " no\t",
    "F",
    "n",
    "0",
    "0.0",
    " ",
    "\xa0",
    "maybe",
    None,
]

_VALID_REPLY = '{"client_name":"Ann Lee","recommended_instruments":["Pour-Over Will"],"rationale":"r.","urgency_flag":"Low"}'
EDGE_CASE_REPLIES = [
    None,
    "",
    "null",
    "5",
    '"text"',
    "{}",
    f"[{_VALID_REPLY}]",
    f'{{"output":{_VALID_REPLY}}}',
    f"```json\n{_VALID_REPLY}\n```",
    f"\v {_VALID_REPLY}\f\n",
    f"{_VALID_REPLY} Anything else?",
    f"{_VALID_REPLY}]",
    f"{_VALID_REPLY},5]",
    f"{_VALID_REPLY},{_VALID_REPLY}",
    _VALID_REPLY + _VALID_REPLY,
    _VALID_REPLY[:-9],
    _VALID_REPLY.replace('"', "'"),
    _VALID_REPLY.replace("}", ",}"),
    _VALID_REPLY.replace("}", ',"urgency_flag":"Low"}'),
    _VALID_REPLY.replace("}", ',"x":{"a":1,"a":2}}'),
    _VALID_REPLY.replace("}", ',"x":[{"a":1},{"a":2.5e3}],"Rationale":null}'),
    _VALID_REPLY.replace("}", ',"x":NaN}'),
    _VALID_REPLY.replace('"Ann Lee"', "5"),
    _VALID_REPLY.replace("client_name", "Client_Name"),
    _VALID_REPLY.replace("client_name", "client\\u005fname"),
    _VALID_REPLY.replace('["Pour-Over Will"]', '"Pour-Over Will"'),
    _VALID_REPLY.replace('["Pour-Over Will"]', "[null]"),
    _VALID_REPLY.replace('["Pour-Over Will"]', "[[]]"),
    _VALID_REPLY.replace('Will"]', 'Will",null]'),
    _VALID_REPLY.replace('Will"]', 'Will",7]'),
    _VALID_REPLY.replace('"r."', "true"),
    _VALID_REPLY.replace("r.", "a\tb"),
    _VALID_REPLY.replace("Low", "low"),
    _VALID_REPLY.replace('"Low"', '["Low"]'),
]

_HEADER = ",".join(schemas.DEALS.names)
EDGE_CASE_UPLOADS = {
    "plain.csv": [
        _HEADER,
        "a,Ada,AX Pro,Big Co,Won,2024-02-29,2024-03-01,10.005",
        "a,Ada,AX Pro,Big Co,Won,2024-02-29,2024-03-01,10.005",
        "",
        " ",
        ",,,,,,,",
        ",,,,,,,,",
        'b," Bo ","say ""hi"", ok","""","",2023-02-29,2024-3-1,-0.005',
        'c,"NA",n/a,#N/A,None, 2024-01-01,2024-01-01 00:00,1e3',
        "d,na,NONE,\\,Won,20240101,2024-13-01,+0012",
        "e,,,,,,,99999999999999999",
        "f,,,,,,,9999999999999999.995",
        "g,,,,,,,４２",
        'h,,,,,,,"1,000"',
        'i,"cut off',
        'j,in"side',
        'k,"closed"early',
        'l, "padded"',
        'm,"' + 'long "" note, ' * 5000 + '"',
    ],
    "shuffled.csv": [
        '"close_value",notes,product,product,Account,"opportunity_id"',
        "5,x,first,second,no,n",
        "6",
    ],
    "broken_header.csv": ['"opportunity_id,product', "o,AX Pro"],
    "blank_header.csv": ["", "p"],
    "header_only.csv": [_HEADER],
}


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[tuple]] | None = None
) -> str:
    """Write all tables to ``folder``, using edge-case rows by default. Tables omitted from ``tables`` are empty."""
    tables = generate_edge_case_rows() if tables is None else tables
    for name, schema in schemas.TABLES.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, schema, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick_skewed(values):
        return values[0] if rng.random() < 0.34 else rng.choice(values)

    def make_date():
        return (
            None
            if rng.random() < 0.1
            else date(2023, 6, 1) + timedelta(days=7 * rng.randrange(60))
        )

    def make_timestamp(start: datetime, n_steps: int, step: timedelta):
        return (
            start
            + step * pick_skewed(range(n_steps))
            + timedelta(microseconds=pick_skewed([0, 0, 1, 500_000]))
        )

    def make_deal_fields():
        return (
            pick_skewed(AGENTS),
            pick_skewed(PRODUCTS),
            pick_skewed(ACCOUNTS),
            pick_skewed(STAGES),
            make_date(),
            make_date(),
            pick_skewed(AMOUNTS),
        )

    def make_intake_fields():
        return (
            pick_skewed(NAMES),
            pick_skewed(AGES),
            pick_skewed(MARITAL_STATUSES),
            pick_skewed(FLAGS),
            pick_skewed(FLAGS),
            pick_skewed(FLAGS),
        )

    def make_instruments():
        return rng.choices(
            [*INSTRUMENTS[:4], "Magic Trust", "pour-over will", ""], k=rng.randrange(5)
        )

    def make_reply_text():
        if rng.random() < 0.4:
            return rng.choice(EDGE_CASE_REPLIES)
        rationale = pick_skewed(
            ["One.", "", " ", "A. B? C! ", "A.\nB.  C. D", "3.5 e.g.x", ". . .", "A. B"]
        )
        values = (
            pick_skewed(NAMES) or "",
            make_instruments(),
            rationale,
            pick_skewed(["High", "Medium", "Low"]),
        )
        return json.dumps(
            dict(zip(schemas.TRIAGE_RESULT.names, values)),
            ensure_ascii=rng.random() < 0.5,
        )

    def add_duplicates(rows):
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    # The change log spans both daylight saving time transitions of the year.
    def make_change_time():
        return make_timestamp(
            datetime(2024, 3, 10, 2, 30), 4, timedelta(days=79, hours=7, minutes=40)
        )

    def make_intake_time():
        return make_timestamp(datetime(2024, 7, 30, 12), 8, timedelta(hours=12))

    def make_deal_change(change_id):
        is_deleted = rng.random() < 0.15
        fields = (
            (None,) * 7 if is_deleted and rng.random() < 0.5 else make_deal_fields()
        )
        return (
            change_id,
            f"d{pick_skewed(range(560, 640))}",
            make_change_time(),
            make_change_time(),
            is_deleted,
            *fields,
        )

    def make_review_message(message_id):
        text = pick_skewed(
            ["Approved", " APPROVED\n", "approved.", "Will look later", None]
        )
        edits = pick_skewed([None, None, None, "High", "low", ""]), (
            make_instruments() if rng.random() < 0.1 else None
        )
        item_id = pick_skewed([*range(150), None])
        return (
            message_id,
            item_id,
            pick_skewed(["Kim", "kim", "", None]),
            make_intake_time(),
            make_intake_time(),
            text,
            *edits,
        )

    def make_model_reply(reply_id):
        usage = (
            pick_skewed([None, 5, 900]),
            pick_skewed([None, 2**31 - 1, 7]),
            pick_skewed([None, 2**31 - 1, 0]),
        )
        error = pick_skewed([None, None, None, "timeout", ""])
        return (
            reply_id,
            pick_skewed(range(330)),
            pick_skewed([1, 1, 2, 3]),
            make_intake_time(),
            pick_skewed(["m1", "m2"]),
            *usage,
            error,
            make_reply_text(),
        )

    def make_account(name, parent):
        firmographics = (
            pick_skewed([1990, 2001, 1875, None]),
            pick_skewed(AMOUNTS),
            pick_skewed([10, 0, 5000, 77, None]),
        )
        return (
            name,
            pick_skewed(["retail", "Retail", "", None]),
            *firmographics,
            pick_skewed(["Here", "N/A", None]),
            parent,
        )

    row_versions = {
        row_number: [make_intake_fields(), make_intake_fields()]
        for row_number in range(2, 70)
    }
    sweep_rows = [
        (
            row_number,
            datetime(2024, 7, 8) + timedelta(weeks=week),
            *pick_skewed(row_versions[row_number]),
        )
        for week in range(4)
        for row_number in row_versions
        if rng.random() < 0.8
    ]
    polled_row_numbers = [pick_skewed(range(2, 50)) for _ in range(140)]
    account_hierarchy = [
        *[
            (name, pick_skewed(["Big Co", name, "Gone", None]))
            for name in ACCOUNTS[3:6] * 2 + ["", None]
        ],
        *[(f"C{n}", f"C{n + 1}") for n in range(12)],
        *[(f"R{n}", f"R{(n + 1) % 5}") for n in range(5)],
        *[(f"S{n}", "Big Co") for n in range(15)],
        *[
            ("Big Co", None),
            ("T0", "T1"),
            ("T1", "R2"),
            ("P0", "P1"),
            ("P1", "P0"),
            ("C3", "Z"),
        ],
    ]
    return {
        "deals": [(f"d{n}", *make_deal_fields()) for n in range(600)],
        "sales_teams": [
            ("Ada", "Max", "East"),
            ("Ada", "Max", "East"),
            ("Bo", "Max", "West"),
            ("Bo", None, "NA"),
            ("Cy", "Nel", None),
            ("", "Nel", ""),
            ('Zoë, "Z"', "Nel", " North\n"),
            ("Idle", "Nel", "South"),
            (None, "Max", "East"),
            (None, None, None),
        ],
        "products": [
            ("AX Pro", "AX", Decimal("100.00")),
            ("AXPRO", None, Decimal("120.50")),
            ("Él Mini", "Él", Decimal("2.50")),
            ("Él Mini", "Él", Decimal("2.50")),
            ("Solo", "Solo", None),
            ("Free", "None", Decimal("0.00")),
            ("", "Blank", Decimal("-1.00")),
            ("Never Sold", "AX", Decimal("7.00")),
            (None, "AX", Decimal("9.00")),
        ],
        "accounts": [make_account(name, parent) for name, parent in account_hierarchy],
        "deal_changes": add_duplicates([make_deal_change(n) for n in range(400)]),
        "deal_csv_lines": [
            *[
                (name, n, text)
                for name, lines in EDGE_CASE_UPLOADS.items()
                for n, text in enumerate(lines, start=1)
            ],
            ("no_header.csv", 2, "q,Ada"),
        ],
        "intake_feed": add_duplicates(
            [
                (n, row, make_intake_time(), *pick_skewed(row_versions[row]))
                for n, row in enumerate(polled_row_numbers)
            ]
        ),
        # Some sweep item IDs overlap with feed item IDs.
        "intake_sweeps": [(n, *row) for n, row in enumerate(sweep_rows, start=135)],
        "model_replies": add_duplicates([make_model_reply(n) for n in range(900)]),
        "review_messages": add_duplicates([make_review_message(n) for n in range(250)]),
    }
