"""Small edge-case datasets with nulls, duplicates, skewed keys and unusual strings.

All values, including the malformed ones, are synthetic.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pledgemill import schema
from pledgemill.sources.tables import TABLE_SCHEMAS
from tests.support.frames import create_arrow_table

TITLES = [
    *(
        "Plain",
        "plain",
        " padded ",
        "",
        " ",
        None,
        "NA",
        "null",
        "#1 fan",
        "back\\slash\\",
    ),
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        '12" record',
        "two\nlines",
        "a\r\nb",
        "c\rd",
        "\n",
        "tab\t",
    ),
    *("x\n\ny,z\n", "café", "café", "\U0001f3b2 dice", "～ wave"),
]
CATEGORIES = ["Games"] * 5 + ["games", "Games ", "Art", "Zines", "Études", "", None]
STATES = ["successful"] * 8 + ["failed"] * 8 + ["live"] * 2
EDGE_CASE_STATES = [
    "Successful",
    " failed",
    "failed\t",
    "FAILED\n",
    "canceled",
    "12",
    "",
    None,
]
NUMERIC_STRINGS = [
    "1000",
    "1000.0",
    "1e3",
    " +5.50 ",
    ".5",
    "5.",
    "250",
    "999.5",
    "7",
    "12345.678",
    "2E-2",
]
EDGE_CASE_NUMERIC_STRINGS = [
    *(
        "0",
        "-0",
        "-5",
        "1,000",
        "12d",
        "$500",
        "0x1F",
        "NaN",
        "Infinity",
        "1e999",
        "1_0",
        ".",
    ),
    *("5\n", "\t5", "٥", "", None),
]
TIMESTAMP_STRINGS = [
    "2015-03-08 02:30:00",
    "2015-11-01 01:30:00",
    "2016-02-29",
    "1970-01-01",
    "2017-12-31",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    *("2015-02-30", "1000", "2015-1-5", "2016-05-04 24:00:00", "2016-12-31 23:59:60"),
    *(
        "0000-01-01",
        " 2015-01-01",
        "2015-01-01\n",
        "2015-01-01T10:00:00",
        "soon",
        "",
        None,
    ),
]
TIMESTAMPS = [
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 11, 1, 1, 30, 0, 999999),
    datetime(1970, 1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2016, 1, 31, 23, 59, 59),
    None,
]


def generate_export_rows(rng, year, n):
    """Generate raw export rows with a hot key (about a third of ids) and a heavily duplicated row."""

    def sample_value(common_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.15 else common_values)

    def generate_row():
        values = {
            "id": rng.choice(
                [7, rng.randrange(90), sample_value([rng.randrange(90)], [None, 2**40])]
            ),
            "name": rng.choice(TITLES),
            "category": rng.choice(["Dice", "Dice", "Lamps", None]),
            "main_category": rng.choice(CATEGORIES),
            "currency": sample_value(["USD"], ["usd", "USD ", "EUR", None]),
            "state": sample_value(STATES, EDGE_CASE_STATES),
            "country": sample_value(["US"], ["us", " US", "GB", 'X,9"', None]),
        }
        values |= {
            name: sample_value(TIMESTAMP_STRINGS, EDGE_CASE_TIMESTAMP_STRINGS)
            for name in schema.TIME_COLUMNS
        }
        values |= {
            name: sample_value(NUMERIC_STRINGS, EDGE_CASE_NUMERIC_STRINGS)
            for name in schema.AMOUNT_COLUMNS
        }
        return {name: values[name] for name in schema.EXPORTS[year].names}

    rows = [generate_row() for _ in range(n)]
    format_variants = [
        {**row, "pledged": amount} for row in rows[:4] for amount in NUMERIC_STRINGS[:2]
    ]
    return rows + format_variants + rows[:5] + rows[:1] * (n // 3)


def generate_campaign_rows(rng, n):
    def generate_row(index):
        goal = rng.choice(
            [1000.0, 0.01, math.nextafter(1000, 0), round(rng.lognormvariate(7, 2))]
        )
        backers = float(int(rng.lognormvariate(2, 1.5)))
        pledged = backers * rng.choice([0, 40.5, 90])
        launched = datetime(2014, 1, 1) + timedelta(seconds=rng.randrange(90_000_000))
        deadline = launched + timedelta(days=rng.randrange(-2, 60))
        return {
            "id": index if index % 50 else index + 2**40,
            "name": rng.choice(TITLES),
            "category": rng.choice(
                ["Dice", "Dice", "Lamps", "dice", f"Rare {index % 9}", None]
            ),
            "main_category": rng.choice(CATEGORIES),
            "currency": rng.choice(["USD"] * 8 + ["usd", "EUR"]),
            "deadline": rng.choice([deadline] * 9 + TIMESTAMPS),
            "goal": rng.choice([float(goal), 1e-7, 1.2345678901234567e17, None]),
            "launched": rng.choice([launched] * 20 + TIMESTAMPS),
            "pledged": 5.0,
            "state": (
                "successful" if (pledged >= goal) != (rng.random() < 0.1) else "failed"
            ),
            "backers": rng.choice([backers] * 9 + [-0.0, None]),
            "country": rng.choice(["US"] * 8 + ["us", "US "]),
            "usd_pledged": None,
            "snapshot_year": rng.choice([2016, 2018]),
            "usd_goal_real": float(goal),
            "usd_pledged_real": pledged,
        }

    return [generate_row(index) for index in range(40, n + 40)]


def generate_score_rows(rng, n):
    boundary_values = [
        0.0,
        1.0,
        0.5,
        0.07,
        0.29,
        0.57,
        math.nextafter(0.57, 1),
        math.nextafter(0.3, 0),
    ]

    def generate_row():
        model = rng.choice(["big"] * 4 + ["Big", "never", "pilot"])
        return {
            "id": rng.choice([41, rng.randrange(120), rng.randrange(120)]),
            "model": model,
            "target": 1 if model == "pilot" else rng.choice([0, 1] * 6 + [2, None]),
            "prediction": (
                0 if model == "never" else rng.choice([0, 1] * 6 + [-1, None])
            ),
            "probability": rng.choice([rng.random()] * 8 + boundary_values + [None]),
            "scored_at": datetime(2018, 2, rng.randint(1, 3), rng.choice([0, 23]), 30),
        }

    rows = [generate_row() for _ in range(n)]
    return rows + rows[:30]


def to_csv_bytes(
    header, rows, encoding="utf-8", line_terminator="\n", quoting=csv.QUOTE_MINIMAL
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [header, *rows]
    )
    return buffer.getvalue().encode(encoding, errors="replace")


def generate_landing_files(rng):
    """Return landing zone file contents keyed by relative path."""
    columns_2016 = schema.EXPORTS[2016].names
    columns_2018 = schema.EXPORTS[2018].names

    def generate_records(columns, n=25, **overrides):
        return [
            [{**row, **overrides}.get(name) for name in columns]
            for row in generate_export_rows(rng, 2018, n)
        ]

    padded_header = [
        "ID_ ",
        *[name.replace("_", " ").title() + " " for name in columns_2016[1:]],
        "",
        "",
    ]
    partial_header = [
        "Unnamed: 0",
        *[name for name in columns_2018 if name != "category"],
        "blurb",
    ]
    duplicated_csv = to_csv_bytes(columns_2018, generate_records(columns_2018))
    return {
        "a/campaigns-201612.csv": to_csv_bytes(
            padded_header, generate_records(columns_2016), "latin-1", "\r\n"
        ),
        "a b/100% c+d/CAMPAIGNS-201612.CSV": to_csv_bytes(
            columns_2016, generate_records(columns_2016)
        ),
        "campaigns-201801.csv": duplicated_csv,
        "copy [1]/campaigns-201801.csv": duplicated_csv,
        "mark/Campaigns-201801.csv": to_csv_bytes(
            columns_2018,
            generate_records(columns_2018),
            "utf-8-sig",
            quoting=csv.QUOTE_ALL,
        ),
        "latin/campaigns-201801.csv": to_csv_bytes(
            columns_2018, generate_records(columns_2018)
        )
        + b"99,caf\xe9",
        "sorted/campaigns-201801.csv": to_csv_bytes(
            sorted(columns_2018), generate_records(sorted(columns_2018))
        ),
        "no goals/campaigns-201801.csv": to_csv_bytes(
            columns_2018, generate_records(columns_2018, usd_goal_real="N/A")
        ),
        "partial/campaigns-201801.csv": b"\r\n\n"
        + to_csv_bytes(partial_header, generate_records(partial_header))
        + b"\n\n",
        "stray/campaigns-201801.csv": b'id,name,state\n1,12" disc,failed\n2,"a"b"c,live\n \n3x,""',
        "_late/campaigns-201801.csv": to_csv_bytes(
            columns_2018, generate_records(columns_2018, 5)
        ),
        ".sync/deep/_er/x/campaigns-201612.csv": to_csv_bytes(
            columns_2016, generate_records(columns_2016, 5)
        ),
        ".sync/campaigns-201612.csv": b"",
        "_day=1/campaigns-201612.csv": to_csv_bytes(
            columns_2016, generate_records(columns_2016, 5)
        ),
        "header/campaigns-201801.csv": to_csv_bytes(columns_2018, []),
        "empty/campaigns-201801.csv": b"",
        "upload.csv": b"",
        "blank.csv": b"\r\n\n",
        "old-campaigns-201801.csv": b'ID,ID_,Name,name ,Editor-Pick,"a\nb"\n1,2,3,4,5,6,\n1\n',
        "a/campaigns-201801.csv.bak": duplicated_csv,
        "a/readme.txt": b"Not an export.\n",
    }


def tables():
    rng = random.Random(7)
    files = generate_landing_files(rng)
    return {
        "export_2016": generate_export_rows(rng, 2016, 300),
        "export_2018": generate_export_rows(rng, 2018, 300),
        "export_files": [
            (path, datetime(2018, 2, 1), content) for path, content in files.items()
        ],
        "campaigns": generate_campaign_rows(rng, 600),
        "model_scores": generate_score_rows(rng, 600),
        "column_notes": [
            ("id", ' The "key" '),
            ("Name", "wrong case"),
            ("town", "retired"),
        ],
    }


def write_tables(folder, rows_by_table, n_parts=3):
    for table_name, rows in rows_by_table.items():
        for part_index in range(n_parts):
            write_part(folder, table_name, part_index, rows[part_index::n_parts])
    return str(folder)


def write_part(folder, table_name, part_index, rows):
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[table_name], rows),
        table_dir / f"part-{part_index}.parquet",
    )


def write_files(folder, files):
    for relative_path, content in files.items():
        file_path = Path(folder) / relative_path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(content)
    return str(folder)
