"""Generators for a small test dataset in which nearly every value is an edge case.

All data is synthetic, including the malformed files and the user names.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_test_data_dir

MONEY_VALUES = [
    "$1,234.50",
    " $(12.00) ",
    "($5.00)",
    "$-",
    " $ -  ",
    "-$3.10",
    "$ 12",
    "1.005",
    "-1.005",
    "(0.004)",
    "-0",
    "50",
    "$50.00",
    "999,999.994",
    "1234567890123",
    "1.1234567",
    "1.",
    ".5",
    "+5",
    "1e3",
    "$",
    "$(75",
    "( 5)",
    "(-5)",
    "--5",
    "n/a",
    "",
    " ",
    None,
    "１２",
    "5 ",
    "\t7\n",
    "7\x7f",
    "1$2,3",
]
UNITS_SOLD_VALUES = [
    "1",
    "2",
    " 3 ",
    "3.0",
    "2.505",
    "-4",
    "0",
    "-0.004",
    "0.000001",
    "1,200",
    "12 pcs",
    "NaN",
    "",
    None,
]
COUNTRIES = [
    "Aland",
    " Aland\t",
    "ALAND",
    "Île",
    "Île",
    " Aland",
    "\U0001f600",
    "\ufffd",
    "a,b",
    "",
    " ",
    None,
]
PRODUCTS = [
    "lamp",
    "lamp ",
    "Lamp",
    '24" rack',
    "hinge, brass",
    "#1",
    "back\\slash",
    "",
    None,
]
YEARS = ["2021", "2022", "2022", " 2022 ", "2023", "2023"]
INVALID_YEARS = [
    "1899",
    "2100",
    "22",
    "２０２２",
    "a/b=c",
    "%41",
    "{*}",
    "..",
    "",
    " ",
    None,
]
INVALID_YEARS += [
    "a remark that slipped into the year, " * 9,
    "__HIVE_DEFAULT_PARTITION__",
]
MONTHS = ["1", "01", "2", " 3", "03", "10", "11", "12"]
INVALID_MONTHS = ["0", "13", "003", "x", "", None]
REMARKS = [
    None,
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "crlf\r\ninside",
    '"',
    "\\",
    '\\"',
    "#note",
    "nul\x00byte",
]
ANSWERS = [
    " 3 ",
    "\t5\n",
    "4.0",
    "0",
    "6",
    "99",
    "-1",
    "1,2",
    "３",
    "not sure",
    "null",
    " ",
    "a:b, c",
    "lone\rreturn",
    *REMARKS,
]
USERS = [
    "ann",
    "Ann",
    " ann",
    "bob",
    "cy",
    "dee",
    "eve",
    "lake",
    "",
    "\U0001f600",
    "\ufffd",
    None,
]
SERVICES = ["lake", "Lake", "bus", "mart", "s5", "s6", "s7", "", None]
SITES = ["", "hub", "hub", "Hub", *"abcdefgh"]
RESOURCE_TYPES = ["path", "path", "path", "schema", None]
RESOURCE_PATTERNS = [
    "*",
    "/*",
    "/",
    "",
    "/a",
    "/a/",
    "/a/*",
    "/ab",
    "/a/b",
    "/a//b",
    "/A/b",
    "/a/*/c",
    "/a/b/c",
    "a_*",
    "a_b",
    "axb",
    "%",
    None,
]
TEXT_LINES = [
    "",
    " ",
    "   ",
    "a",
    "a a a",
    " a",
    "a  b ",
    "A a, a",
    "a\tb",
    "\t",
    "\U0001f600 \ufffd",
    "x\ny z",
    "x\r\ny",
    "x\r",
    "a b",
]

_BRANDS = ["North & Co", "sun.ray", "Zed", "äpfel", "value"]
_QUESTION_CODES = [
    f"{topic}{i}"
    for topic in ("quiet-", "price.", "re buy_", "look`")
    for i in range(len(_BRANDS))
]


def _random_timestamp(rng: random.Random, first_year: int = 2023) -> datetime:
    """Return a timestamp on or near a quarter boundary, drawn from a set small enough to produce ties."""
    quarter_start = datetime(
        rng.randint(first_year, 2023), rng.choice([1, 4, 7, 10]), 1
    )
    return quarter_start + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1, 1_800_000_000])
    )


def _generate_sale(rng: random.Random) -> dict:
    year = rng.choice(YEARS)
    month = rng.choice(MONTHS)
    sales = rng.choice([50, 50, rng.randint(1, 300), rng.randint(1, 20) ** 4])
    cogs = rng.randint(1, 9000)
    sale = {
        "segment": rng.choice(["Schools", " Schools", "", None]),
        "country": rng.choice(COUNTRIES),
        "product": rng.choice(PRODUCTS),
        "units_sold": rng.choice(UNITS_SOLD_VALUES[:5]),
        "net_sales": f"${sales:,}",
        "cogs": f"{cogs}.00",
        "profit": f"{sales - cogs + rng.choice([0, 0, 0.01, 0.02]):.2f}",
        "sale_date": f"{year.strip()}/{month.strip()}/{rng.choice(['7', '07', '29'])}",
        "month_number": month,
        "sale_year": year,
        "remark": rng.choice(REMARKS),
    }
    edge_cases = dict.fromkeys(["net_sales", "cogs", "profit"], MONEY_VALUES) | {
        "units_sold": UNITS_SOLD_VALUES,
        "sale_year": INVALID_YEARS,
        "month_number": INVALID_MONTHS,
        "sale_date": [
            " 2022-3/7 ",
            "2024/2/29",
            "2022/0/1",
            "1899/1/1",
            "2022/3/7 10:00",
            "7/3/2022",
            "",
            None,
        ],
    }
    return sale | {
        name: rng.choice(pool)
        for name, pool in edge_cases.items()
        if rng.random() < (0.3 if pool is MONEY_VALUES else 0.03)
    }


def _generate_ledger_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "record_id": i,
            "exported_at": _random_timestamp(rng, 2021),
            **_generate_sale(rng),
        }
        for i in range(1200)
    ]
    duplicates_with_new_ids = [
        {**row, "record_id": -i} for i, row in enumerate(rows[:60], 1)
    ]
    return rows + duplicates_with_new_ids + rows[30:90] + [rows[0]] * 40


def _generate_sales_csv(rng: random.Random) -> str:
    headers = {
        "segment": "Segment",
        "country": " COUNTRY （国） ",
        "product": 'Product (a, "b")',
        "units_sold": "Units Sold(x)（y）",
        "net_sales": "Sales (net\nof tax)",
        "cogs": "cogs",
        "profit": "\tProfit",
        "sale_date": "Date",
        "month_number": "Month_Number",
        "sale_year": "Year",
        "remark": "Remark",
    }
    headers.pop(rng.choice(["segment", "remark", "profit", None, None]), None)
    headers |= rng.choice(
        [
            {},
            {},
            {},
            {"x": "Order  Desk"},
            {"x": "a.b`c"},
            {"x": "body"},
            {"x": "(note)"},
            {"x": "sales"},
            {"x": ""},
        ]
    )
    column_order = rng.sample(list(headers), len(headers))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", line_ending * 2]))
    writer.writerow(headers[name] for name in column_order)
    for _ in range(rng.choice([0, 5, 30])):
        sale = _generate_sale(rng)
        fields = [sale.get(name, " desk ") for name in column_order]
        writer.writerow(
            rng.choice(
                [fields] * 12
                + [
                    fields[:4],
                    [*fields, "stray"],
                    [],
                    [" "],
                    [""],
                    [""] * len(column_order),
                ]
            )
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _generate_file_rows(rng: random.Random, bodies: list) -> list[dict]:
    bodies = [*bodies, None, None, "", "", "\n\r\n", " ", *bodies[:3], bodies[0]]
    return [
        {
            "file_id": 99 - i,
            "file_name": f"file {i % 7}",
            "received_at": _random_timestamp(rng, 2022),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _generate_survey_tables(rng: random.Random) -> dict[str, pa.Table]:
    quiet, price, rebuy, look = (
        _QUESTION_CODES[i : i + len(_BRANDS)]
        for i in range(0, len(_QUESTION_CODES), len(_BRANDS))
    )
    mapping_rows = [
        ["runs quietly", *quiet],
        ["runs quietly", *quiet],
        ["is cheap, or: not", *price[:3], None, ""],
        [
            "is cheap, or: not",
            look[0],
            "a stale code",
            f" {price[2]}",
            price[3].upper(),
            "market",
        ],
        ["is one I would buy again", *rebuy],
        ["", *look[:4], quiet[0]],
        [None, *price[:4], None],
        ["is never asked", *[None] * len(_BRANDS)],
    ]
    responses = []
    for row_id in range(240):
        known_brands, base_rating = rng.sample(
            range(len(_BRANDS)), rng.randint(0, 5)
        ), rng.randint(1, 5)
        spread = rng.choice([0, 1, 1, 2])
        answers = {
            code: (
                rng.choice(ANSWERS)
                if rng.random() < 0.1 * spread
                else str(min(5, max(1, base_rating + rng.randint(-spread, spread))))
            )
            for i, code in enumerate(_QUESTION_CODES)
            if i % len(_BRANDS) in known_brands
        }
        metadata = {
            "response_id": rng.choice(
                [None, "", " ", "r1", " r1", "R1", "#2", *[f"r{row_id % 90}"] * 9]
            ),
            "end_date": rng.choice(
                [
                    "2022-12-31 10:00",
                    " 2023-01-05",
                    "2023-02-",
                    "2023-04-01 1 2",
                    "2023-13-01",
                    "2023/01/05",
                    "",
                    None,
                ]
            ),
            "market": rng.choice(COUNTRIES),
            "age_band": rng.choice(["young", " young", "old", "OLD", "", None]),
            "duration_seconds": rng.choice([*UNITS_SOLD_VALUES, "16", "600"]),
            "preferred_brand": rng.choice([*_BRANDS, " Zed ", "zed", None]),
            "panel_tags": rng.choice(
                [None, "", ",", "a:b", " a : b ,a:b,", "start:10:30,panel:,bare,:x"]
            ),
        }
        responses.append(
            {
                "row_id": row_id,
                "exported_at": _random_timestamp(rng),
                **metadata,
                **answers,
            }
        )
    columns = [
        ("row_id", pa.int64()),
        ("exported_at", pa.timestamp("us")),
        *((name, pa.string()) for name in [*metadata, *_QUESTION_CODES]),
    ]
    return {
        "survey_mapping": pa.Table.from_pylist(
            [dict(zip(["attribute", *_BRANDS], row)) for row in mapping_rows]
        ),
        "survey_responses": pa.Table.from_pylist(responses, pa.schema(columns)),
    }


def _random_nullable_list(
    rng: random.Random, make_element, max_size: int
) -> list | None:
    """Return a random list that may be null, be empty, or contain nulls."""
    if rng.random() < 0.08:
        return None
    return [
        None if rng.random() < 0.06 else make_element()
        for _ in range(rng.randint(0, max_size))
    ]


def _generate_policy(rng: random.Random) -> dict:
    def random_flag():
        return rng.choice([True, True, True, False, None])

    def generate_item():
        return {
            "accesses": _random_nullable_list(
                rng,
                lambda: {
                    "access_type": rng.choice(["view", "view", "post", None]),
                    "is_allowed": random_flag(),
                },
                3,
            ),
            "users": _random_nullable_list(rng, lambda: rng.choice(USERS), 4),
            "user_groups": _random_nullable_list(
                rng, lambda: rng.choice(["team", "ann"]), 1
            ),
            "delegate_admin": rng.choice([True, False, False, None]),
        }

    def generate_resource():
        return {
            "kind": rng.choice(RESOURCE_TYPES),
            "patterns": _random_nullable_list(
                rng, lambda: rng.choice(RESOURCE_PATTERNS), 4
            ),
            "is_excludes": rng.choice([True, False, False, False, None]),
            "is_recursive": random_flag(),
        }

    return {
        "policy_id": rng.choice([*range(12), None]),
        "policy_version": rng.choice([1, 2, None]),
        "service": rng.choice(SERVICES + ["lake"] * 6),
        "policy_name": rng.choice(REMARKS),
        "policy_priority": rng.choice([0, 0, 1, None]),
        "is_enabled": random_flag(),
        "resources": _random_nullable_list(rng, generate_resource, 2),
        **{
            name: _random_nullable_list(rng, generate_item, 3)
            for name in (
                "policy_items",
                "deny_policy_items",
                "allow_exceptions",
                "deny_exceptions",
            )
        },
    }


def _generate_policy_json(rng: random.Random) -> str:
    def drop_random_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def generate_raw_policy() -> dict:
        resource_types = rng.sample(["path", "Path", "a.b", "é", ""], rng.randint(0, 3))
        return drop_random_fields(
            {
                "id": rng.choice([1, 2**40, None]),
                "version": 3,
                "service": rng.choice(SERVICES),
                "Service": "another member",
                "name": rng.choice(REMARKS),
                "description": rng.choice(TEXT_LINES),
                "isEnabled": rng.choice([True, False, None]),
                "resources": rng.choice(
                    [
                        None,
                        *[
                            {
                                kind: rng.choice([None, {}, {"values": ["*"]}])
                                for kind in resource_types
                            }
                        ]
                        * 4,
                    ]
                ),
                "policyItems": _random_nullable_list(
                    rng,
                    lambda: drop_random_fields(
                        {
                            "users": _random_nullable_list(
                                rng, lambda: rng.choice(USERS), 2
                            ),
                            "conditions": [],
                        }
                    ),
                    3,
                ),
                "denyPolicyItems": [{"users": ["denied"]}],
            }
        )

    document = drop_random_fields(
        {
            "metaDataInfo": drop_random_fields({"Host name": 'h"1'}),
            "policies": _random_nullable_list(rng, generate_raw_policy, 4),
            "totalCount": 9,
        }
    )
    return json.dumps(
        document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def generate_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables, keyed by table name."""
    rng = random.Random(seed)
    truncated_json = (
        '{"policies": [{"service": "cut", "policyItems": [{"users": ["lost"]}]}'
    )
    invalid_bodies = [
        truncated_json,
        truncated_json + "]",
        f"[{truncated_json}]}}]",
        "null",
        "7",
        "try again later",
        "{'policies': []}",
        "\x01",
    ]
    rows = {
        "ledger_rows": _generate_ledger_rows(rng),
        "ledger_files": _generate_file_rows(
            rng, [_generate_sales_csv(rng) for _ in range(40)]
        ),
        "policy_files": _generate_file_rows(
            rng,
            [
                *(_generate_policy_json(rng) for _ in range(30)),
                "\n {} \n",
                *invalid_bodies,
            ],
        ),
        "policy_exports": [
            {
                "export_id": 500 - i,
                "site": rng.choice(SITES),
                "exported_at": _random_timestamp(rng),
            }
            | {
                "policies": _random_nullable_list(
                    rng, lambda: _generate_policy(rng), 16
                )
            }
            for i in range(70)
        ],
        "text_lines": [
            {
                "line_id": i,
                "file_id": rng.randint(1, 60),
                "written_at": _random_timestamp(rng),
                "line_text": rng.choice(TEXT_LINES),
            }
            for i in range(300)
        ],
        "documents": [
            {
                "doc_id": i,
                "lang": rng.choice(["en", " en", "", None]),
                "text": rng.choice([None, "", "\n".join(rng.sample(TEXT_LINES, 4))]),
            }
            for i in range(60)
        ],
        "user_groups": [
            {
                "membership_id": i,
                "site": rng.choice(SITES),
                "group_name": rng.choice(["team", "ann", "Team", None]),
            }
            | {"user_name": rng.choice(USERS)}
            for i in range(120)
        ],
        "service_resources": [
            {
                "resource_id": i,
                "site": rng.choice(SITES),
                "service": rng.choice(SERVICES + ["lake"] * 6),
            }
            | {
                "parts": _random_nullable_list(
                    rng,
                    lambda: {
                        "kind": rng.choice(RESOURCE_TYPES),
                        "name": rng.choice(RESOURCE_PATTERNS),
                    },
                    3,
                )
            }
            for i in range(900)
        ],
    }
    schemas = {
        name: pq.read_schema(f"{get_test_data_dir('sf0.001')}/{name}.parquet")
        for name in rows
    }
    return {
        name: pa.Table.from_pylist(rows[name], schemas[name]) for name in rows
    } | _generate_survey_tables(rng)


def write_data_dir(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to `data_dir` as three Parquet files, so that equal keys are read by different tasks."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], data_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(data_dir)
