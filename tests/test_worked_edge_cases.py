"""Tests for audit, merge and split queries on small, deliberately dirty inputs with hand-computed expected values."""

import json
from datetime import datetime
from math import log

import pyarrow as pa
import pytest

from tests import awkward
from tests.support import assert_rows_equal
from tidymill.cli import QUERIES

JUNE = datetime(2023, 6, 1)
AUGUST = datetime(2023, 8, 1)


def make_sale(record_id, **overrides):
    amounts = {"units_sold": "1", "net_sales": "30", "cogs": "10", "profit": "20"}
    period = {
        "exported_at": JUNE,
        "sale_date": "2023/10/7",
        "month_number": "10",
        "sale_year": "2023",
    }
    return {
        "record_id": record_id,
        "country": "A",
        "product": "lamp",
        **amounts,
        **period,
        **overrides,
    }


def files(*bodies):
    return [
        {"file_id": i, "file_name": f"f{i}", "received_at": JUNE, "body": body}
        for i, body in enumerate(bodies, 1)
    ]


def make_read_policy_items(*users):
    return [
        {
            "users": users,
            "accesses": [{"access_type": "read", "is_allowed": True}],
            "delegate_admin": False,
        }
    ]


def policy(policy_id, service, version=1, **item_lists):
    return {
        "policy_id": policy_id,
        "policy_version": version,
        "service": service,
        "is_enabled": True,
        **item_lists,
    }


def export(export_id, exported_at, *policies):
    return {
        "export_id": export_id,
        "site": "s",
        "exported_at": exported_at,
        "policies": policies,
    }


LEDGER = {
    "ledger_rows": [
        make_sale(1),
        make_sale(
            2,
            country=" B",
            product="desk",
            units_sold="-2",
            net_sales="$(5)",
            cogs="5",
            profit="-10",
        ),
        make_sale(3, country=" ", units_sold="1,200", profit="20.02"),
        make_sale(4, net_sales="n/a", month_number="9"),
    ]
}
# The quartiles are 5 and 15, so the upper outlier threshold is exactly 45.
OUTLIER_BOUNDARY_LEDGER = {
    "ledger_rows": [
        make_sale(amount, net_sales=str(amount)) for amount in [*range(1, 19), 45, 46]
    ]
}
# Prices are 1, 2 and 4, with units = 16 / price**2.
ELASTICITY_LEDGER = {
    "ledger_rows": [
        make_sale(i, units_sold=str(16 >> i % 3 * 2), net_sales=str(16 >> i % 3))
        for i in range(30)
    ]
}

RAGGED_CSV = (
    "Country,Product,Units Sold,Sales,COGS,Profit,Date,Month Number,Year\n"
    'A,"two\nlines",1,1,1,0,x,1,2023\n\nA,lamp\r\n,,,,,,,,,\n'
)
SALES_FILES = {
    "ledger_files": files(RAGGED_CSV, RAGGED_CSV, None, "a,A\n1", "Country\n")
}
HEADERS = {"ledger_files": files(' Units  Sold (pcs) ,"a,b",(x),A,a\n1', "")}

SURVEY = {
    "survey_mapping": {
        "attribute": ["fast", "quiet"],
        "X": ["fx", "qx"],
        "Y": ["fy", None],
    },
    "survey_responses": {
        "row_id": [1, 2, 3],
        "exported_at": [JUNE, AUGUST, AUGUST],
        "response_id": ["r1", " r1 ", None],
        "end_date": ["2023-06-01", "2023-08-01", None],
        "duration_seconds": ["2", "1", "x"],
        "panel_tags": ["start:10:30,,panel:", None, ""],
        "fx": ["5", " 4", None],
        "qx": ["too loud", None, "loud\nLoud"],
        "fy": ["2", None, ""],
    },
}

RAW_POLICY = {
    "id": 7,
    "name": "café",
    "resources": {"schema": {}, "field": {}},
    "policyItems": [{}, {}],
}
POLICY_EXPORT_JSON = json.dumps(
    {"metaDataInfo": {"Host name": "h"}, "policies": [None, RAW_POLICY]}, indent=1
)
POLICY_FILES = {"policy_files": files(POLICY_EXPORT_JSON, "{}", '{"policies": [', " ")}

CONFLICTING_POLICY_ITEMS = {
    "policy_items": make_read_policy_items("ann", "bo", "cy"),
    "deny_policy_items": make_read_policy_items("bo", "cy"),
    "allow_exceptions": make_read_policy_items("cy"),
}
EXPORTS = {
    "policy_exports": [
        export(
            1,
            JUNE,
            policy(1, "lake"),
            policy(2, "queue", policy_items=make_read_policy_items("dee")),
        ),
        export(2, AUGUST, policy(1, "lake", 2, **CONFLICTING_POLICY_ITEMS)),
    ]
}
USERS_BY_SERVICE = {
    **dict.fromkeys("abc", ["ann", "bo", "cy"]),
    "d": ["ann", "bo"],
    "e": ["ann"],
    "z": ["dee"],
}
GRANTS = [
    policy(i, service, policy_items=make_read_policy_items(*users))
    for i, (service, users) in enumerate(USERS_BY_SERVICE.items())
]
SHARED_SERVICES = {"policy_exports": [export(1, JUNE, *GRANTS)]}

TEXTS = {
    "text_lines": {"line_id": [1, 2, 3], "line_text": [" a  b ", "", "  "]},
    "documents": {
        "doc_id": [1, 2, 3, 4],
        "text": ["a a\nb\tc", "a", "a", None],
        "lang": ["en", "en", None, "en"],
    },
}

CASES = {
    "financial_reports_signed": (
        LEDGER,
        [
            ("sales", "2023-10", "A", "30.00", 1),
            ("sales", "2023-10", None, "30.00", 1),
            ("sales", "2023-10", "B", "-5.00", 3),
            ("profit_ratio", "2023-10", None, "2.00", 1),
            ("profit_ratio", "2023-10", "A", "2.00", 2),
            ("profit_ratio", "2023-10", "B", "-2.00", 3),
            ("units", "2023-10", "lamp", "1.00", 1),
            ("units", "2023-10", "desk", "-2.00", 2),
            ("low_profit", "2023-10", "desk", "-10.00", 1),
            ("low_profit", "2023-10", "lamp", "40.02", 2),
            ("sales", "2023-9", "A", None, 1),
            ("profit_ratio", "2023-9", "A", "2.00", 1),
            ("units", "2023-9", "lamp", "1.00", 1),
            ("low_profit", "2023-9", "lamp", "20.00", 1),
        ],
    ),
    "financial_period_read": (
        LEDGER,
        [
            (1, "A", "lamp", "1", "30", "10", "20", "2023", "10"),
            (2, "B", "desk", "-2", "$(5)", "5", "-10", "2023", "10"),
            (3, None, "lamp", "1,200", "30", "10", "20.02", "2023", "10"),
        ],
    ),
    "ledger_validation": (LEDGER, [(3, "country,units,balance"), (4, "money,period")]),
    "ledger_column_profile": (
        LEDGER,
        [
            ("segment", 4, 4, 0, 0, 0, None),
            ("country", 4, 0, 1, 2, 2, 2),
            ("product", 4, 0, 0, 0, 2, 4),
            ("units_sold", 4, 0, 0, 0, 3, 5),
            ("net_sales", 4, 0, 0, 0, 3, 4),
            ("cogs", 4, 0, 0, 0, 2, 2),
            ("profit", 4, 0, 0, 0, 3, 5),
            ("sale_date", 4, 0, 0, 0, 1, 9),
            ("month_number", 4, 0, 0, 0, 2, 2),
            ("sale_year", 4, 0, 0, 0, 1, 4),
            ("remark", 4, 4, 0, 0, 0, None),
        ],
    ),
    "product_sales_outliers": (
        OUTLIER_BOUNDARY_LEDGER,
        [(46, "lamp", 46.0, 5.0, 15.0)],
    ),
    "product_price_elasticity": (ELASTICITY_LEDGER, [("lamp", 30, -2.0, log(16))]),
    "ledger_file_audit": (
        SALES_FILES,
        [
            (1, "ok", 3, 1, 1, None),
            (2, "ok", 3, 1, 1, 1),
            (3, "empty", 0, 0, 0, None),
            (4, "bad_header", 1, 1, 0, None),
            (5, "missing_columns", 0, 0, 0, None),
        ],
    ),
    "normalize_headers": (
        HEADERS,
        [
            (1, 1, " Units  Sold (pcs) ", "Units__Sold", None),
            (1, 2, "a,b", "a,b", None),
            (1, 3, "(x)", "", "empty"),
            (1, 4, "A", "A", "repeated"),
            (1, 5, "a", "a", "repeated"),
        ],
    ),
    "survey_pack_answers": (
        SURVEY,
        [
            (1, "r1", "fx:5,qx:too loud,fy:2", 3),
            (2, " r1 ", "fx: 4", 1),
            (3, None, "qx:loud\nLoud,fy:", 2),
        ],
    ),
    "survey_split_tags": (
        SURVEY,
        [
            (1, 1, "start", "10"),
            (1, 2, "", None),
            (1, 3, "panel", ""),
            (3, 1, "", None),
        ],
    ),
    "survey_response_quality": (
        SURVEY,
        [(1, 3, 2, False, True), (2, 1, 1, False, False), (3, 2, 0, False, False)],
    ),
    "survey_response_upsert": (SURVEY, [("r1", 2, "2023-08-01", 1)]),
    "brand_score_matrix": (SURVEY, [("fast", 4.5, 2.0), ("quiet", None, None)]),
    "brand_comment_words": (
        SURVEY,
        [("X", "loud", 2, 1), ("X", "Loud", 1, 2), ("X", "too", 1, 3)],
    ),
    "policy_file_audit": (
        POLICY_FILES,
        [
            (1, "ok", 2),
            (2, "no_policies", 0),
            (3, "malformed", None),
            (4, "empty", None),
        ],
    ),
    "policy_catalog": (
        POLICY_FILES,
        [(1, 2, "h", 7, None, None, "café", None, None, "field,schema", 2)],
    ),
    "policy_items_tagged": (
        EXPORTS,
        [
            ("s", 1, "lake", "policy_items", "ann", False),
            ("s", 1, "lake", "policy_items", "bo", False),
            ("s", 1, "lake", "policy_items", "cy", False),
            ("s", 1, "lake", "deny_policy_items", "bo", False),
            ("s", 1, "lake", "deny_policy_items", "cy", False),
            ("s", 1, "lake", "allow_exceptions", "cy", False),
        ],
    ),
    "policy_current_upsert": (
        EXPORTS,
        [("s", 1, 2, 2, "lake", True, False), ("s", 2, 1, 1, "queue", True, True)],
    ),
    "policy_access_conflicts": (
        EXPORTS,
        [
            ("s", "lake", "ann", "read", "allowed"),
            ("s", "lake", "bo", "read", "conflict"),
            ("s", "lake", "cy", "read", "denied"),
        ],
    ),
    "policy_similar_users": (SHARED_SERVICES, [("ann", "bo", 4, 0.8)]),
    "policy_access_components": (
        SHARED_SERVICES,
        [
            *(("user", user, "a", 3, 5) for user in ("ann", "bo", "cy")),
            *(("service", service, "a", 3, 5) for service in "abcde"),
            ("user", "dee", "z", 1, 1),
            ("service", "z", "z", 1, 1),
        ],
    ),
    "tokenize": (TEXTS, [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, "")]),
    "document_word_count": (
        TEXTS,
        [("en", "a", 3, 2), ("en", "b\tc", 1, 1), (None, "a", 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def schemas():
    return {name: table.schema for name, table in awkward.generate_tables().items()}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, schemas, tmp_path, name):
    inputs, expected = CASES[name]
    tables = {
        table_name: (
            pa.table(data)
            if isinstance(data, dict)
            else pa.Table.from_pylist(data, schemas[table_name])
        )
        for table_name, data in inputs.items()
    }
    assert_rows_equal(
        QUERIES[name](spark, awkward.write_data_dir(tmp_path, tables)), expected
    )
