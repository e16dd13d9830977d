"""Tests for report queries on small synthetic inputs with hand-computed expected values."""

from datetime import date, datetime
from math import log, sqrt

import pyarrow as pa
import pytest

from tests import awkward
from tests.support import assert_rows_equal
from tidymill.cli import QUERIES


def make_sale(
    record_id,
    country,
    product,
    year,
    month,
    units,
    sales,
    profit,
    exported_at=datetime(2021, 12, 31),
):
    return {
        "record_id": record_id,
        "exported_at": exported_at,
        "country": country,
        "product": product,
        "units_sold": units,
        "net_sales": sales,
        "cogs": "10",
        "profit": profit,
        "sale_date": f"{year}/{month}/7",
        "month_number": month,
        "sale_year": year,
    }


def policy(policy_id, service, path, *users):
    return {
        "policy_id": policy_id,
        "service": service,
        "is_enabled": True,
        "resources": [{"kind": "path", "patterns": [path], "is_recursive": True}],
        "policy_items": [{"users": users, "delegate_admin": users == ("cy",)}],
    }


def january_date(day):
    return datetime(2023, 1, day)


INPUT_TABLES = {
    "ledger_rows": [
        make_sale(1, "A", "lamp", "2021", "12", "2", "$20", "(5)"),
        make_sale(2, "A", "lamp", "2022", "1", "3", "$30.00", "-1"),
        make_sale(3, "A", "lamp", "2022", "01", "3", "30", "-1", datetime(2022, 2, 10)),
        make_sale(4, "B", "desk", "2021", "12", "1", "25", "4"),
        make_sale(5, "B", "desk", "2022", "2", "-1", "(10)", "-2"),
        make_sale(6, "B", "hook", "2022", "1", "5", "5", "1"),
    ],
    "policy_exports": [
        {
            "export_id": 1,
            "site": "s",
            "exported_at": january_date(1),
            "policies": [policy(1, "lake", "/a", "ann")],
        },
        {"export_id": 2, "site": "s", "exported_at": january_date(2), "policies": []},
        {
            "export_id": 3,
            "site": "s",
            "exported_at": january_date(3),
            "policies": [
                policy(1, "lake", "/a", "ann"),
                policy(2, "lake", "/ab"),
                policy(3, "lake", "/*", "cy"),
            ],
        },
    ],
    "text_lines": [
        {
            "line_id": 1,
            "file_id": 1,
            "written_at": january_date(1),
            "line_text": "a  b a",
        },
        {"line_id": 2, "file_id": 2, "written_at": january_date(1), "line_text": "a a"},
    ],
}

SURVEY_MAPPING = {"attribute": ["fast", "quiet"], "X": ["fx", "qx"], "Y": ["fy", None]}
RESPONSES = {
    "row_id": [1, 2, 3, 4],
    "end_date": ["2022-12-30", "2023-01-02", "2023-01-03", "2023-01-04"],
    "market": ["north"] * 4,
    "fx": ["2", "5", " 4", "3"],
    "qx": ["1", "4", "n/a", None],
    "fy": ["2", None, None, "5"],
}

EXPECTED = {
    "clean_money_columns": [
        (1, 20.0, 10.0, -5.0),
        (2, 30.0, 10.0, -1.0),
        (3, 30.0, 10.0, -1.0),
        (4, 25.0, 10.0, 4.0),
        (5, -10.0, 10.0, -2.0),
        (6, 5.0, 10.0, 1.0),
    ],
    "financial_prepare": [
        (1, "A", "lamp", 2.0, 20.0, 10.0, 5.0, "2021-12"),
        (2, "A", "lamp", 3.0, 30.0, 10.0, 0.0, "2022-1"),
        (3, "A", "lamp", 3.0, 30.0, 10.0, 0.0, "2022-01"),
        (4, "B", "desk", 1.0, 25.0, 10.0, 4.0, "2021-12"),
        (5, "B", "desk", -1.0, 10.0, 10.0, 0.0, "2022-2"),
        (6, "B", "hook", 5.0, 5.0, 10.0, 1.0, "2022-1"),
    ],
    "financial_rollup": [
        (0, None, None, None, None, 6, 13.0, 100.0, 60.0, -4.0, -4 / 60),
        (1, 2021, None, None, None, 2, 3.0, 45.0, 20.0, -1.0, -0.05),
        (1, 2022, None, None, None, 4, 10.0, 55.0, 40.0, -3.0, -0.075),
        (2, 2021, "2021-12", None, None, 2, 3.0, 45.0, 20.0, -1.0, -0.05),
        (2, 2022, "2022-01", None, None, 3, 11.0, 65.0, 30.0, -1.0, -1 / 30),
        (2, 2022, "2022-02", None, None, 1, -1.0, -10.0, 10.0, -2.0, -0.2),
        (3, 2021, "2021-12", "A", None, 1, 2.0, 20.0, 10.0, -5.0, -0.5),
        (3, 2021, "2021-12", "B", None, 1, 1.0, 25.0, 10.0, 4.0, 0.4),
        (3, 2022, "2022-01", "A", None, 2, 6.0, 60.0, 20.0, -2.0, -0.1),
        (3, 2022, "2022-01", "B", None, 1, 5.0, 5.0, 10.0, 1.0, 0.1),
        (3, 2022, "2022-02", "B", None, 1, -1.0, -10.0, 10.0, -2.0, -0.2),
        (4, 2021, "2021-12", "A", "lamp", 1, 2.0, 20.0, 10.0, -5.0, -0.5),
        (4, 2021, "2021-12", "B", "desk", 1, 1.0, 25.0, 10.0, 4.0, 0.4),
        (4, 2022, "2022-01", "A", "lamp", 2, 6.0, 60.0, 20.0, -2.0, -0.1),
        (4, 2022, "2022-01", "B", "hook", 1, 5.0, 5.0, 10.0, 1.0, 0.1),
        (4, 2022, "2022-02", "B", "desk", 1, -1.0, -10.0, 10.0, -2.0, -0.2),
    ],
    "sales_report_preview": [
        (1, "2022-01", "A", "lamp", 60.0),
        (2, "2021-12", "B", "desk", 25.0),
        (3, "2021-12", "A", "lamp", 20.0),
        (4, "2022-01", "B", "hook", 5.0),
        (5, "2022-02", "B", "desk", -10.0),
    ],
    "financial_totals_merge": [
        ("2021-12", "A", "lamp", 1, 20.0, 10.0, -5.0, "kept"),
        ("2021-12", "B", "desk", 1, 25.0, 10.0, 4.0, "kept"),
        ("2022-01", "A", "lamp", 2, 60.0, 20.0, -2.0, "kept"),
        ("2022-01", "B", "hook", 1, 5.0, 10.0, 1.0, "kept"),
        ("2022-02", "B", "desk", 1, -10.0, 10.0, -2.0, "kept"),
    ],
    "unpivot_mapping": [
        ("fast", "X", "fx", "ok"),
        ("fast", "Y", "fy", "ok"),
        ("quiet", "X", "qx", "ok"),
        ("quiet", "Y", None, "blank"),
    ],
    "survey_answers_labelled": [
        (1, "fx", "X", "fast", "2"),
        (1, "qx", "X", "quiet", "1"),
        (1, "fy", "Y", "fast", "2"),
        (2, "fx", "X", "fast", "5"),
        (2, "qx", "X", "quiet", "4"),
        (3, "fx", "X", "fast", " 4"),
        (3, "qx", "X", "quiet", "n/a"),
        (4, "fx", "X", "fast", "3"),
        (4, "fy", "Y", "fast", "5"),
    ],
    "monthly_top_countries_by_sales": [
        ("B", "2021-12", "25.00", 1),
        ("A", "2021-12", "20.00", 2),
        ("A", "2022-1", "30.00", 1),
        ("B", "2022-1", "5.00", 2),
        ("A", "2022-01", "30.00", 1),
        ("B", "2022-2", "10.00", 1),
    ],
    "monthly_top_countries_by_profit_ratio": [
        ("A", "2021-12", "0.50", 1),
        ("B", "2021-12", "0.40", 2),
        ("B", "2022-1", "0.10", 1),
        ("A", "2022-1", "0.00", 2),
        ("A", "2022-01", "0.00", 1),
        ("B", "2022-2", "0.00", 1),
    ],
    "monthly_top_products_by_units": [
        ("lamp", "2021-12", 2.0, 1),
        ("desk", "2021-12", 1.0, 2),
        ("hook", "2022-1", 5.0, 1),
        ("lamp", "2022-1", 3.0, 2),
        ("lamp", "2022-01", 3.0, 1),
        ("desk", "2022-2", -1.0, 1),
    ],
    "monthly_bottom_products_by_profit": [
        ("desk", "2021-12", "4.00", 1),
        ("lamp", "2021-12", "5.00", 2),
        ("lamp", "2022-1", "0.00", 1),
        ("hook", "2022-1", "1.00", 2),
        ("lamp", "2022-01", "0.00", 1),
        ("desk", "2022-2", "0.00", 1),
    ],
    "product_abc_classes": [
        ("lamp", 80.0, 1, 0.8, "A"),
        ("desk", 15.0, 2, 0.95, "B"),
        ("hook", 5.0, 3, 1.0, "C"),
    ],
    "product_loss_streaks": [("lamp", "2021-12", "2022-01", 2, -7.0)],
    "product_sales_trend": [
        ("lamp", "2021-12", 20.0, 20.0, 20.0, None),
        ("lamp", "2022-01", 60.0, 60.0, 80.0, None),
        ("desk", "2021-12", 25.0, 25.0, 25.0, None),
        ("desk", "2022-01", 0.0, 0.0, 25.0, None),
        ("desk", "2022-02", -10.0, -10.0, 15.0, None),
        ("hook", "2022-01", 5.0, 5.0, 5.0, None),
    ],
    "price_volume_bridge": [("lamp", 2022, 60.0, 20.0, 40.0, 0.0)],
    "country_rank_moves": [
        ("2021-12", "B", 25.0, 25 / 45, 1, None, None),
        ("2021-12", "A", 20.0, 20 / 45, 2, None, None),
        ("2022-01", "A", 60.0, 60 / 65, 1, 2, 1),
        ("2022-01", "B", 5.0, 5 / 65, 2, 1, -1),
        ("2022-02", "B", -10.0, 1.0, 1, 2, 1),
    ],
    "ledger_late_bookings": [
        ("2021-12", "A", 1, 0, 20.0, 0.0, None),
        ("2021-12", "B", 1, 0, 25.0, 0.0, None),
        ("2022-01", "A", 2, 1, 60.0, 30.0, 10),
        ("2022-01", "B", 1, 0, 5.0, 0.0, None),
        ("2022-02", "B", 1, 0, -10.0, 0.0, None),
    ],
    "ledger_double_bookings": [(2, "A", "lamp", date(2022, 1, 7), 3.0, 30.0, 2)],
    "policy_access_history": [
        ("s", "lake", "ann", 1, january_date(1), january_date(2), 1),
        ("s", "lake", "ann", 3, january_date(3), None, 1),
        ("s", "lake", "cy", 3, january_date(3), None, 1),
    ],
    "policy_access_changes": [
        ("s", 2, "lake", "ann", "removed"),
        ("s", 3, "lake", "ann", "added"),
        ("s", 3, "lake", "cy", "added"),
    ],
    "policy_path_overlaps": [("s", "lake", 3, 1), ("s", "lake", 3, 2)],
    "policy_user_summary": [
        ("ann", 1, 1, ["lake"], False),
        ("cy", 1, 1, ["lake"], True),
    ],
    "policy_user_services": [("ann", "lake"), ("cy", "lake")],
    "policy_wildcard_grants": [("s", "lake", "cy", True)],
    "brand_monthly_shifts": [
        ("X", "fast", "2022-12", 1, 0.0, None, None),
        ("X", "fast", "2023-01", 3, 2 / 3, 0.0, 2 / 3 / sqrt(1 / 3)),
        ("X", "quiet", "2022-12", 1, 0.0, None, None),
        ("X", "quiet", "2023-01", 1, 1.0, 0.0, sqrt(2)),
        ("Y", "fast", "2022-12", 1, 0.0, None, None),
        ("Y", "fast", "2023-01", 1, 1.0, 0.0, sqrt(2)),
    ],
    "brand_attribute_scores": [
        ("north", "X", "fast", 4, 3.5, sqrt(5 / 3), 0.5),
        ("north", "X", "quiet", 2, 2.5, sqrt(4.5), 0.5),
        ("north", "Y", "fast", 2, 3.5, sqrt(4.5), 0.5),
    ],
    "monthly_top_brands": [("2023-01", "fast", "X", 3, 4.0, 1)],
    "brand_head_to_head": [("fast", "X", "Y", 0, 1, 1)],
    "attribute_correlations": [("fast", "quiet", 2, 1.0)],
    "word_pair_count": [("a", "b", 1, 0.5), ("a", "a", 1, 0.5), ("b", "a", 1, 1.0)],
    "file_keywords": [
        (1, "b", 1, 1, log(2), 1),
        (1, "a", 2, 2, 0.0, 2),
        (2, "a", 2, 2, 0.0, 1),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    reference_tables = awkward.generate_tables()
    tables = {
        name: pa.Table.from_pylist(rows, reference_tables[name].schema)
        for name, rows in INPUT_TABLES.items()
    }
    tables |= {
        "survey_mapping": pa.table(SURVEY_MAPPING),
        "survey_responses": pa.table(RESPONSES),
    }
    return awkward.write_data_dir(tmp_path_factory.mktemp("examples"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, example_dir, name):
    actual_df = QUERIES[name](spark, example_dir)
    double_casts = {
        column: actual_df[column].cast("double")
        for column, dtype in actual_df.dtypes
        if dtype.startswith("decimal")
    }
    assert_rows_equal(actual_df.withColumns(double_casts), EXPECTED[name])
