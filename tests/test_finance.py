"""Test sales jobs that persist data or produce estimates."""

import gzip
import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_rows_equal,
    run_sql,
    stopping_before_publish,
    to_sorted_tuples,
)
from tidymill.finance import (
    files,
    ingest,
    models,
    quality,
    queries,
    reports,
    sketches,
    totals,
)
from tidymill.finance.duckdb_sql import NORMALIZED_LEDGER, TYPED_LEDGER
from tidymill.functions.duckdb_sql import money
from tidymill.plans.shaping import constant_frame
from tidymill.sources.catalog import read_table, scratch_table
from tidymill.sources.datasets import SCHEMAS, load

HEADER = "Country,Product,Units Sold,Sales,COGS,Profit,Date,Month Number,Year"

SALES_FILES = {
    "january.csv": (
        " Country （国） ,Product,Units Sold (pcs),Sales,COGS,Profit,Date,Month Number,Year,Discount Band\r\n"
        ' Aland ,"24"" rack",3," $1,200.50 ",$100,$(20.00),2022/1/5,01,2022, High \r\n'
        'Bland,"two\nlines", ,$-,$50,$25,,01,2022\r\n'
    ),
    "février 100% [2].csv": (
        "YEAR,MONTH NUMBER,DATE,PROFIT,COGS,SALES,UNITS SOLD,PRODUCT,COUNTRY\n\n2022,2,x,1,0,9,1,lamp,Aland,stray"
    ),
    "no profit.csv": "Country,Product,Units Sold,Sales,COGS,Date,Month Number,Year\nCland,lamp,1,1,1,2022/1/1,1,2022\n",
    "zero.csv": "",
}


@pytest.fixture
def sales_folder(tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in SALES_FILES.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    return str(tmp_path / "in")


@pytest.fixture
def ledger(spark, awkward_dir):
    return load(spark, awkward_dir, "ledger_rows")


def test_ingest_folder_cleans_records_and_reports_rejected_files(
    spark, sales_folder, tmp_path, caplog
):
    table, location = scratch_table(spark, "financial")
    rejected_files_df = ingest.ingest_folder(
        spark, sales_folder, table, location, f"{tmp_path}/report"
    )
    columns = [
        "country",
        "product",
        "units_sold",
        "sales",
        "date",
        "month_number",
        "discount_band",
    ]
    expected = [
        ("Aland", '24" rack', "3", "$1,200.50", "2022-1-5", "01", "High"),
        ("Bland", "two\nlines", "", "$-", None, "01", None),
        ("Aland", "lamp", "1", "9", "x", "2", None),
    ]
    assert_rows_equal(spark.table(table).select(columns), expected)
    partition_columns = [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]
    assert (
        partition_columns == ["YEAR", "MONTH_NUMBER"]
        and "Discount_Band" in spark.table(table).columns
    )
    for report_df in (rejected_files_df, spark.read.parquet(f"{tmp_path}/report")):
        reasons_df = report_df.select(
            F.url_decode(F.substring_index("file_name", "/", -1)), "status"
        )
        assert_rows_equal(
            reasons_df, [("no profit.csv", "missing_columns"), ("zero.csv", "empty")]
        )
    assert "missing_columns" in caplog.text

    ingest.ingest_folder(spark, sales_folder, table, location)
    assert_rows_equal(spark.table(table).select(columns), expected * 2)


def test_schema_evolution_adds_all_extra_columns(spark, tmp_path):
    table, location = scratch_table(spark, "financial")
    for batch_id, extra_columns in enumerate(
        [["Zone"], [f"Extra {i}" for i in range(201)] + ["ZONE"]]
    ):
        content = f"{HEADER},{','.join(extra_columns)}\na,b,1,1,1,0,d,1,2022,{','.join(extra_columns)}"
        (tmp_path / f"{batch_id}.csv.gz").write_bytes(
            gzip.compress(content.encode("utf-8-sig"))
        )
        ingest.ingest_folder(spark, f"{tmp_path}/{batch_id}.csv.gz", table, location)
    stored_df = read_table(spark, table)
    assert len(stored_df.columns) == 9 + 202 and {"Units_Sold", "Zone"} <= set(
        stored_df.columns
    )
    assert_rows_equal(
        stored_df.select("Zone", "Extra_200"), [("Zone", None), ("ZONE", "Extra 200")]
    )


def test_unclosed_quote_corrupts_only_remainder_of_same_file(spark, tmp_path):
    (tmp_path / "below").mkdir()
    # Intentionally malformed CSV.
    (tmp_path / "broken.csv").write_text(
        f'{HEADER}\nbefore,b\nat,"never closed\nafter,b\n'
    )
    (tmp_path / "below/mixed.csv").write_bytes(
        f"\n\r\n{HEADER}\none,b\r\n\r\ntwo,b\n".encode()
    )
    assert_rows_equal(
        files.sales_files_from_folder(spark, str(tmp_path)).records(["country"]),
        zip(["before", "at", "one", "two"]),
    )


def test_reads_folder_with_custom_csv_dialect(spark, tmp_path):
    header = HEADER.replace(",", ";").replace("Product", '"Product (a;\\"b\\")"')
    (tmp_path / "sales.csv").write_text(f'{header}\na,b;"24\\"; rack";7\n')
    batch = files.sales_files_from_folder(spark, str(tmp_path), sep=";", escape="\\")
    records_df = batch.records(["country", "product", "units_sold"])
    assert_rows_equal(records_df, [("a,b", '24"; rack', "7")])


def test_opens_table_by_name_after_catalog_entry_is_dropped(spark, sales_folder):
    table, _ = scratch_table(spark, "financial")
    for n_loads in (1, 2):
        ingest.ingest_folder(spark, sales_folder, table)
        spark.sql(f"DROP TABLE {table}")
        assert ingest.open_sales_table(spark, table).count() == 3 * n_loads
        spark.sql(f"DROP TABLE {table}")


def test_year_too_long_for_partition_path_is_preserved_and_supports_pruning(
    spark, ledger
):
    year, (table, location) = "é/" * 150, scratch_table(spark, "financial")
    rows = [(1, year, "3"), (2, year, "03"), (3, year + "x", "3"), (4, "2022", "3")]
    input_df = constant_frame(
        spark, rows, "record_id long, sale_year string, month_number string"
    )
    ingest.store_ledger(
        ledger.limit(0).unionByName(input_df, allowMissingColumns=True), table, location
    )
    assert_rows_equal(read_table(spark, table).select(input_df.columns), rows)
    period_df = ingest.read_period(spark, table, year, ["3"])
    assert_rows_equal(period_df.select("record_id", "year", "month"), rows[:1])
    assert len(period_df.inputFiles()) == 1


def test_rejected_first_batch_does_not_determine_column_names(spark):
    contents = ["Country\nAland", f"{HEADER.upper()},Note\n", f"{HEADER}\n a ,  ,1"]
    rows = [
        (i, "name", datetime(2023, 1, 1), content) for i, content in enumerate(contents)
    ]
    batches = [constant_frame(spark, [row], SCHEMAS["ledger_files"]) for row in rows]
    history_df = ingest.ingest_with_history(batches, *scratch_table(spark, "financial"))
    expected = {("COUNTRY", 1, 2, 1, 0), ("PRODUCT", 1, 2, 0, 1), ("Note", 1, 1, 0, 1)}
    assert history_df.count() == 10 and expected <= set(to_sorted_tuples(history_df))


def test_reports_support_and_reconcile_float32_and_nulls_first_options(spark):
    sales = [("big", "1234567.89"), ("next", "20"), ("last", "10"), (None, "n/a")]
    records_df = constant_frame(
        spark, sales, "country string, sales string"
    ).selectExpr(
        "*",
        "'lamp' AS product",
        "'1' AS units_sold",
        "'0' AS cogs",
        "sales AS profit",
        "'2022' AS year",
    )
    records_df = records_df.withColumn("month_number", F.lit("1"))
    assert_rows_equal(
        reports.reconcile_reports(records_df)
        .filter("report != 'profit_ratio'")
        .drop("ym"),
        [
            ("sales", None, None, None, None, 1, "legacy_only"),
            ("sales", "big", "1234567.89", 1, "1234567.88", 2, "rank"),
            ("sales", "next", "20.00", 2, "20.00", 3, "rank"),
            ("sales", "last", "10.00", 3, None, None, "exact_only"),
            ("low_profit", "lamp", "1234597.89", 1, "1234597.88", 1, "value"),
            ("units", "lamp", "4.00", 1, "4.00", 1, "none"),
        ],
    )
    legacy_df = reports.prepare_sales(
        records_df.withColumns({"cogs": F.lit("3"), "product": F.col("country")}),
        float32=True,
    )
    for report_fn, expected_second_row in [
        (reports.top_countries_by_sales, ("big", "1234567.88", 2)),
        (reports.top_countries_by_profit_ratio, ("big", "411522.63", 2)),
        (reports.bottom_products_by_profit, ("last", "10.00", 2)),
    ]:
        assert_rows_equal(
            report_fn(legacy_df, 2, nulls_first=True, float32=True).drop("ym"),
            [(None, None, 1), expected_second_row],
        )


def test_reports_match_across_folder_table_name_and_table_location(spark, sales_folder):
    table, location = scratch_table(spark, "financial")
    ingest.ingest_folder(spark, sales_folder, table, location)
    folder_report_rows = to_sorted_tuples(
        reports.reports_from_folder(spark, sales_folder)
    )
    assert {
        ("profit_ratio", "2022-01", "Aland", "0.20", 2),
        ("profit_ratio", "2022-2", "Aland", None, 1),
    } <= set(folder_report_rows)
    assert_rows_equal(reports.reports_from_table(spark, table), folder_report_rows)
    assert_rows_equal(reports.reports_from_table(spark, location), folder_report_rows)
    assert ("profit_ratio", "2022-01", "Aland", "-0.20", 2) in to_sorted_tuples(
        reports.reports_from_table(spark, table, signed=True)
    )


def test_overlapping_repeated_and_interrupted_loads_insert_records_exactly_once(
    spark, ledger, tmp_path
):
    older_df = ledger.filter("exported_at < '2023-01-01'")
    newer_df = ledger.filter("exported_at >= '2022-01-01'")
    ingest.insert_new_records(newer_df, str(tmp_path))
    with stopping_before_publish(), pytest.raises(Stopped):
        ingest.insert_new_records(older_df, str(tmp_path))
    for batch_df in (older_df, newer_df):
        ingest.insert_new_records(batch_df, str(tmp_path))
    stored_df = ingest.open_ledger_snapshot_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        stored_df.select("record_id"),
        to_sorted_tuples(ledger.select("record_id").distinct()),
    )


def test_ledger_compaction_preserves_control_totals(spark, ledger, tmp_path):
    for batch_id in ("first", "second", "second"):
        ingest.append_ledger_batch(ledger, str(tmp_path), batch_id)
    totals_before = to_sorted_tuples(
        totals.compute_partition_totals(
            ingest.open_ledger_snapshot_table(spark, str(tmp_path)).read()
        )
    )
    assert sum(row[2] for row in totals_before) == 2 * ledger.count()
    assert_rows_equal(
        ingest.compact_ledger(spark, str(tmp_path)),
        [(*row, 2, 1) for row in totals_before],
    )


def test_compaction_keeps_all_rows_in_one_file_per_partition(spark, data_dir):
    result = queries.financial_table_compaction(spark, data_dir)
    query = f"""
        SELECT sale_year, month_number, count(*), count(DISTINCT record_id), sum({money("net_sales")})
        FROM {NORMALIZED_LEDGER} GROUP BY ALL"""
    assert_rows_equal(
        result.drop("files_before", "files_after"),
        to_sorted_tuples(run_sql(data_dir, query)),
    )
    assert all(
        1 == row.files_after <= row.files_before <= 4 for row in result.collect()
    )


def test_merge_totals_is_idempotent_and_rewrites_only_affected_partitions(
    spark, ledger, tmp_path
):
    location = str(tmp_path)
    late_df = ledger.filter("sale_year = '2021' AND month_number = '10'")
    totals.merge_totals(ledger, location, "history")
    initial_df = totals.read_totals(spark, location)
    with stopping_before_publish(), pytest.raises(Stopped):
        totals.merge_totals(late_df, location, "late")
    for _ in range(2):
        totals.merge_totals(late_df, location, "late")
    merged_df = totals.read_totals(spark, location)
    assert (
        merged_df.agg(F.sum("n_rows")).first()[0]
        == initial_df.agg(F.sum("n_rows")).first()[0] + late_df.count()
    )
    assert_rows_equal(
        merged_df.select(F.col("sale_month") == "2021-10", "outcome").distinct(),
        [(True, "updated"), (False, "kept")],
    )
    assert {
        path.split("/")[-2]
        for path in set(initial_df.inputFiles()) ^ set(merged_df.inputFiles())
    } == {"sale_month=2021-10"}


def test_validation_splits_all_rows_into_valid_and_quarantined(ledger, tmp_path):
    valid_df, quarantine_df = quality.validate_ledger(ledger, f"{tmp_path}/checked")
    assert_rows_equal(
        quarantine_df.drop("reasons"),
        to_sorted_tuples(ledger.join(valid_df, "record_id", "left_anti")),
    )
    assert 0 < valid_df.count() == ledger.count() - quarantine_df.count()
    assert {
        ("sale_day", "date"),
        ("units", "decimal(18,6)"),
        ("profit", "decimal(18,2)"),
    } <= set(valid_df.dtypes)


def test_forecast_outperforms_baseline_on_held_out_months(spark, sample_dir):
    forecast_df = queries.country_sales_forecast(spark, sample_dir)
    errors = forecast_df.agg(
        *(
            F.sum(F.abs(F.col(name) - F.col("actual")))
            for name in ("forecast", "baseline")
        )
    ).first()
    assert errors[0] < 0.9 * errors[1]

    is_after_cutoff = F.expr(
        "try_cast(sale_year AS int) * 100 + try_cast(month_number AS int) > 202306"
    )
    train_only_forecast_df = models.forecast_sales(
        load(spark, sample_dir, "ledger_rows").filter(~is_after_cutoff), "2023-06"
    )
    assert_rows_equal(
        train_only_forecast_df.drop("actual"),
        to_sorted_tuples(forecast_df.drop("actual")),
    )


def test_forecast_uses_history_of_any_age(spark):
    rows = [("Aland", "100", "1999", str(month)) for month in range(1, 13)]
    history_df = constant_frame(
        spark,
        rows,
        "country string, net_sales string, sale_year string, month_number string",
    )
    assert_rows_equal(
        models.forecast_sales(history_df, "2023-06").select("forecast"), [(100.0,)] * 6
    )


def test_market_curve_captures_seasonality_and_ignores_outlier():
    record_counts = np.full(36, 100.0)
    record_counts[11::12] *= 3
    record_counts[4] *= 20
    next_year = models.fit_market_curve(record_counts, record_counts * 50, horizon=12)[
        36:
    ]
    assert next_year == pytest.approx([1] * 11 + [3])


def test_forecast_actuals_and_baselines_match_sql(spark, data_dir):
    query = f"""
        SELECT country, target, coalesce(sum(sales) FILTER (sale_month = target), 0),
               coalesce(sum(sales) FILTER (sale_month BETWEEN '2022-07' AND '2023-06'), 0) / 12
        FROM {TYPED_LEDGER}, (SELECT printf('2023-%02d', range) AS target FROM range(7, 13))
        WHERE country IS NOT NULL AND sales IS NOT NULL GROUP BY ALL HAVING min(sale_month) <= '2023-06'"""
    forecast_df = queries.country_sales_forecast(spark, data_dir)
    assert_rows_equal(
        forecast_df.drop("forecast"), to_sorted_tuples(run_sql(data_dir, query))
    )
    assert all(math.isfinite(row.forecast) for row in forecast_df.collect())


def test_distinct_product_estimates(spark, data_dir):
    query = f"""
        SELECT country, period, count(*), count(DISTINCT product)
        FROM (SELECT *, unnest([sale_month, sale_month[:4]]) AS period FROM {TYPED_LEDGER})
        WHERE product IS NOT NULL AND period IS NOT NULL GROUP BY ALL"""
    estimates = to_sorted_tuples(queries.approx_distinct_products(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_sql(data_dir, query)), strict=True
    ):
        assert estimate[:3] == exact[:3] and estimate[3] == pytest.approx(
            exact[3], rel=0.05, abs=1
        )


def test_product_sketches_merge_across_batches(spark, tmp_path):
    for start_id, month in [(0, "1"), (40_000, "1"), (80_000, "2")]:
        products_df = spark.range(start_id, start_id + 60_000).select(
            F.col("id").cast("string").alias("product")
        )
        group_columns = {
            "country": F.lit("Aland"),
            "sale_year": F.lit("2022"),
            "month_number": F.lit(month),
        }
        sketches.store_product_sketches(
            products_df.withColumns(group_columns), str(tmp_path)
        )
    estimates = {
        row.sale_period: row.n_products
        for row in sketches.estimate_distinct_products(spark, str(tmp_path)).collect()
    }
    assert estimates == pytest.approx(
        {"2022-01": 100_000, "2022-02": 60_000, "2022": 140_000}, rel=0.03
    )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    segment_sizes = {"hot": 30_000, None: 7, "single": 1}
    amounts_by_segment = {
        segment: sorted(
            Decimal(rng.randint(-(10**13), 10**13)).scaleb(-2) for _ in range(n)
        )
        for segment, n in segment_sizes.items()
    }
    rows = [
        (segment, str(amount), "2022", "3")
        for segment in amounts_by_segment
        for amount in rng.sample(amounts_by_segment[segment], segment_sizes[segment])
    ]
    sales_df = constant_frame(
        spark,
        rows,
        "segment string, net_sales string, sale_year string, month_number string",
    )
    estimates = sketches.estimate_sales_quantiles(sales_df.repartition(40)).collect()
    assert {row.segment: row.n_rows for row in estimates} == segment_sizes
    for row in estimates:
        amounts = amounts_by_segment[row.segment]
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (q + 0.002) * row.n_rows + 1
                and upper_rank >= (q - 0.002) * row.n_rows - 1
            )
