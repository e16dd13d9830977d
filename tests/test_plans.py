"""Tests for the query plan properties that jobs need to scale to very large inputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tidymill.cli import QUERIES
from tidymill.operators.cleaning import trim_to_null
from tidymill.plans.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    get_scratch_root,
    stored_step,
)
from tidymill.plans.shaping import prevent_filter_pushdown, ensure_min_parallelism
from tidymill.sources.datasets import load
from tidymill.sources.filesystem import Location


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("financial_prepare", 0),
        ("financial_reports_signed", 2),
        ("ledger_column_profile", 2),
        ("product_sales_trend", 2),
        ("all_answers", 0),
        ("brand_attribute_scores", 1),
        ("policy_access_conflicts", 1),
        ("policy_user_services", 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, shuffles)
    assert not any(node in plan for node in ("Join", "Cartesian", "Python", "Arrow"))


@pytest.mark.parametrize("name", ["brand_head_to_head", "attribute_correlations"])
def test_within_response_comparisons_avoid_self_joins(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert "Join" not in plan and plan.count("Exchange ") == 1


@pytest.mark.parametrize(
    "name",
    [
        "financial_reports_signed",
        "monthly_top_products_by_units",
        "file_keywords",
        "policy_items_tagged",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    lines = get_physical_plan(QUERIES[name](spark, sample_dir)).split("\n")
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in lines
    )


def test_scans_prune_unused_columns_and_nested_fields(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(
        QUERIES["monthly_top_countries_by_sales"](session, sample_dir)
    )
    assert (
        "ReadSchema: struct<country:string,net_sales:string,month_number:string,sale_year:string>"
        in plan
    )
    plan = get_physical_plan(QUERIES["policy_user_services"](session, sample_dir))
    policy_schema = (
        "struct<service:string,policy_items:array<struct<users:array<string>>>>"
    )
    assert f"ReadSchema: struct<policies:array<{policy_schema}>>" in plan


def test_period_read_prunes_partitions(spark, sample_dir):
    period_df = QUERIES["financial_period_read"](spark, sample_dir)
    assert {tuple(path.split("/")[-3:-1]) for path in period_df.inputFiles()} == {
        ("sale_year=2023", f"month_number={month}") for month in (10, 11, 12)
    }


def test_generated_code_stays_below_jit_method_size_limit(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    debug = session._jvm.org.apache.spark.sql.execution.debug.package
    for df in (
        trim_to_null(load(session, sample_dir, "ledger_rows")),
        QUERIES["financial_reports_signed"](session, sample_dir),
    ):
        stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        # The JVM does not JIT-compile methods over 8,000 bytes; interpreting them is about six times slower.
        assert all(
            0 < stages.apply(i)._3().maxMethodCodeSize() < 8_000
            for i in range(stages.size())
        )


def test_prevent_filter_pushdown_avoids_reevaluating_projection(spark):
    hashed_df = spark.range(9).select(
        F.sha1(F.col("id").cast("string")).alias("costly")
    )
    assert (
        get_physical_plan(
            prevent_filter_pushdown(hashed_df).filter("costly > 'a'")
        ).count("sha1(")
        == 1
    )


def test_only_scans_with_too_few_splits_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        ensure_min_parallelism(spark.range(0, 100, 1, 1))
    )
    assert "Exchange" not in get_physical_plan(
        ensure_min_parallelism(spark.range(0, 100, 1, 50))
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def is_on_disk(df) -> bool:
    return Location(df.sparkSession, df.inputFiles()[0]).exists()


def test_stored_step_deletes_intermediates_and_keeps_result(spark):
    tables = {"given": materialize(spark.range(5))}

    @stored_step
    def double_ids(df):
        tables["inner"] = materialize(df)
        return tables["inner"].selectExpr("2 * id AS id")

    @stored_step
    def run_job():
        tables["doubled"] = double_ids(tables["given"])
        assert is_on_disk(tables["doubled"]) and not is_on_disk(tables["inner"])
        tables["result"] = materialize(tables["doubled"].filter("id > 4"))
        return tables["result"]

    assert sorted(run_job().collect()) == [(6,), (8,)]
    assert [name for name, df in tables.items() if is_on_disk(df)] == [
        "given",
        "result",
    ]


def test_stored_step_releases_only_data_it_materialized(spark):
    input_df = materialize(spark.range(5))

    @stored_step
    def run_job():
        intermediate_df = materialize(input_df)
        release(intermediate_df)
        release(input_df)
        assert not is_on_disk(intermediate_df)
        return input_df

    release(input_df)
    assert run_job().count() == 5 and is_on_disk(input_df)


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/warehouse"}, sparkContext=context
    )
    assert get_scratch_root(session).startswith("/warehouse/")


def test_cluster_session_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(cluster_session)
