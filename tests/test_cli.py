"""Test that the CLI runs each type of job."""

import pytest

from tests.support import assert_rows_equal, to_sorted_tuples
from tests.test_finance import SALES_FILES
from tidymill.cli import QUERIES, main
from tidymill.sources.datasets import load, table_path
from tidymill.sources.snapshots import SnapshotTable
from tidymill.text.counting import count_tokens


def test_lists_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_sales_reports_reads_table_written_by_ingest_sales(spark, tmp_path, capsys):
    (tmp_path / "sales.csv").write_bytes(SALES_FILES["january.csv"].encode())
    main(
        [
            "ingest-sales",
            f"{tmp_path}/sales.csv",
            "--table",
            "from_the_shell",
            "--location",
            f"{tmp_path}/table",
        ]
    )
    main(["sales-reports", "--table", f"{tmp_path}/table", "--signed"])
    assert "-20.00" in capsys.readouterr().out


def test_file_jobs_print_or_write_results(spark, tmp_path, capsys):
    (tmp_path / "p.json").write_text(
        '{"policies": [{"service": "lake", "policyItems": [{"users": ["ann"]}]}]}'
    )
    (tmp_path / "wide.csv").write_text("Id,q1\nr1,\n")
    (tmp_path / "sheet.csv").write_text("Statement,Zed\nquiet,q1\n")
    main(["policy-users", f"{tmp_path}/p.json", "--by-user"])
    main(["word-count", f"{tmp_path}/wide.csv", "--output", f"{tmp_path}/counts"])
    main(
        [
            "survey-long",
            f"{tmp_path}/wide.csv",
            f"{tmp_path}/sheet.csv",
            f"{tmp_path}/long",
            "--ids",
            "Id",
            "--filler",
            "none",
        ]
    )
    assert "|ann  |lake" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/counts"), [("Id,q1", 1), ("r1,", 1)]
    )
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/long", header=True),
        [("r1", "Zed", "quiet", "none")],
    )


def test_queries_and_streams_run_by_name(spark, awkward_dir, tmp_path):
    main(["query", "site_services", awkward_dir, "--output", f"{tmp_path}/services"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/services"),
        to_sorted_tuples(QUERIES["site_services"](spark, awkward_dir)),
    )
    main(
        [
            "stream",
            "word-counts",
            table_path(awkward_dir, "text_lines"),
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/counts"),
        to_sorted_tuples(count_tokens(load(spark, awkward_dir, "text_lines"))),
    )
    with pytest.raises(SystemExit, match="--mapping"):
        main(
            [
                "stream",
                "brand-scores",
                table_path(awkward_dir, "survey_responses"),
                f"{tmp_path}/scores",
            ]
        )


@pytest.mark.parametrize(
    "table, source",
    [
        ("ledger", "ledger_rows"),
        ("totals", "ledger_rows"),
        ("responses", "survey_responses"),
        ("policies", "policy_exports"),
    ],
)
def test_merge_is_idempotent_and_compaction_preserves_rows(
    spark, awkward_dir, tmp_path, table, source
):
    merge_args = ["merge", table, table_path(awkward_dir, source), str(tmp_path)]
    main(merge_args)
    rows = to_sorted_tuples(SnapshotTable(spark, str(tmp_path)).read())
    main(merge_args)
    main(["compact", str(tmp_path)])
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), rows)
