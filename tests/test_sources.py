"""Tests for file and table I/O: data round-trips, and interrupted writes neither lose nor duplicate rows."""

import csv
import gzip
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_rows_equal,
    stopping_before_publish,
    to_sorted_tuples,
)
from tidymill.functions.csv_text import fields, header_record
from tidymill.operators.compaction import compact
from tidymill.operators.merging import MergeOnReadLog
from tidymill.plans.shaping import constant_frame
from tidymill.sources import catalog, files
from tidymill.sources.snapshots import TransactionId, SnapshotTable

PARTITION_VALUES = [
    "03",
    "3",
    None,
    "a/b=c",
    "%41",
    "{*}",
    "é",
    "long" * 100,
    "~",
    "nul\x00",
]


def make_partitioned_df(spark, partition_values=PARTITION_VALUES, n=0):
    return constant_frame(
        spark, [(n, part) for part in partition_values], "n int, part string"
    )


def test_csv_preserves_special_characters_and_rejects_overwrite(spark, tmp_path):
    values = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "crlf\r\n",
        "cr\rx",
        "back\\",
        '\\"',
        "#note",
        '"',
        '""',
        "null",
        None,
    ]
    df = constant_frame(
        spark, [*zip(values, values[::-1]), ("", "x")], "a string, b string"
    )
    files.write_csv(df, f"{tmp_path}/out")
    assert_rows_equal(
        files.read_csv(spark, f"{tmp_path}/out"),
        [*zip(values, values[::-1]), (None, "x")],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_csv(df, f"{tmp_path}/out")


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, str(tmp_path)).collect()


def test_read_csv_handles_bom_and_unused_columns_with_blank_or_duplicate_names(
    spark, tmp_path
):
    (tmp_path / "sheet.csv").write_text(
        '"id",note,note,,q\r\nr1,x,y,z,"a\nb"\r\n', encoding="utf-8-sig", newline=""
    )
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path)).select("id", "q"), [("r1", "a\nb")]
    )


def test_read_lines_splits_on_lf_cr_and_crlf(spark, tmp_path):
    (tmp_path / "text").write_bytes(b"a\rb\r\n\nc")
    assert_rows_equal(files.read_lines(spark, str(tmp_path)), zip(["a", "b", "", "c"]))


def test_json_schema_inference_tolerates_malformed_file(spark, tmp_path):
    (tmp_path / "whole.json").write_text('{\n "a": [{"b": 1}]\n}')
    # Deliberately truncated JSON.
    (tmp_path / "cut.json").write_text('{"a": [{"b": 2}')
    assert_rows_equal(
        files.read_json(spark, str(tmp_path)).select("a.b"), [([1],), (None,)]
    )


def test_read_whole_files_handles_subdirectories_gzip_and_bom(spark, tmp_path):
    (tmp_path / "below").mkdir()
    (tmp_path / "below/a.csv.gz").write_bytes(gzip.compress(b"a\r\nb"))
    (tmp_path / "b.csv").write_text("é", encoding="utf-8-sig")
    assert_rows_equal(
        files.read_whole_files(spark, str(tmp_path)).select("body"),
        [("a\r\nb",), ("é",)],
    )


def test_read_lines_recurses_into_subdirectories(spark, tmp_path):
    (tmp_path / "day=1/late").mkdir(parents=True)
    for name in ("top", "day=1/inside", "day=1/late/deep"):
        (tmp_path / name).write_text(name)
    assert_rows_equal(
        files.read_lines(spark, str(tmp_path)),
        zip(["top", "day=1/inside", "day=1/late/deep"]),
    )


def test_reads_csv_header_longer_than_parser_buffer(spark, tmp_path):
    columns = [f"column {i} of a very wide export" for i in range(4_000)]
    (tmp_path / "wide.csv").write_text(",".join(columns) + "\n1,2\n")
    assert_rows_equal(
        files.read_csv_headers(spark, str(tmp_path)).select(
            fields(header_record("header"))
        ),
        [(columns,)],
    )


def test_read_csv_records_handles_per_file_headers(spark, tmp_path):
    rng, expected = random.Random(1), []
    for name, n_records, line_terminator in [
        ("a", 40_000, "\n"),
        ("b", 40_000, "\r\n"),
        ("small", 1, "\n"),
    ]:
        values = ["é", '"', 'a\n"b"\r\n\nc', "line\n" * 20, ",", "\n", '24" rack']
        records = [
            [rng.choice(values), str(i), rng.choice(values)] for i in range(n_records)
        ]
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_terminator).writerows(
                [[], [name, "a header\nof two lines"], *records]
            )
        # An inch mark in an unquoted field must not be parsed as an opening quote.
        (tmp_path / name).write_bytes(
            (tmp_path / name).read_bytes().replace(b'"24"" rack"', b'24" rack')
        )
        expected += [(name, record) for record in records]

    name = F.substring_index("file_name", "/", -1)
    assert_rows_equal(
        files.read_csv_records(spark, str(tmp_path), 3).select(name, "values"), expected
    )
    headers_df = files.read_csv_headers(spark, str(tmp_path)).select(
        name, fields(header_record("header"))
    )
    assert_rows_equal(
        headers_df,
        [(name, [name, "a header\nof two lines"]) for name in ("a", "b", "small")],
    )


def test_catalog_table_supports_schema_evolution_and_retains_data_after_drop(spark):
    table_name, location = catalog.scratch_table(spark, "parts")
    catalog.append_to_table(
        make_partitioned_df(spark).withColumn("old", F.lit("x")),
        table_name,
        ["part"],
        location,
    )
    spark.sql(f"DROP TABLE {table_name}")
    catalog.append_to_table(
        make_partitioned_df(spark, n=1).withColumn("new.one", F.lit("y")),
        table_name,
        ["part"],
        location,
    )
    expected = [(0, part, "x", None) for part in PARTITION_VALUES] + [
        (1, part, None, "y") for part in PARTITION_VALUES
    ]
    for df in (
        catalog.read_table(spark, table_name),
        catalog.read_partitioned(spark, location),
    ):
        assert_rows_equal(df.select("n", "part", "old", "`new.one`"), expected)


def test_snapshot_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ["part"])
    table.append(make_partitioned_df(spark))
    previous_snapshot_df = table.read()
    table.replace(
        table.partitions_of(make_partitioned_df(spark, PARTITION_VALUES[1:])),
        make_partitioned_df(spark, ["3"], n=1),
    )
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), [(0, "03"), (1, "3")])
    assert_rows_equal(
        previous_snapshot_df, to_sorted_tuples(make_partitioned_df(spark))
    )
    assert len(table.unused_folders()) == len(PARTITION_VALUES) - 1


def test_snapshot_writes_are_atomic_and_retries_are_idempotent(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).append(
        make_partitioned_df(spark, ["a"]), TransactionId("feed", 0)
    )
    with stopping_before_publish(), pytest.raises(Stopped):
        SnapshotTable(spark, str(tmp_path)).replace(
            None, make_partitioned_df(spark, ["lost"]), TransactionId("feed", 1)
        )
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), [(0, "a")])
    for batch_id in (1, 1, 0):
        SnapshotTable(spark, str(tmp_path)).append(
            make_partitioned_df(spark, ["b"]), TransactionId("feed", batch_id)
        )
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), [(0, "a"), (0, "b")])


def test_snapshot_table_reads_latest_version(spark, tmp_path):
    for version in range(12):
        SnapshotTable(spark, str(tmp_path)).replace(
            None, make_partitioned_df(spark, ["a"], n=version)
        )
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), [(11, "a")])


def test_small_batches_do_not_read_or_rewrite_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidymill.operators.merging.FOLD_EVERY", 2)
    log = MergeOnReadLog(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("part").agg(F.sum("n").cast("int").alias("n")),
    )
    for batch_id in range(4):
        log.add(
            make_partitioned_df(spark, ["old"], n=1), TransactionId("feed", batch_id)
        )
    compacted_files = {
        path: path.read_bytes() for path in tmp_path.glob("data/*/tier=2/*.parquet")
    }
    # Deliberately corrupt the compacted files so that any attempt to read them fails.
    for path, content in compacted_files.items():
        path.write_bytes(content[::-1])
    for batch_id in (4, 5, 5, 6):
        log.add(
            make_partitioned_df(spark, ["new"], n=1), TransactionId("feed", batch_id)
        )
    for path, content in compacted_files.items():
        assert path.read_bytes() == content[::-1]
        path.write_bytes(content)
    assert compacted_files and to_sorted_tuples(log.read()) == [("new", 3), ("old", 4)]


def test_snapshot_table_rejects_invalid_operations(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ["part"])
    concurrent_table = SnapshotTable(spark, str(tmp_path), ["part"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_partitioned_df(spark))
    with pytest.raises(FileExistsError):
        concurrent_table.append(make_partitioned_df(spark))
    with pytest.raises(ValueError, match="differ in the columns"):
        table.append(make_partitioned_df(spark).withColumn("more", F.lit(1)))
    with pytest.raises(ValueError, match="partitioned by"):
        SnapshotTable(spark, str(tmp_path), ["n"])


def test_compaction_merges_small_files_and_preserves_rows(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ["part"])
    table.append(make_partitioned_df(spark, ["single"]))
    (unchanged_file,) = table.read().inputFiles()
    for batch_id in range(6):
        table.append(
            make_partitioned_df(spark, [None, "small"] + ["large"] * 50, n=batch_id % 2)
        )
    expected = to_sorted_tuples(table.read())
    with stopping_before_publish(), pytest.raises(Stopped):
        compact(table)
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), expected)

    file_counts_df = compact(table, rows_per_file=100)
    assert_rows_equal(
        file_counts_df,
        [("single", 1, 1), (None, 6, 1), ("small", 6, 1), ("large", 6, 3)],
    )
    compacted_df = SnapshotTable(spark, str(tmp_path)).read()
    assert_rows_equal(compacted_df, expected)
    assert (
        len(compacted_df.inputFiles()) == 6
        and unchanged_file in compacted_df.inputFiles()
    )
