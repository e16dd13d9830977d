"""Named, partitioned Parquet tables in Spark's catalog."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidymill.functions.columns import quoted
from tidymill.plans.scratch import create_scratch_folder
from tidymill.sources.filesystem import Location
from tidymill.sources.partitions import (
    decode_partition_columns,
    encode_partition_columns,
)


def append_to_table(
    df: DataFrame, name: str, partition_by: Sequence[str], location: str | None = None
) -> None:
    """Create the table or append to it. Not idempotent: loading the same rows again duplicates them.

    Columns are matched by name, case-insensitively, and keep their original casing. New columns are added
    to the table, and missing ones are filled with null. A new table is stored at ``location``, by default
    in the warehouse directory, where a later session can find it even with an in-memory catalog.
    """
    spark = df.sparkSession
    df = encode_partition_columns(df, partition_by)
    if attach_table(spark, name, location):
        df = _align_with_table(df, name)
    else:
        location = location or _warehouse_location(spark, name)
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    writer = (
        df.hint("rebalance", *partition_by)
        .write.format("parquet")
        .mode("append")
        .partitionBy(*partition_by)
    )
    if location:
        writer = writer.option("path", Location(spark, location).uri())
    writer.saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table and decode its partition values; see :mod:`tidymill.sources.partitions`."""
    return decode_partition_columns(spark.table(name))


def read_partitioned(spark: SparkSession, location: str) -> DataFrame:
    """Read a table directly from its directory, decoding partition values like :func:`read_table`."""
    return decode_partition_columns(
        spark.read.schema(_infer_stored_schema(Location(spark, location))).parquet(
            location
        )
    )


def attach_table(spark: SparkSession, name: str, location: str | None = None) -> bool:
    """Register a table written by an earlier session if it is not in the catalog. Return whether the table exists."""
    if spark.catalog.tableExists(name):
        return True
    table_dir = Location(spark, location or _warehouse_location(spark, name))
    partition_ddl = ", ".join(map(quoted, _partition_keys(table_dir)))
    if not partition_ddl:
        return False
    schema_ddl = _columns_ddl(_infer_stored_schema(table_dir))
    statement = f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet PARTITIONED BY ({partition_ddl}) LOCATION :folder"
    spark.sql(statement, args={"name": name, "folder": table_dir.uri()})
    spark.catalog.recoverPartitions(name)
    return True


def scratch_table(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return a unique table name and a temporary location that lasts until the application ends."""
    return (
        f"{prefix}_{uuid.uuid4().hex}",
        f"{create_scratch_folder(spark, 'table')}/{prefix}",
    )


def _warehouse_location(spark: SparkSession, name: str) -> str:
    database, _, table = name.replace("`", "").lower().rpartition(".")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    database = database or spark.catalog.currentDatabase()
    return (
        f"{warehouse}/{table}"
        if database == "default"
        else f"{warehouse}/{database}.db/{table}"
    )


def _partition_keys(table_dir: Location) -> list[str]:
    keys = []
    while partition_dir := table_dir.last("/".join(["*=*"] * (len(keys) + 1))):
        keys.append(partition_dir.path.rpartition("/")[2].partition("=")[0])
    return keys


def _infer_stored_schema(table_dir: Location) -> StructType:
    """Merge the schemas of all files, typing partition columns as strings so Spark does not read ``03`` as 3."""
    schema = (
        table_dir.spark.read.option("mergeSchema", True).parquet(table_dir.path).schema
    )
    keys = _partition_keys(table_dir)
    return StructType(
        [
            StructField(field.name, StringType()) if field.name in keys else field
            for field in schema
        ]
    )


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _align_with_table(df: DataFrame, name: str) -> DataFrame:
    def find_missing_fields(
        source: StructType, target: StructType
    ) -> list[StructField]:
        target_names = {column.lower() for column in target.names}
        return [field for field in source if field.name.lower() not in target_names]

    spark = df.sparkSession
    table_schema = spark.table(name).schema
    new_columns_ddl = _columns_ddl(find_missing_fields(df.schema, table_schema))
    if new_columns_ddl:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns_ddl})",
            args={"name": name},
        )
    canonical_names = {column.lower(): column for column in table_schema.names}
    df = df.toDF(
        *(canonical_names.get(column.lower(), column) for column in df.columns)
    )
    return df.withColumns(
        {
            field.name: F.lit(None).cast(field.dataType)
            for field in find_missing_fields(table_schema, df.schema)
        }
    )
