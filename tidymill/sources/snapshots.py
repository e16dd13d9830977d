"""Parquet tables with atomic commits, for jobs that must recover from a failure mid-write.

Overwriting a partition in place loses rows if the job fails between deleting the old files and
moving in the new ones, and a retried append duplicates its rows. Each write therefore goes to its
own folder and is committed only when a small manifest, listing the folders in the new snapshot,
is published::

    <location>/data/write=<id>/<partition folders>/part-*.parquet
    <location>/manifests/<version>.json

Files are never overwritten or deleted. A table supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidymill.functions.columns import quoted
from tidymill.sources.filesystem import Location
from tidymill.sources.partitions import (
    encode_partition_value,
    full_text_columns,
    decode_partition_columns,
    encode_partition_columns,
)

Partition = tuple[str | None, ...]

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TransactionId(NamedTuple):
    """Identifies a write so that retries are idempotent. ``number`` must increase within each ``source``."""

    source: str
    number: int = 0


class SnapshotTable:
    """A snapshot of the table at ``location`` as of opening, plus any commits made through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self._data = Location(spark, f"{location}/data")
        self._manifests = Location(spark, f"{location}/manifests")
        self._manifest = {
            "version": 0,
            "partition_by": list(partition_by or ()),
            "folders": [],
            "deliveries": {},
        }
        latest_manifest = self._manifests.last("*.json")
        if latest_manifest:
            self._manifest = json.loads(latest_manifest.read_text())
        if partition_by is not None and list(partition_by) != self.partition_by:
            raise ValueError(
                f"{location} is partitioned by {self.partition_by}, not by {list(partition_by)}"
            )

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table does not exist yet."""
        return self._manifest["version"]

    @property
    def partition_by(self) -> list[str]:
        return self._manifest["partition_by"]

    def has_applied(self, txn_id: TransactionId | None) -> bool:
        """Return whether this transaction, or a later one from the same source, has been committed."""
        return (
            txn_id is not None
            and self._manifest["deliveries"].get(txn_id.source, -1) >= txn_id.number
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of ``df``. Like the manifest, the result has one small entry per folder."""
        if not self.partition_by:
            return {()}
        values_df = df.select(
            *(
                encode_partition_value(F.col(name).cast("string"))
                for name in self.partition_by
            )
        ).distinct()
        return {tuple(value or None for value in row) for row in values_df.collect()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Later commits do not affect the returned DataFrame."""
        if not self.version:
            raise FileNotFoundError(
                f"no table has been published in {self._manifests.path}"
            )
        schema = StructType.fromJson(self._manifest["schema"])
        folders = [
            f
            for f in self._manifest["folders"]
            if partitions is None or _parse_partition(f) in partitions
        ]
        full_text_cols = full_text_columns(
            [(f.name, f.dataType.simpleString()) for f in schema], self.partition_by
        )
        storage_schema = StructType(
            [
                *schema,
                *(StructField(name, StringType()) for name in full_text_cols.values()),
            ]
        )
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", self._data.path
        )
        df = decode_partition_columns(
            reader.parquet(*(f"{self._data.path}/{f}" for f in folders))
        )
        return df.selectExpr(*map(quoted, schema.names))

    def append(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append ``df``, unless ``txn_id`` is already committed."""
        self.replace((), df, txn_id)

    def replace(
        self,
        partitions: Collection[Partition] | None,
        df: DataFrame,
        txn_id: TransactionId | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically drop ``partitions`` (``None`` for all) and append ``df``, unless ``txn_id`` is already committed.

        ``rebalance`` coalesces a small partition into one file and splits a large one across tasks.
        """
        if self.has_applied(txn_id):
            return
        self._check_columns(df)
        write_dir = f"write=w{uuid.uuid4().hex}"
        encoded_df = encode_partition_columns(df, self.partition_by)
        output_df = (
            encoded_df.hint("rebalance", *self.partition_by)
            if rebalance and self.partition_by
            else encoded_df
        )
        output_df.write.partitionBy(*self.partition_by).parquet(
            f"{self._data.path}/{write_dir}"
        )

        retained = (
            []
            if partitions is None
            else [
                f
                for f in self._manifest["folders"]
                if _parse_partition(f) not in partitions
            ]
        )
        manifest = {
            "version": self.version + 1,
            "schema": df.schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": retained + self._folders_in(write_dir),
            "deliveries": {
                **self._manifest["deliveries"],
                **dict([txn_id] if txn_id else []),
            },
        }
        self._manifests.publish(
            f"{manifest['version']:012d}.json", json.dumps(manifest)
        )
        self._manifest = manifest

    def unused_folders(self) -> list[str]:
        """List folders from replaced or uncommitted writes, for a retention job to delete while the table is idle."""
        active = set(self._manifest["folders"])
        return [
            f"{self._data.path}/{folder}"
            for folder in self._folders_in("write=*")
            if folder not in active
        ]

    def _folders_in(self, write_pattern: str) -> list[str]:
        return self._data.glob(
            "/".join([write_pattern, *(f"{name}=*" for name in self.partition_by)])
        )

    def _check_columns(self, df: DataFrame) -> None:
        if self.version:
            expected = {
                (f.name, f.dataType.simpleString())
                for f in StructType.fromJson(self._manifest["schema"])
            }
            mismatched = expected.symmetric_difference(df.dtypes)
            if mismatched:
                raise ValueError(
                    f"the rows and the table differ in the columns {sorted(mismatched)}"
                )


def _parse_partition(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )
