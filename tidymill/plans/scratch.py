"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tidymill.sources.filesystem import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The tables materialized so far by the innermost running step.
_step_tables: ContextVar[dict[DataFrame, TemporaryFolder]] = ContextVar("step_tables")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate data.

    Local sessions fall back to a directory in the warehouse. Clusters must configure one, because
    a node-local directory is not visible to other nodes and is lost if that node fails.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/tidymill-scratch"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the scratch root and return its path. It lasts until the application ends."""
    return _create_temp_folder(spark, purpose).path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back, truncating its lineage.

    The data is stored as Parquet, so downstream steps benefit from column pruning and the planner
    has accurate size statistics.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark, "step")
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _step_tables.get({})[materialized_df] = folder
    return materialized_df


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables.

    A long job then needs scratch space for its largest step rather than for all steps. A result that
    the step has already passed through :func:`materialize` is not written again.
    """

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        tables = {}
        token = _step_tables.set(tables)
        try:
            result_df = step(*args, **kwargs)
            result_df = result_df if result_df in tables else materialize(result_df)
        finally:
            _step_tables.reset(token)
        _step_tables.get({})[result_df] = tables.pop(result_df)
        for folder in tables.values():
            folder.remove()
        return result_df

    return wrapper


def release(df: DataFrame) -> None:
    """Delete a materialized table that the current :func:`stored_step` no longer needs. No-op for other tables."""
    if folder := _step_tables.get({}).pop(df, None):
        folder.remove()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(Location(spark, get_scratch_root(spark)), purpose)
