"""Raking (iterative proportional fitting) to uniform marginal distributions for market and age band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.operators.cleaning import trim_to_null
from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize, release, stored_step

MARGINS = ["market", "age_band"]

_PASSES_PER_PLAN = 5


def compute_raking_weights(responses: DataFrame, passes: int = 20) -> DataFrame:
    """Compute a ``weight`` for each response with a market and age band. Weights sum to the count of those responses.

    Each pass scales the markets to equal totals and then the age bands. Responses with the same market
    and age band share a weight, so the passes run on the contingency table instead of individual responses.
    """
    complete_cases = trim_to_null(responses.select("row_id", *MARGINS)).dropna(
        subset=MARGINS
    )
    return lookup_join(
        complete_cases, _rake_cells(complete_cases, passes), MARGINS, stored=True
    ).select("row_id", *MARGINS, "weight")


@stored_step
def _rake_cells(rows: DataFrame, passes: int) -> DataFrame:
    cells = materialize(
        rows.groupBy(*MARGINS)
        .agg(F.count("*").alias("n"))
        .withColumn("weight", F.lit(1.0))
    )
    targets = cells.agg(
        *((F.sum("n") / F.count_distinct(margin)).alias(margin) for margin in MARGINS)
    ).first()
    for completed_passes in range(0, passes, _PASSES_PER_PLAN):
        previous_cells = cells
        for margin in MARGINS * min(_PASSES_PER_PLAN, passes - completed_passes):
            marginal_total = F.sum(F.col("n") * F.col("weight")).over(
                Window.partitionBy(margin)
            )
            cells = cells.withColumn(
                "weight", F.col("weight") * targets[margin] / marginal_total
            )
        cells = materialize(cells)
        release(previous_cells)
    return cells
