"""Extract ratings from a response table in the three layouts used for scoring and modelling.

A rating is an answer to a mapped cell whose trimmed value is ``1`` to ``5``. Brands and attributes
are encoded as questionnaire indices and decoded back to names after aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, string_array
from tidymill.functions.text import trimmed
from tidymill.operators.reshape import stack_columns
from tidymill.plans.shaping import prevent_filter_pushdown
from tidymill.surveys.questionnaire import Questionnaire

WORST, BEST = 1, 5


def rating_of(answer: Column) -> Column:
    """Parse an answer as a rating, returning 0 if it is null or not a valid rating."""
    scale = ",".join(map(str, range(WORST, BEST + 1)))
    return F.when(answer.isNull(), 0).otherwise(
        F.find_in_set(trimmed(answer), F.lit(scale))
    )


@dataclass(frozen=True)
class Ratings:
    """Responses paired with the questionnaire that maps their answers to brands and attributes."""

    responses: DataFrame
    questionnaire: Questionnaire

    @classmethod
    def of(cls, responses: DataFrame, mapping: DataFrame) -> Ratings:
        return cls(responses, Questionnaire.resolve(mapping, responses))

    @property
    def shape(self) -> tuple[int, int]:
        """The grid dimensions as ``(n_brands, n_attributes)``."""
        return len(self.questionnaire.brands), len(self.questionnaire.attributes)

    def grid_position(self, position: str) -> tuple[Column, Column]:
        """Convert a flat index into the questionnaire's grid to ``brand_no`` and ``attribute_no``."""
        stride = max(self.shape[1], 1)
        return (F.col(position) / stride).cast("int").alias("brand_no"), (
            F.col(position) % stride
        ).alias("attribute_no")

    def long(self, *keep_columns: ColumnOrName) -> DataFrame:
        """Return one row per rating with ``keep_columns``, ``brand_no``, ``attribute_no`` and ``rating``."""
        answers = stack_columns(
            self.responses, keep_columns, self.questionnaire.grid
        ).filter(F.col("value").isNotNull())
        parsed = answers.select(
            "*",
            *self.grid_position("position"),
            rating_of(F.col("value")).alias("rating"),
        )
        return parsed.drop("position", "value").filter(F.col("rating") > 0)

    def per_response(self, *keep_columns: ColumnOrName) -> DataFrame:
        """Return one row per response with ``keep_columns`` and ``grid``, its ratings in grid order (0 if missing)."""
        grid = F.transform(string_array(self.questionnaire.grid), rating_of).cast(
            "array<tinyint>"
        )
        return self.responses.select(*keep_columns, grid.alias("grid"))

    def per_brand(self, *keep_columns: ColumnOrName) -> DataFrame:
        """Return one row per response and rated brand with ``keep_columns``, ``brand_no`` and ``ratings``.

        ``ratings`` is an array indexed by attribute, with 0 for missing ratings.
        """
        n_brands, n_attributes = self.shape
        exploded = self.per_response(*keep_columns).withColumn(
            "brand_no", F.explode(F.sequence(F.lit(0), F.lit(n_brands - 1)))
        )
        sliced = exploded.withColumn(
            "ratings",
            F.slice("grid", F.col("brand_no") * n_attributes + 1, n_attributes),
        )
        return prevent_filter_pushdown(sliced.drop("grid")).filter(
            F.array_max("ratings") > 0
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the ``brand_no`` and ``attribute_no`` indices with ``brand`` and ``attribute`` names."""
        name_lookups = {
            "brand_no": self.questionnaire.brand_name,
            "attribute_no": self.questionnaire.attribute_name,
        }
        return df.select(
            *(
                name_lookups[column]() if column in name_lookups else column
                for column in df.columns
            )
        )
