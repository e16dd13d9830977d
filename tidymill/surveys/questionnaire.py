"""Parse and validate the mapping sheet, which links each question to a brand and an attribute.

The first column of the sheet holds attributes, and each remaining column is a brand. A cell holds a question
code, and is *mapped* if that code exactly matches the name of an answer column in the responses.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column, string_array_literal
from tidymill.functions.text import null_if_empty
from tidymill.operators import joins
from tidymill.operators.reshape import stack_columns, get_value_columns
from tidymill.sources.files import get_original_headers

logger = logging.getLogger(__name__)

# Response metadata columns. All others are answer columns.
RESPONSE_FIELDS = (
    "row_id",
    "exported_at",
    "response_id",
    "end_date",
    "market",
    "age_band",
    "duration_seconds",
    "preferred_brand",
    "panel_tags",
)

# Names of the response ID and end date columns in stored tables and in raw survey tool exports.
ID_COLUMNS = ("response_id", "end_date")
_EXPORTED_ID_COLUMNS = ("ResponseId", "EndDate")

_BYTES_PER_LABEL_ROW = 64
_CODES_PER_WARNING = 1_000


def id_columns(responses: DataFrame) -> list[str]:
    """Return the names of the table's response ID and end date columns."""
    return [
        exported if exported in responses.columns else stored
        for stored, exported in zip(ID_COLUMNS, _EXPORTED_ID_COLUMNS)
    ]


def answer_columns(responses: DataFrame, ids: Iterable[str] = ()) -> list[str]:
    """Return the answer column names in table order."""
    return get_value_columns(
        responses, without=[*RESPONSE_FIELDS, *_EXPORTED_ID_COLUMNS, *ids]
    )


def mapping_cells(mapping: DataFrame, drop_blanks: bool = False) -> DataFrame:
    """Unpivot the mapping sheet into rows of ``attribute``, ``brand`` and ``question``."""
    attribute_column, *brand_columns = mapping.columns
    brand = string_array_literal(_get_brand_names(mapping))[F.col("position")].alias(
        "brand"
    )
    stacked = stack_columns(
        mapping, [as_column(attribute_column).alias("attribute")], brand_columns
    )
    cells = stacked.select("attribute", brand, F.col("value").alias("question"))
    return cells.filter(F.col("question") != "") if drop_blanks else cells


def _get_brand_names(mapping: DataFrame) -> list[str]:
    return list(get_original_headers(mapping).values())[1:]


def validate_mapping(mapping: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each cell with its code's ``status``: ``blank``, ``unknown``, ``shared`` with another cell, or ``ok``."""
    question = F.col("question")
    status = (
        F.when(null_if_empty(question).isNull(), "blank")
        .when(
            ~F.array_contains(
                string_array_literal(answer_columns(responses)), question
            ),
            "unknown",
        )
        .when(F.count("*").over(Window.partitionBy(question)) > 1, "shared")
        .otherwise("ok")
    )
    return mapping_cells(mapping).withColumn("status", status)


@dataclass(frozen=True, eq=False)
class Questionnaire:
    """A mapping sheet resolved against the columns of a response table.

    The sheet stays distributed. Reshaping collects only its distinct codes to the driver, and rating
    extraction collects only its distinct attributes with their code for each brand.
    """

    brands: list[str]
    """Brand names in the sheet's column order."""
    cells: DataFrame
    """See :func:`mapping_cells`."""
    columns: dict[str, str]
    """Answer column names keyed by question code, including codes the sheet does not reference."""

    @classmethod
    def resolve(
        cls, mapping: DataFrame, responses: DataFrame, ids: Iterable[str] = ()
    ) -> Questionnaire:
        headers = get_original_headers(responses)
        columns = {
            headers[name]: name
            for name in reversed(answer_columns(responses, ids))
            if headers[name]
        }
        return cls(_get_brand_names(mapping), mapping_cells(mapping), columns)

    @property
    def questions(self) -> list[str]:
        """The mapped answer columns, sorted by question code. Unmatched codes are logged."""
        return [self.columns[code] for code in self._label_bytes]

    @property
    def attributes(self) -> list[str]:
        """The distinct non-null attributes, sorted."""
        return list(self._rating_codes)

    @property
    def grid(self) -> list[str | None]:
        """The answer column per brand and attribute, in brand-major order. Duplicates resolve to the smallest code."""
        return [
            self.columns.get(codes.get(brand))
            for brand in self.brands
            for codes in self._rating_codes.values()
        ]

    def labelled(self, answers: DataFrame) -> DataFrame:
        """Join brand and attribute labels on ``position``, an index into ``questions``; one row per matching cell."""
        position = (
            F.array_position(
                string_array_literal(self._label_bytes), F.col("question")
            ).cast("int")
            - 1
        )
        labels = self.cells.select(
            position.alias("position"), "brand", "attribute"
        ).filter(F.col("position") >= 0)
        if sum(self._label_bytes.values()) <= joins.BROADCAST_BYTES:
            return answers.join(F.broadcast(labels), "position")
        if answers.isStreaming:
            return answers.join(labels, "position")
        return joins.salted_join(answers, labels, ["position"])

    @cached_property
    def _label_bytes(self) -> dict[str, int]:
        """The estimated size in bytes of each mapped code's label rows, sorted by code."""
        size = F.sum(
            F.octet_length(F.concat_ws("", "brand", "attribute")) + _BYTES_PER_LABEL_ROW
        )
        code_sizes = (
            self.cells.filter(F.col("question") != "").groupBy("question").agg(size)
        )
        bytes_by_code = {}
        for batch in batched(code_sizes.toLocalIterator(), _CODES_PER_WARNING):
            bytes_by_code |= {
                code: size for code, size in batch if code in self.columns
            }
            if unknown_codes := sorted(
                code for code, _ in batch if code not in self.columns
            ):
                logger.warning(
                    "codes in the mapping sheet that name no answer column: %s",
                    unknown_codes,
                )
        return dict(sorted(bytes_by_code.items()))

    @cached_property
    def _rating_codes(self) -> dict[str, dict[str, str]]:
        """Question codes keyed by attribute and then brand, sorted by attribute."""
        code = F.when(
            F.array_contains(string_array_literal(self.columns), F.col("question")),
            F.col("question"),
        )
        rating_cells = self.cells.filter(F.col("attribute").isNotNull()).select(
            "attribute", "brand", code.alias("code")
        )
        min_codes = rating_cells.groupBy(
            "attribute", F.when(F.col("code").isNotNull(), F.col("brand"))
        ).agg(F.min("code"))
        codes = {}
        for attribute, brand, question in min_codes.collect():
            codes.setdefault(attribute, {})[brand] = question
        return dict(sorted(codes.items()))

    def brand_name(self, brand_no: ColumnOrName = "brand_no") -> Column:
        """Look up a brand name by its index in ``brands``."""
        return string_array_literal(self.brands)[as_column(brand_no)].alias("brand")

    def attribute_name(self, attribute_no: ColumnOrName = "attribute_no") -> Column:
        """Look up an attribute name by its index in ``attributes``."""
        return string_array_literal(self.attributes)[as_column(attribute_no)].alias(
            "attribute"
        )
