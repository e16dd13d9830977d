"""Field definitions and parsers for raw sales records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import calendar_day, calendar_month
from tidymill.functions.numbers import money, number
from tidymill.functions.text import label
from tidymill.plans.shaping import prevent_filter_pushdown

# Standard field names, used by sales files and the sales table.
FIELDS = (
    "segment",
    "country",
    "product",
    "units_sold",
    "sales",
    "cogs",
    "profit",
    "date",
    "month_number",
    "year",
    "remark",
)
MONEY_FIELDS = ("sales", "cogs", "profit")
PARTITION_FIELDS = ("year", "month_number")

# The ledger uses different column names for three of these fields.
_LEDGER_TO_FIELD_NAMES = {
    "net_sales": "sales",
    "sale_date": "date",
    "sale_year": "year",
}
LEDGER_PARTITION_FIELDS = ("sale_year", "month_number")

# Maps each output column to its parser and source ledger columns.
_COLUMN_PARSERS = {
    "record_id": (F.col, "record_id"),
    "exported_at": (F.col, "exported_at"),
    "segment": (label, "segment"),
    "country": (label, "country"),
    "product": (label, "product"),
    "units": (number, "units_sold"),
    "sales": (money, "net_sales"),
    "cogs": (money, "cogs"),
    "profit": (money, "profit"),
    "sale_day": (calendar_day, "sale_date"),
    "month": (calendar_month, "sale_year", "month_number"),
    "remark": (label, "remark"),
    "raw": (F.struct, "*"),
}


def with_standard_field_names(df: DataFrame) -> DataFrame:
    """Rename ledger columns to match ``FIELDS``. A DataFrame that already uses these names is unchanged."""
    return (
        df.withColumnsRenamed(_LEDGER_TO_FIELD_NAMES)
        if "year" not in map(str.lower, df.columns)
        else df
    )


def parse_sales(ledger: DataFrame, *column_names: str) -> DataFrame:
    """Parse the requested columns, with null for unparseable values. Amounts are signed; ``month`` is an index."""
    columns = []
    for name in column_names:
        parser, *source_columns = _COLUMN_PARSERS[name]
        columns.append(parser(*source_columns).alias(name))
    return ledger.select(columns)


def parse_complete_sales(
    ledger: DataFrame, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Apply :func:`parse_sales` and drop rows with a null in any ``required`` column."""
    return prevent_filter_pushdown(parse_sales(ledger, *required, *optional)).dropna(
        subset=list(required)
    )
