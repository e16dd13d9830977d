"""What the sales queries return, stated independently as DuckDB SQL. The tests compare the two."""

from tidymill.functions.duckdb_sql import (
    label,
    trimmed_if_matches,
    money,
    number,
    trimmed,
)

LEDGER_STRING_COLUMNS = "segment country product units_sold net_sales cogs profit sale_date month_number sale_year remark".split()
FILE_STRING_COLUMNS = "segment country product units_sold sales cogs profit date month_number year remark".split()

_YEAR = trimmed_if_matches("sale_year", "(19|20)[0-9]{2}")
_MONTH = trimmed_if_matches("month_number", "0?[1-9]|1[0-2]")
_DAY = trimmed_if_matches(
    "replace(sale_date, '/', '-')", "(19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}"
)

NORMALIZED_LEDGER = f"""
    (SELECT record_id, exported_at, {", ".join(f"{label(name)} AS {name}" for name in LEDGER_STRING_COLUMNS)}
        FROM ledger_rows)"""

TYPED_LEDGER = f"""
    (SELECT *, strftime(month_start, '%Y-%m') AS sale_month FROM (
        SELECT record_id, exported_at, {label("segment")} AS segment,
               {label("country")} AS country, {label("product")} AS product, {number("units_sold")} AS units,
               {money("net_sales")} AS sales, {money("cogs")} AS cogs, {money("profit")} AS profit,
               TRY_CAST({_DAY} AS DATE) AS sale_day, make_date({_YEAR}::INT, {_MONTH}::INT, 1) AS month_start
        FROM ledger_rows))"""

LEDGER_IN_FILE_LAYOUT = f"SELECT * FROM ledger_rows AS renamed(record_id, exported_at, {', '.join(FILE_STRING_COLUMNS)})"

# Common table expressions that take sales files apart, down to ``file_records``.
PARSED_FILE_CTES = rf"""
    lines AS (
        SELECT file_id, generate_subscripts(found, 1) AS line_no,
               regexp_extract_all(unnest(found) || ',', '((?:"[^"]*")*[^,]*),', 1) AS raw
        FROM (SELECT file_id, list_filter(
                  regexp_extract_all(body, '(?:"[^"]*")*[^,\r\n]*(?:,(?:"[^"]*")*[^,\r\n]*)*'),
                  lambda l: l <> '') AS found
              FROM ledger_files)),
    fields AS (
        SELECT file_id, line_no, field_no,
               CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS field
        FROM (SELECT file_id, line_no, generate_subscripts(raw, 1) AS field_no, unnest(raw) AS field FROM lines)),
    headers AS (
        SELECT *, CASE WHEN cleaned_name = '' THEN 'empty'
                       WHEN count(*) OVER (PARTITION BY file_id, lower(cleaned_name)) > 1 THEN 'repeated' END AS problem
        FROM (SELECT file_id, field_no::INT AS field_no, field AS raw_name,
                     replace({trimmed("regexp_extract(field, '^[^(（]*')")}, ' ', '_') AS cleaned_name
              FROM fields WHERE line_no = 1)),
    statuses AS (
        SELECT file_id, CASE WHEN count(field_no) = 0 THEN 'empty' WHEN count(problem) > 0 THEN 'bad_header'
                             WHEN count_if(lower(cleaned_name) IN {tuple(FILE_STRING_COLUMNS[1:-1])}) < 9 THEN 'missing_columns'
                             ELSE 'ok' END AS status
        FROM ledger_files LEFT JOIN headers USING (file_id) GROUP BY file_id),
    file_records AS (
        SELECT * REPLACE (replace(date, '/', '-') AS date, nullif(month_number, '') AS month_number,
               nullif(year, '') AS year)
        FROM (SELECT file_id, {", ".join(f"max(value) FILTER (name = '{name}') AS {name}" for name in FILE_STRING_COLUMNS)}
              FROM (SELECT file_id, line_no, lower(cleaned_name) AS name, {trimmed("nullif(field, '')")} AS value
                    FROM fields JOIN headers USING (file_id, field_no) JOIN statuses USING (file_id)
                    WHERE status = 'ok' AND line_no > 1)
              GROUP BY file_id, line_no))"""


def prepared(signed: bool = False, records: str = f"({LEDGER_IN_FILE_LAYOUT})") -> str:
    """A subquery with the typed columns and the month key of records in file layout."""
    return f"""
        (SELECT * REPLACE ({label("country")} AS country, {label("product")} AS product,
                           {number("units_sold")} AS units_sold, {money("sales", signed)} AS sales,
                           {money("cogs", signed)} AS cogs, {money("profit", signed)} AS profit),
                concat_ws('-', {label("year")}, {label("month_number")}) AS ym
         FROM {records})"""


_PROFIT = "CAST(sum(profit) * 100 AS HUGEINT)"
_COST = "nullif(CAST(sum(cogs) * 100 AS HUGEINT), 0)"
_RATIO_HUNDREDTHS = f"(200 * abs({_PROFIT}) + abs({_COST})) // (2 * abs({_COST}))"
_ROUNDED_RATIO = (
    f"(sign({_PROFIT}) * sign({_COST}) * ({_RATIO_HUNDREDTHS}))::DECIMAL(30, 0) * 0.01"
)

# Per report: what is ranked, its value, its order and the last rank kept.
_REPORTS = {
    "sales": ("country", "sum(sales)", "sum(sales) DESC", 3),
    "profit_ratio": (
        "country",
        _ROUNDED_RATIO,
        f"{_PROFIT} * {10**20} // {_COST} DESC",
        3,
    ),
    "units": ("product", "sum(units_sold)", "sum(units_sold) DESC", 2),
    "low_profit": ("product", "sum(profit)", "sum(profit) ASC", 2),
}


def _ranking(report: str, rows: str) -> str:
    name, value, order, last = _REPORTS[report]
    return f"""
        (SELECT '{report}' AS report, ym, {name} AS name, {value} AS measure,
                round({value}, 2)::DECIMAL(38, 2)::VARCHAR AS value,
                (rank() OVER (PARTITION BY ym ORDER BY {order} NULLS LAST))::INT AS top
         FROM {rows} GROUP BY ym, {name} QUALIFY top <= {last})"""


def build_rankings_sql(rows: str) -> str:
    """All four rankings of prepared rows."""
    return " UNION ALL ".join(
        f"SELECT * EXCLUDE (measure) FROM {_ranking(report, rows)}"
        for report in _REPORTS
    )


FINANCIAL_PREPARE = f"""
    SELECT record_id, country, product, units_sold::DOUBLE AS units_sold, sales, cogs, profit, ym FROM {prepared()}"""

MONTHLY_TOP_COUNTRIES_BY_SALES = f"""
    SELECT name AS country, ym, value AS sales_c, top FROM {_ranking("sales", prepared())}"""

MONTHLY_TOP_COUNTRIES_BY_PROFIT_RATIO = f"""
    SELECT name AS country, ym, value AS profit_ratio, top FROM {_ranking("profit_ratio", prepared())}"""

MONTHLY_TOP_PRODUCTS_BY_UNITS = f"""
    SELECT name AS product, ym, measure::DOUBLE AS units_sold_p, top FROM {_ranking("units", prepared())}"""

MONTHLY_BOTTOM_PRODUCTS_BY_PROFIT = f"""
    SELECT name AS product, ym, value AS profit_p, top FROM {_ranking("low_profit", prepared())}"""

FINANCIAL_REPORTS_SIGNED = (
    f"WITH prepared AS {prepared(signed=True)} {build_rankings_sql('prepared')}"
)

FINANCIAL_REPORTS_FROM_TABLE = (
    f"WITH prepared AS {prepared()} {build_rankings_sql('prepared')}"
)

MONTHLY_COUNTRY_SALES = f"""
    SELECT country, ym, sum(sales)::DECIMAL(28, 2) AS sales FROM {prepared(signed=True)} GROUP BY ALL"""

MONTHLY_COUNTRY_PROFIT_RATIOS = f"""
    SELECT country, ym, sum(profit)::DECIMAL(28, 2) AS profit, sum(cogs)::DECIMAL(28, 2) AS cogs,
           sum(profit)::DOUBLE / nullif(sum(cogs), 0) AS profit_ratio
    FROM {prepared(signed=True)} GROUP BY ALL"""

MONTHLY_PRODUCT_RANKS = f"""
    SELECT product, ym, sum(sales)::DECIMAL(28, 2) AS sales,
           rank() OVER (PARTITION BY ym ORDER BY sum(sales) DESC NULLS LAST) AS top
    FROM {prepared(signed=True)} GROUP BY product, ym"""

MONTHLY_BEST_SELLING_PRODUCTS = (
    f"SELECT * REPLACE (top::INT AS top) FROM ({MONTHLY_PRODUCT_RANKS}) WHERE top <= 5"
)

MONTHLY_WEAKEST_COUNTRIES = f"""
    SELECT *, (rank() OVER (PARTITION BY ym ORDER BY sales NULLS LAST))::INT AS top
    FROM ({MONTHLY_COUNTRY_SALES}) QUALIFY top <= 3"""

COUNTRY_RANKING_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY ym, top, country NULLS LAST))::INT AS row_no, *
    FROM ({MONTHLY_TOP_COUNTRIES_BY_SALES}) QUALIFY row_no <= 20"""

TRIMMED_LEDGER = f"""
    SELECT record_id, exported_at, {", ".join(f"{trimmed(name)} AS {name}" for name in LEDGER_STRING_COLUMNS)}
    FROM ledger_rows"""

DASHED_SALE_DATES = f"SELECT record_id, replace({trimmed('sale_date')}, '/', '-') AS sale_date FROM ledger_rows"

RECORD_MONTHS = f"SELECT record_id, ym FROM {prepared()}"

RECORD_UNITS = f"SELECT record_id, units_sold FROM {prepared()}"

CLEAN_MONEY_COLUMNS = f"SELECT record_id, sales, cogs, profit FROM {TYPED_LEDGER}"

PLAIN_MONEY_TEXT = f"""
    SELECT record_id, sales::VARCHAR AS sales, cogs::VARCHAR AS cogs, profit::VARCHAR AS profit FROM {TYPED_LEDGER}"""

_REPORT_COLUMNS = """
    country, product, units_sold, net_sales AS sales, cogs, profit, sale_year AS year, month_number AS month"""

REPORT_COLUMNS = f"SELECT {_REPORT_COLUMNS} FROM ledger_rows"

RECORD_MARGINS = f"""
    SELECT record_id, units, sales, profit,
           sales::DOUBLE / nullif(units, 0) AS unit_price, profit::DOUBLE / nullif(sales, 0) AS margin
    FROM {TYPED_LEDGER}"""

MATCHING_SALES = f"SELECT record_id, country, product, sales, profit FROM {TYPED_LEDGER} WHERE sales > 0 AND profit < 0"

SALES_OF_BOTH_FEEDS = f"""
    WITH {PARSED_FILE_CTES}
    SELECT feed, {", ".join(f"{label(name)} AS {name}" for name in FILE_STRING_COLUMNS)}
    FROM (SELECT 'ledger' AS feed, * REPLACE (replace(date, '/', '-') AS date) FROM ({LEDGER_IN_FILE_LAYOUT})
          UNION ALL BY NAME SELECT 'files' AS feed, * FROM file_records)"""

STORED_LEDGER = f"SELECT * EXCLUDE (sale_year, month_number), sale_year, month_number FROM {NORMALIZED_LEDGER}"

STORED_REPORT_COLUMNS = f"SELECT {_REPORT_COLUMNS} FROM {NORMALIZED_LEDGER}"

FINANCIAL_PERIOD_READ = f"""
    SELECT record_id, {_REPORT_COLUMNS} FROM {NORMALIZED_LEDGER}
    WHERE sale_year = '2023' AND month_number IN ('10', '11', '12')"""

LEDGER_CSV_EXPORT = """
    SELECT nullif(COLUMNS(*)::VARCHAR, '')
    FROM (SELECT * REPLACE (strftime(exported_at, '%Y-%m-%d %H:%M:%S.%f') AS exported_at) FROM ledger_rows)"""

FINANCIAL_SCHEMA_HISTORY = f"""
    WITH {PARSED_FILE_CTES},
    uses AS (
        SELECT file_id, received_at, cleaned_name, count_if(line_no > 1 AND {trimmed("field")} <> '') AS n_filled
        FROM headers JOIN fields USING (file_id, field_no) JOIN statuses USING (file_id)
        JOIN ledger_files USING (file_id) WHERE status = 'ok' GROUP BY ALL)
    SELECT first(cleaned_name ORDER BY received_at, file_id) AS column_name,
           first(file_id ORDER BY received_at, file_id) AS first_file_id, count(*) AS n_files,
           sum(n_filled)::BIGINT AS n_filled, ((SELECT count(*) FROM file_records) - sum(n_filled))::BIGINT AS n_missing
    FROM uses GROUP BY lower(cleaned_name)"""

NORMALIZE_HEADERS = f"WITH {PARSED_FILE_CTES} SELECT * FROM headers"

LEDGER_FILE_AUDIT = f"""
    WITH {PARSED_FILE_CTES},
    widths AS (
        SELECT file_id, line_no, len(raw) - first(len(raw)) OVER (PARTITION BY file_id ORDER BY line_no) AS excess
        FROM lines),
    copies AS (SELECT file_id, nullif(min(file_id) OVER (PARTITION BY body), file_id) AS copy_of
               FROM ledger_files WHERE body IS NOT NULL)
    SELECT file_id, status, count(*) FILTER (line_no > 1) AS n_records,
           count(*) FILTER (excess < 0) AS n_short, count(*) FILTER (excess > 0) AS n_long, copy_of
    FROM statuses LEFT JOIN widths USING (file_id) LEFT JOIN copies USING (file_id) GROUP BY ALL"""

LEDGER_VALIDATION = f"""
    SELECT record_id, concat_ws(',',
        if(country IS NULL, 'country', NULL), if(product IS NULL, 'product', NULL), if(units IS NULL, 'units', NULL),
        if(sales + cogs + profit IS NULL, 'money', NULL), if(sale_day IS NULL, 'date', NULL),
        if(sale_month IS NULL, 'month', NULL), if(strftime(sale_day, '%Y-%m') <> sale_month, 'period', NULL),
        if(abs(profit - (sales - cogs)) > 0.01, 'balance', NULL)) AS reasons
    FROM {TYPED_LEDGER} WHERE reasons <> ''"""

LEDGER_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(*) FILTER ({trimmed(name)} = '') AS n_blank,
               count(*) FILTER ({trimmed(name)} <> {name}) AS n_padded,
               count(DISTINCT {label(name)}) AS n_distinct, max(length({name}))::INT AS max_length
        FROM ledger_rows"""
    for name in LEDGER_STRING_COLUMNS
)

LEDGER_DOUBLE_BOOKINGS = f"""
    SELECT min(record_id) AS first_record_id, country, product, sale_day, units::DOUBLE AS units, sales,
           count(DISTINCT record_id) AS n_records
    FROM {TYPED_LEDGER} AS sale WHERE COLUMNS(['country', 'product', 'sale_day', 'units', 'sales']) IS NOT NULL
    GROUP BY country, product, sale_day, sale.units, sales HAVING n_records > 1"""

LEDGER_LATE_BOOKINGS = f"""
    SELECT sale_month, country, count(*) AS n_rows, count(*) FILTER (delay > 0) AS n_late,
           coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales,
           coalesce(sum(sales) FILTER (delay > 0), 0)::DECIMAL(28, 2) AS late_sales,
           (max(delay) FILTER (delay > 0))::INT AS max_delay
    FROM (SELECT *, exported_at::DATE - last_day(month_start) AS delay FROM {TYPED_LEDGER})
    WHERE sale_month IS NOT NULL GROUP BY ALL"""

PRODUCT_SALES_OUTLIERS = f"""
    WITH sold AS (SELECT record_id, product, sales FROM {TYPED_LEDGER} WHERE sales > 0),
    sorted AS (SELECT product, count(*) AS n, list(sales ORDER BY sales) AS amounts FROM sold GROUP BY ALL),
    quartiles AS (SELECT product, amounts[ceil(n / 4)::INT] AS q1, amounts[ceil(3 * n / 4)::INT] AS q3
                  FROM sorted WHERE n >= 20)
    SELECT record_id, product, sales, q1, q3 FROM sold JOIN quartiles USING (product)
    WHERE sales > q3 + 3 * (q3 - q1)"""

SALES_REPORT_PREVIEW = f"""
    SELECT (row_number() OVER (
        ORDER BY sales DESC NULLS LAST, sale_month, country NULLS LAST, product NULLS LAST))::INT AS row_no, *
    FROM (SELECT sale_month, country, product, sum(sales)::DECIMAL(28, 2) AS sales
          FROM {TYPED_LEDGER} WHERE sale_month IS NOT NULL GROUP BY ALL)
    QUALIFY row_no <= 20"""

FINANCIAL_ROLLUP = f"""
    SELECT (4 - bit_count(grouping(sale_year, sale_month, country, product)))::INT AS depth,
           sale_year, sale_month, country, product, count(*) AS n_rows, sum(units)::DOUBLE AS units,
           sum(sales)::DECIMAL(28, 2) AS sales, sum(cogs)::DECIMAL(28, 2) AS cogs,
           sum(profit)::DECIMAL(28, 2) AS profit,
           sum(profit)::DOUBLE / nullif(sum(cogs), 0) AS profit_ratio
    FROM (SELECT *, year(month_start)::INT AS sale_year FROM {TYPED_LEDGER} WHERE sale_month IS NOT NULL)
    GROUP BY ROLLUP (sale_year, sale_month, country, product) HAVING n_rows > 0"""


def _monthly_totals_sql(by: str, amount: str) -> str:
    return f"""
        (SELECT {by}, month_start, sale_month, sum({amount})::DECIMAL(28, 2) AS {amount} FROM {TYPED_LEDGER}
         WHERE {by} IS NOT NULL AND sale_month IS NOT NULL AND {amount} IS NOT NULL GROUP BY ALL)"""


COUNTRY_RANK_MOVES = f"""
    WITH ranked AS (
        SELECT *, sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY sale_month), 0) AS sales_share,
               (rank() OVER (PARTITION BY sale_month ORDER BY sales DESC))::INT AS sales_rank
        FROM {_monthly_totals_sql("country", "sales")})
    SELECT this.sale_month, this.country, this.sales, this.sales_share, this.sales_rank,
           earlier.sales_rank AS previous_rank, earlier.sales_rank - this.sales_rank AS places_gained
    FROM ranked AS this LEFT JOIN ranked AS earlier
      ON earlier.country = this.country AND earlier.month_start = this.month_start - INTERVAL 1 MONTH"""

PRODUCT_SALES_TREND = f"""
    WITH monthly AS {_monthly_totals_sql("product", "sales")},
    calendar AS (
        SELECT product,
               unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM monthly GROUP BY product),
    series AS (
        SELECT product, month_start, year(month_start) AS sale_year, coalesce(sales, 0) AS sales
        FROM calendar LEFT JOIN monthly USING (product, month_start))
    SELECT product, strftime(month_start, '%Y-%m') AS sale_month, sales,
           (sum(sales) OVER (PARTITION BY product, sale_year ORDER BY month_start))::DECIMAL(28, 2) AS year_to_date,
           (sum(sales) OVER (months ROWS 2 PRECEDING))::DECIMAL(28, 2) AS trailing_3,
           CASE WHEN lag(sales, 12) OVER months > 0
                THEN (sales - lag(sales, 12) OVER months)::DOUBLE / lag(sales, 12) OVER months END AS yearly_growth
    FROM series WINDOW months AS (PARTITION BY product ORDER BY month_start)"""

PRODUCT_ABC_CLASSES = f"""
    SELECT product, sales, row_no, so_far::DOUBLE / overall AS cumulative_share,
           CASE WHEN so_far - sales < 0.8 * overall THEN 'A'
                WHEN so_far - sales < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER best AS row_no, sum(sales) OVER best AS so_far, sum(sales) OVER () AS overall
          FROM (SELECT product, sum(sales)::DECIMAL(28, 2) AS sales
                FROM {TYPED_LEDGER} WHERE product IS NOT NULL GROUP BY ALL)
          WHERE sales > 0 WINDOW best AS (ORDER BY sales DESC, product))"""

PRODUCT_LOSS_STREAKS = f"""
    WITH losses AS (
        SELECT *, lag(month_start) OVER (PARTITION BY product ORDER BY month_start)
                  IS DISTINCT FROM month_start - INTERVAL 1 MONTH AS starts
        FROM {_monthly_totals_sql("product", "profit")} WHERE profit < 0)
    SELECT product, min(sale_month) AS first_month, max(sale_month) AS last_month, count(*)::INT AS n_months,
           sum(profit)::DECIMAL(28, 2) AS profit
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY product ORDER BY month_start) AS streak FROM losses)
    GROUP BY product, streak HAVING n_months >= 2"""

PRICE_VOLUME_BRIDGE = f"""
    WITH yearly AS (
        SELECT product, year(month_start)::INT AS sale_year, sum(units) AS u, sum(sales)::DECIMAL(28, 2) AS s
        FROM {TYPED_LEDGER} WHERE units > 0 AND sales > 0 GROUP BY ALL)
    SELECT this.product, this.sale_year, this.s AS sales, earlier.s AS previous_sales,
           ((this.u - earlier.u) * earlier.s)::DOUBLE / earlier.u AS volume_effect,
           (this.s * earlier.u - earlier.s * this.u)::DOUBLE / earlier.u AS price_effect
    FROM yearly AS this JOIN yearly AS earlier
      ON earlier.product = this.product AND earlier.sale_year = this.sale_year - 1"""

PRODUCT_PRICE_ELASTICITY = f"""
    SELECT product, count(*) AS n_rows,
           CASE WHEN var_pop(x) >= 0.000001 THEN covar_pop(x, y) / var_pop(x) END AS elasticity,
           avg(y) - elasticity * avg(x) AS intercept
    FROM (SELECT product, ln(sales::DOUBLE / units) AS x, ln(units) AS y FROM {TYPED_LEDGER}
          WHERE product IS NOT NULL AND units > 0 AND sales > 0)
    GROUP BY product HAVING n_rows >= 30"""

FINANCIAL_INGEST_THEN_REPORT = f"""
    WITH {PARSED_FILE_CTES}, prepared AS {prepared(records="file_records")} {build_rankings_sql("prepared")}"""

FINANCIAL_TOTALS_MERGE = f"""
    SELECT sale_month, country, product, count(*) AS n_rows, sum(sales)::DECIMAL(28, 2) AS sales,
           sum(cogs)::DECIMAL(28, 2) AS cogs, sum(profit)::DECIMAL(28, 2) AS profit,
           CASE WHEN max(exported_at) < '2023-07-01' THEN 'kept'
                WHEN min(exported_at) >= '2023-07-01' THEN 'inserted' ELSE 'updated' END AS outcome
    FROM {TYPED_LEDGER} WHERE sale_month IS NOT NULL GROUP BY ALL"""
