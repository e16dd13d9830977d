"""Independent DuckDB reference queries that the tests compare with each streaming job's final output."""

from tidymill.finance.duckdb_sql import PARSED_FILE_CTES, TYPED_LEDGER
from tidymill.functions.duckdb_sql import label, money
from tidymill.policies.duckdb_sql import EXPORT_CTES
from tidymill.surveys.duckdb_sql import SURVEY_CTES
from tidymill.text.duckdb_sql import TOKENIZE, WORDS

STREAM_FINANCIAL_INGEST = f"""
    WITH {PARSED_FILE_CTES}
    SELECT file_id, year, month_number, count(*) AS n_records, sum({money("sales")})::DECIMAL(28, 2) AS sales
    FROM file_records GROUP BY ALL"""

STREAM_MONTHLY_TOP_COUNTRIES = f"""
    SELECT sale_month, country, sum(sales)::DECIMAL(28, 2) AS sales,
           (rank() OVER (PARTITION BY sale_month ORDER BY sum(sales) DESC))::INT AS top
    FROM (SELECT DISTINCT record_id, sale_month, country, sales FROM {TYPED_LEDGER})
    WHERE COLUMNS(*) IS NOT NULL GROUP BY sale_month, country QUALIFY top <= 3"""

STREAM_SURVEY_LONG = f"""
    WITH {SURVEY_CTES}
    SELECT row_id, response_id, end_date, brand, attribute, value FROM answers JOIN cells USING (question)
    WHERE value IS NOT NULL"""

STREAM_BRAND_SCORES = f"""
    WITH {SURVEY_CTES},
    counted AS (
        SELECT row_id FROM survey_responses WHERE {label("response_id")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {label("response_id")} ORDER BY exported_at DESC, row_id DESC) = 1)
    SELECT brand, attribute, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ratings JOIN counted USING (row_id)
    GROUP BY ALL"""

STREAM_POLICY_PAIRS = f"""
    WITH {EXPORT_CTES}
    SELECT service, user_name, min(exported_at) AS first_seen, max(exported_at) AS last_seen, count(*) AS n_exports
    FROM pairs GROUP BY ALL"""

STREAM_WORD_COUNT = f"SELECT word, count(*) AS count FROM ({TOKENIZE}) GROUP BY word"

STREAM_WORD_WINDOWS = f"""
    SELECT window_start, word, count(*) AS n_uses,
           (row_number() OVER (PARTITION BY window_start ORDER BY n_uses DESC, word))::INT AS row_no
    FROM (SELECT word, time_bucket(INTERVAL 30 MINUTE, written_at) - to_minutes(unnest([0, 30])) AS window_start
        FROM {WORDS})
    GROUP BY window_start, word QUALIFY row_no <= 5"""
