"""Independent DuckDB reference queries that the tests compare with the survey query results."""

from tidymill.functions.duckdb_sql import label, number, trimmed

_TEXT_FIELDS = "response_id end_date market age_band duration_seconds preferred_brand panel_tags".split()
_EXCLUDE_NON_ANSWERS = f"EXCLUDE (row_id, exported_at, {', '.join(_TEXT_FIELDS)})"
_IS_SCORE = f"{trimmed('value')} IN ('1', '2', '3', '4', '5')"

# CTEs for the mapping sheet's ``cells``, all ``answers`` and the subset that are valid ``ratings``.
SURVEY_CTES = f"""
    cells AS (FROM survey_mapping UNPIVOT INCLUDE NULLS (question FOR brand IN (COLUMNS(* EXCLUDE (attribute))))),
    answers AS (FROM survey_responses UNPIVOT INCLUDE NULLS (value FOR question IN (COLUMNS(* {_EXCLUDE_NON_ANSWERS})))),
    questions AS (
        SELECT column_name AS question, row_number() OVER () AS question_no
        FROM (DESCRIBE SELECT * {_EXCLUDE_NON_ANSWERS} FROM survey_responses)),
    ratings AS (
        SELECT row_id, exported_at, {label("market")} AS market, {label("preferred_brand")} AS preferred_brand,
               nullif(regexp_extract({trimmed("end_date")}, '^([0-9]{{4}}-(0[1-9]|1[0-2]))-', 1), '') AS survey_month,
               brand, attribute, TRY_CAST({trimmed("value")} AS INT) AS rating
        FROM (FROM answers WHERE value IS NOT NULL AND {_IS_SCORE})
        JOIN (SELECT brand, attribute, min(question) AS question FROM cells SEMI JOIN questions USING (question)
              WHERE attribute IS NOT NULL GROUP BY ALL) USING (question))"""

UNPIVOT_MAPPING = f"""
    WITH {SURVEY_CTES}
    SELECT attribute, brand, question,
           CASE WHEN coalesce(question, '') = '' THEN 'blank'
                WHEN question NOT IN (SELECT question FROM questions) THEN 'unknown'
                WHEN count(*) OVER (PARTITION BY question) > 1 THEN 'shared' ELSE 'ok' END AS status
    FROM cells"""

_ANSWER_COUNTS = (
    "(SELECT question, count(value) AS n_answers FROM answers GROUP BY ALL)"
)

ANSWERS_PER_CELL = f"""
    WITH {SURVEY_CTES}
    SELECT attribute, brand, question, n_answers FROM cells LEFT JOIN {_ANSWER_COUNTS} USING (question)
    WHERE question <> ''"""

ANSWERS_PER_QUESTION = f"""
    WITH {SURVEY_CTES} SELECT question, n_answers, attribute, brand
    FROM {_ANSWER_COUNTS} LEFT JOIN cells USING (question)"""

ANSWER_SHEET = f"SELECT row_id, * {_EXCLUDE_NON_ANSWERS} FROM survey_responses"

ALL_ANSWERS = f"WITH {SURVEY_CTES} SELECT row_id, question, value FROM answers"

SURVEY_ANSWERS_LABELLED = f"""
    WITH {SURVEY_CTES}
    SELECT row_id, question, brand, attribute, value FROM answers LEFT JOIN cells USING (question)
    WHERE value IS NOT NULL"""

SURVEY_PACK_ANSWERS = f"""
    WITH {SURVEY_CTES}
    SELECT row_id, response_id, coalesce(string_agg(question || ':' || value, ',' ORDER BY question_no), '') AS packed,
           count(value)::INT AS n_answers
    FROM answers JOIN questions USING (question) GROUP BY ALL"""

PANEL_TAG_PIECES = """
    SELECT row_id, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece
    FROM (SELECT row_id, string_split(panel_tags, ',') AS pieces FROM survey_responses)"""

SURVEY_SPLIT_TAGS = f"""
    SELECT row_id, piece_no, string_split(piece, ':')[1] AS tag_name, string_split(piece, ':')[2] AS tag_value
    FROM ({PANEL_TAG_PIECES})"""

RESPONSE_END_TIMES = """
    SELECT row_id, string_split(end_date, ' ')[1] AS end_day, string_split(end_date, ' ')[2] AS end_time
    FROM survey_responses"""

FILLED_RESPONDENTS = f"""
    SELECT row_id, exported_at, ifnull(nullif(COLUMNS({_TEXT_FIELDS}), ''), 'null') FROM survey_responses"""

TAGGED_TRAITS = """
    SELECT row_id, 'market:' || market AS market, 'age_band:' || age_band AS age_band,
           'preferred_brand:' || preferred_brand AS preferred_brand
    FROM survey_responses"""

PACKED_TRAITS = f"SELECT row_id, concat_ws(',', market, age_band, preferred_brand) AS tags FROM ({TAGGED_TRAITS})"

SURVEY_RESPONSE_QUALITY = f"""
    WITH {SURVEY_CTES}
    SELECT row_id, count(value)::INT AS n_answers, count(score)::INT AS n_scores,
           n_scores >= 17 AND count(DISTINCT score) = 1 AS is_flat,
           coalesce({number("any_value(duration_seconds)")} < n_answers, false) AS is_rushed
    FROM (SELECT *, CASE WHEN {_IS_SCORE} THEN {trimmed("value")} END AS score FROM answers) GROUP BY row_id"""

BRAND_ATTRIBUTE_SCORES = f"""
    WITH {SURVEY_CTES}
    SELECT market, brand, attribute, count(*) AS n_ratings, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating, avg((rating >= 4)::INT) AS top_two_share
    FROM ratings GROUP BY ALL"""

MONTHLY_TOP_BRANDS = f"""
    WITH {SURVEY_CTES}
    SELECT survey_month, attribute, brand, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating,
           (rank() OVER (PARTITION BY survey_month, attribute ORDER BY mean_rating DESC))::INT AS top
    FROM ratings WHERE survey_month IS NOT NULL
    GROUP BY survey_month, attribute, brand HAVING n_ratings >= 3 QUALIFY top <= 3"""

BRAND_MONTHLY_SHIFTS = f"""
    WITH {SURVEY_CTES},
    months AS (
        SELECT brand, attribute, survey_month, (survey_month || '-01')::DATE AS month_start,
               count(*) AS n, count(*) FILTER (rating >= 4) AS good
        FROM ratings WHERE survey_month IS NOT NULL GROUP BY ALL)
    SELECT brand, attribute, survey_month, n AS n_ratings, s AS top_two_share, s0 AS previous_share,
           CASE WHEN p NOT IN (0, 1) THEN (s - s0) / sqrt(p * (1 - p) * (1 / n + 1 / n0)) END AS z_score
    FROM (SELECT this.*, this.good / this.n AS s, earlier.good / earlier.n AS s0, earlier.n AS n0,
                 (this.good + earlier.good) / (this.n + earlier.n) AS p
          FROM months AS this LEFT JOIN months AS earlier
            ON (earlier.brand, earlier.attribute) = (this.brand, this.attribute)
           AND earlier.month_start = this.month_start - INTERVAL 1 MONTH)"""

ATTRIBUTE_CORRELATIONS = f"""
    WITH {SURVEY_CTES}
    SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(*) AS n_observations,
           CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
               THEN corr(a.rating, b.rating) END AS correlation
    FROM ratings AS a JOIN ratings AS b USING (row_id, brand) WHERE a.attribute < b.attribute GROUP BY ALL"""

BRAND_HEAD_TO_HEAD = f"""
    WITH {SURVEY_CTES}
    SELECT attribute, a.brand AS brand_a, b.brand AS brand_b, count(*) FILTER (a.rating > b.rating) AS a_wins,
           count(*) FILTER (a.rating < b.rating) AS b_wins, count(*) FILTER (a.rating = b.rating) AS draws
    FROM ratings AS a JOIN ratings AS b USING (row_id, attribute) WHERE a.brand < b.brand GROUP BY ALL"""

BRAND_COMMENT_WORDS = rf"""
    WITH {SURVEY_CTES}
    SELECT brand, word, count(*) AS n_uses,
           (row_number() OVER (PARTITION BY brand ORDER BY n_uses DESC, word))::INT AS row_no
    FROM (SELECT brand, unnest(regexp_extract_all(value, '[^\x00-\x20]+')) AS word
          FROM answers JOIN cells USING (question) WHERE value IS NOT NULL AND {number("value")} IS NULL)
    GROUP BY brand, word QUALIFY row_no <= 10"""

SURVEY_RAKING_WEIGHTS = f"""
    WITH RECURSIVE placed AS (
        FROM (SELECT row_id, {label("market")} AS market, {label("age_band")} AS age_band FROM survey_responses)
        WHERE market IS NOT NULL AND age_band IS NOT NULL),
    raked AS (
        SELECT *, 1::DOUBLE AS weight, 0 AS step FROM placed
        UNION ALL
        SELECT row_id, market, age_band,
               weight * count(*) OVER () / if(step % 2 = 0,
                   count(DISTINCT market) OVER () * sum(weight) OVER (PARTITION BY market),
                   count(DISTINCT age_band) OVER () * sum(weight) OVER (PARTITION BY age_band)),
               step + 1
        FROM raked WHERE step < 40)
    SELECT row_id, market, age_band, weight FROM raked WHERE step = 40"""

SURVEY_RESPONSE_UPSERT = f"""
    WITH {SURVEY_CTES}
    SELECT key AS response_id, row_id, end_date, n_answers
    FROM (SELECT {label("response_id")} AS key, row_id, exported_at, end_date, count(value)::INT AS n_answers
          FROM answers GROUP BY ALL)
    WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY exported_at DESC, row_id DESC) = 1"""
