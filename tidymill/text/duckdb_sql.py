"""What the text queries return, stated independently as DuckDB SQL. The tests compare the two."""

WORDS = """
    (SELECT line_id, file_id, written_at, generate_subscripts(found, 1) AS word_no, unnest(found) AS word
     FROM (SELECT *, regexp_extract_all(line_text, '[^ ]+') AS found FROM text_lines))"""


def build_tokenize_sql(lines: str) -> str:
    """The tokens of a table with ``line_id`` and ``line_text``."""
    return f"""
        SELECT line_id, generate_subscripts(pieces, 1)::INT AS token_no, unnest(pieces) AS word
        FROM (SELECT line_id, string_split(rtrim(line_text, ' '), ' ') AS pieces
              FROM {lines} WHERE NOT regexp_full_match(line_text, ' +'))"""


TOKENIZE = build_tokenize_sql("text_lines")

WORDS_PER_FILE = f"SELECT file_id, count(*) AS count FROM {WORDS} GROUP BY ALL"

DOCUMENT_WORD_COUNT = r"""
    SELECT lang, word, count(*) AS n_uses, count(DISTINCT doc_id) AS n_documents
    FROM (SELECT doc_id, lang, unnest(regexp_extract_all(text, '[^ \r\n]+')) AS word FROM documents) GROUP BY ALL"""

WORD_PAIR_COUNT = f"""
    SELECT first_word, second_word, count(*) AS n_uses,
           count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS follow_share
    FROM (SELECT word AS first_word, lead(word) OVER (PARTITION BY line_id ORDER BY word_no) AS second_word
        FROM {WORDS})
    WHERE second_word IS NOT NULL GROUP BY first_word, second_word"""

FILE_KEYWORDS = f"""
    SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 9) DESC, word))::INT AS row_no
    FROM (SELECT file_id, word, count(*) AS n_uses, count(*) OVER (PARTITION BY word) AS n_files,
                 n_uses * ln((SELECT count(DISTINCT file_id) FROM text_lines) / n_files) AS score
          FROM {WORDS} GROUP BY file_id, word)
    QUALIFY row_no <= 5"""
