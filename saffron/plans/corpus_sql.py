"""Expected-result SQL (DuckDB dialect) for the corpus reports over ``corpus_lines``.

Tokens follow the JVM split: drop trailing spaces, split on single spaces,
an empty line is one empty token and a line of spaces has none.
"""

TOKENS = r"""
token_lists AS (
  SELECT line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM corpus_lines
),
tokens AS (
  SELECT line_no, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token FROM token_lists
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


TOKENS_SQL = _with(TOKENS) + "\nSELECT line_no, CAST(pos AS INTEGER) AS pos, token FROM tokens"

WORD_COUNTS_SQL = _with(TOKENS) + "\nSELECT token AS word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY token"

WORD_COUNT_LINES_SQL = _with(TOKENS) + r"""
SELECT '(' || token || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM tokens GROUP BY token"""

LINES_PER_FILE_SQL = r"""
SELECT file_name, CAST(count(*) AS BIGINT) AS n FROM corpus_lines GROUP BY ROLLUP (file_name)"""

LINES_WITHOUT_HEADER_SQL = r"""
SELECT line_no, file_name, line FROM corpus_lines WHERE NOT contains(line, 'something')"""
