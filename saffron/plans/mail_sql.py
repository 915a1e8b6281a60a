"""Expected-result SQL (DuckDB dialect) for the exact mail reports over ``mail_lines``."""

from saffron.plans.hash_sql import string_bucket_sql

LABELED_MESSAGES_SQL = r"""
SELECT line_no, line AS text, CASE WHEN folder = 'spam' THEN 1.0 ELSE 0.0 END AS label
FROM mail_lines WHERE folder IN ('spam', 'ham')"""

MESSAGE_TERM_BUCKETS_SQL = r"""
WITH token_lists AS (
  SELECT line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM mail_lines
),
tokens AS (SELECT line_no, unnest(tokens) AS token FROM token_lists)
SELECT line_no, """ + string_bucket_sql("token", 100) + r""" AS bucket, CAST(count(*) AS INTEGER) AS n
FROM tokens GROUP BY ALL"""
