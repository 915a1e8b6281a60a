"""Expected-result SQL (DuckDB dialect) for the exact recipe reports over ``recipe_lines``.

A line is blank when it holds only code points 32 and below, parsed when it
is one valid JSON object, and quarantined otherwise.
"""

from saffron.plans.hash_sql import string_bucket_sql

PARSED = r"""
classified AS (
  SELECT line_no, line,
         CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
              WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'parsed'
              ELSE 'quarantined' END AS outcome
  FROM recipe_lines
),
parsed AS (
  SELECT line_no,
         json_extract_string(line, '$._id."$oid"') AS id,
         json_extract_string(line, '$.name') AS name,
         json_extract_string(line, '$.ingredients') AS ingredients,
         json_extract_string(line, '$.url') AS url,
         json_extract_string(line, '$.image') AS image,
         CAST(json_extract_string(line, '$.ts."$date"') AS BIGINT) AS ts_ms,
         json_extract_string(line, '$.cookTime') AS cookTime,
         json_extract_string(line, '$.source') AS source,
         json_extract_string(line, '$.recipeYield') AS recipeYield,
         json_extract_string(line, '$.datePublished') AS datePublished,
         json_extract_string(line, '$.prepTime') AS prepTime,
         json_extract_string(line, '$.description') AS description
  FROM classified WHERE outcome = 'parsed'
),
clean AS (
  SELECT line_no, id, name, string_split(ingredients, chr(10)) AS ingredients, url, image,
         make_timestamp(ts_ms * 1000) AS ts, cookTime, source, recipeYield, datePublished, prepTime, description
  FROM parsed
),
grams AS (
  SELECT line_no, pos, substr(name, pos, 2) AS gram
  FROM parsed, generate_series(1, CASE WHEN length(name) <= 1 THEN length(name) ELSE length(name) - 1 END) AS g(pos)
  WHERE name IS NOT NULL
)"""

CLEAN_COLUMNS = ("line_no, id, name, ingredients, url, image, ts, cookTime, source, recipeYield, "
                 "datePublished, prepTime, description")


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


LINE_OUTCOME_COUNTS_SQL = _with(PARSED) + r"""
, outcomes AS (SELECT * FROM (VALUES ('parsed'), ('quarantined'), ('blank')) AS o(outcome))
SELECT o.outcome, CAST(count(c.line_no) AS BIGINT) AS n
FROM outcomes o LEFT JOIN classified c USING (outcome) GROUP BY o.outcome"""

CLEAN_RECIPES_SQL = _with(PARSED) + f"\nSELECT {CLEAN_COLUMNS} FROM clean"

LATEST_RECIPE_PER_ID_SQL = _with(PARSED) + f"""
SELECT {CLEAN_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, line_no DESC) AS r
  FROM clean WHERE id IS NOT NULL
) WHERE r = 1"""

LATEST_RECIPE_SUMMARY_SQL = _with(PARSED) + r"""
SELECT id, name, ts, source, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, line_no DESC) AS r
  FROM clean WHERE id IS NOT NULL
) WHERE r = 1"""

_FIELDS = sorted(["name", "ingredients", "url", "image", "cookTime", "source", "recipeYield", "datePublished", "prepTime", "description"])

RECIPE_VERSIONS_SQL = _with(PARSED) + f"""
, compared AS (
  SELECT *, row_number() OVER sent AS place,
         list_filter([{", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER sent THEN '{f}' END" for f in _FIELDS)}], lambda x: x IS NOT NULL) AS fields
  FROM clean WHERE id IS NOT NULL WINDOW sent AS (PARTITION BY id ORDER BY ts NULLS FIRST, line_no)
)
SELECT id, CAST(row_number() OVER version AS INTEGER) AS version, line_no, ts AS valid_from, lead(ts) OVER version AS valid_to,
       CASE WHEN place = 1 THEN []::VARCHAR[] ELSE fields END AS changed
FROM compared WHERE place = 1 OR len(fields) > 0 WINDOW version AS (PARTITION BY id ORDER BY ts NULLS FIRST, line_no)"""

CHICKEN_NAMES_SQL = _with(PARSED) + "\nSELECT line_no, name FROM parsed WHERE name LIKE '%chicken%'"

NAME_BIGRAMS_SQL = _with(PARSED) + "\nSELECT line_no, CAST(pos AS INTEGER) AS pos, gram FROM grams"

NAME_BIGRAM_BUCKETS_SQL = _with(PARSED) + "\nSELECT line_no, " + string_bucket_sql("gram", 1000) + \
    " AS bucket, CAST(count(*) AS INTEGER) AS n FROM grams GROUP BY ALL"

INDEXED_NAME_SEARCHES_SQL = _with(PARSED) + """
SELECT search, line_no, name FROM parsed, (SELECT unnest(['chicken', 'Chick', 'ñ', 'n P', 'no such dish']) AS search)
WHERE contains(name, search)"""
