"""Expected-result SQL (DuckDB dialect) for the exact music-listening reports.

Each constant states, over the raw tables ``play_lines``, ``artist_lines``
and ``alias_lines``, what one report of :mod:`saffron.plans.music` returns.
The tests run them with DuckDB and compare.  They assume well-formed play
lines, as the job fails otherwise.
"""

PLAYS = r"""
plays AS (
  SELECT line_no,
         CAST(string_split(rtrim(line, ' '), ' ')[1] AS INTEGER) AS user_id,
         CAST(string_split(rtrim(line, ' '), ' ')[2] AS INTEGER) AS artist_id,
         CAST(string_split(rtrim(line, ' '), ' ')[3] AS INTEGER) AS play_count
  FROM play_lines
)"""

NAMES = r"""
names AS (
  SELECT line_no,
         CAST(split_part(line, chr(9), 1) AS INTEGER) AS artist_id,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM artist_lines
  WHERE strpos(line, chr(9)) > 0
    AND regexp_full_match(split_part(line, chr(9), 1), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(line, chr(9), 1) AS INTEGER) IS NOT NULL
)"""

ALIASES = r"""
alias_rows AS (
  SELECT line_no,
         CAST(string_split(line, chr(9))[1] AS INTEGER) AS alias_id,
         CAST(string_split(line, chr(9))[2] AS INTEGER) AS canonical_id
  FROM alias_lines
  WHERE string_split(line, chr(9))[1] <> ''
),
aliases AS (
  SELECT alias_id, arg_max(canonical_id, line_no) AS canonical_id FROM alias_rows GROUP BY alias_id
)"""

CANONICAL = r"""
canonical AS (
  SELECT p.line_no, p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, p.play_count
  FROM plays p LEFT JOIN aliases a ON p.artist_id = a.alias_id
),
totals AS (
  SELECT artist_id, CAST(sum(play_count) AS BIGINT) AS total_plays FROM canonical GROUP BY artist_id
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


PARSED_PLAYS_SQL = _with(PLAYS) + "\nSELECT line_no, user_id, artist_id, play_count FROM plays"

ARTIST_NAMES_SQL = _with(NAMES) + "\nSELECT line_no, artist_id, name FROM names"

ALIAS_TABLE_SQL = _with(ALIASES) + "\nSELECT alias_id, canonical_id FROM aliases"

CANONICAL_PLAYS_SQL = _with(PLAYS, ALIASES, CANONICAL) + "\nSELECT line_no, user_id, artist_id, play_count FROM canonical"

WRITTEN_TABLE_COUNTS_SQL = _with(PLAYS, ALIASES, CANONICAL, NAMES) + r"""
SELECT 'plays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM canonical
UNION ALL SELECT 'artist_names', CAST(count(*) AS BIGINT) FROM names
UNION ALL SELECT 'aliases', CAST(count(*) AS BIGINT) FROM aliases"""

PLAY_ID_PROFILE_SQL = _with(PLAYS) + r"""
SELECT 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(CAST(user_id AS DOUBLE)) AS mean,
       stddev_pop(CAST(user_id AS DOUBLE)) AS stdev, CAST(min(user_id) AS DOUBLE) AS min_value,
       CAST(max(user_id) AS DOUBLE) AS max_value
FROM plays
UNION ALL
SELECT 'artist_id', CAST(count(*) AS BIGINT), avg(CAST(artist_id AS DOUBLE)), stddev_pop(CAST(artist_id AS DOUBLE)),
       CAST(min(artist_id) AS DOUBLE), CAST(max(artist_id) AS DOUBLE)
FROM plays"""

ALIAS_NAME_PAIRS_SQL = _with(NAMES, ALIASES) + r"""
SELECT a.alias_id, n1.name AS alias_name, a.canonical_id, n2.name AS canonical_name
FROM aliases a
LEFT JOIN names n1 ON a.alias_id = n1.artist_id
LEFT JOIN names n2 ON a.canonical_id = n2.artist_id"""

ARTIST_PLAY_TOTALS_SQL = _with(PLAYS, ALIASES, CANONICAL) + "\nSELECT artist_id, total_plays FROM totals"

ARTIST_CATALOGUE_SQL = _with(PLAYS, ALIASES, CANONICAL) + "\nSELECT DISTINCT artist_id FROM canonical"

DISTINCT_USERS_SQL = _with(PLAYS) + "\nSELECT DISTINCT user_id FROM plays"

FIRST_100_USERS_SQL = _with(PLAYS) + r"""
SELECT CAST(position AS INTEGER) AS position, user_id FROM (
  SELECT row_number() OVER (ORDER BY user_id) AS position, user_id FROM (SELECT DISTINCT user_id FROM plays)
) WHERE position <= 100"""

USER_999983_HISTORY_SQL = _with(PLAYS, NAMES) + r"""
SELECT artist_id, name FROM names
WHERE artist_id IN (SELECT artist_id FROM plays WHERE user_id = 999983)"""

ARTISTS_BY_USER_SQL = _with(PLAYS, ALIASES, CANONICAL) + r"""
SELECT user_id, list_sort(list(DISTINCT artist_id)) AS artists, CAST(count(DISTINCT artist_id) AS INTEGER) AS n_artists
FROM canonical GROUP BY user_id"""

POPULARITY_SCORES_SQL = _with(PLAYS, ALIASES, CANONICAL) + r"""
SELECT p.user_id, p.artist_id, CAST(coalesce(t.total_plays, 0) AS DOUBLE) AS score
FROM (SELECT DISTINCT user_id, artist_id FROM canonical) p LEFT JOIN totals t USING (artist_id)"""

PAIRS = r"""
labelled AS (
  SELECT c.user_id, c.artist_id, sum(c.play_count) >= 10 AS positive FROM canonical c GROUP BY c.user_id, c.artist_id
),
scored AS (
  SELECT l.user_id, l.positive, CAST(coalesce(t.total_plays, 0) AS DOUBLE) AS score
  FROM labelled l LEFT JOIN totals t USING (artist_id)
),
pair_counts AS (
  SELECT p.user_id,
         CAST(count(*) FILTER (WHERE p.score > n.score) AS BIGINT) AS correct,
         CAST(count(*) AS BIGINT) AS total
  FROM scored p JOIN scored n ON p.user_id = n.user_id AND p.positive AND NOT n.positive
  GROUP BY p.user_id
)"""

POPULARITY_PAIR_COUNTS_SQL = _with(PLAYS, ALIASES, CANONICAL, PAIRS) + "\nSELECT user_id, correct, total FROM pair_counts"

POPULARITY_MEAN_AUC_SQL = _with(PLAYS, ALIASES, CANONICAL, PAIRS) + r"""
SELECT avg(CAST(correct AS DOUBLE) / total) AS auc, CAST(count(*) AS BIGINT) AS users FROM pair_counts"""

UNPLAYED_POPULAR_LINES_SQL = _with(PLAYS, ALIASES, CANONICAL) + r"""
, users AS (SELECT DISTINCT user_id FROM canonical)
, played AS (SELECT DISTINCT user_id, artist_id FROM canonical)
, candidates AS (
  SELECT u.user_id, t.artist_id, t.total_plays FROM users u CROSS JOIN totals t
  WHERE NOT EXISTS (SELECT 1 FROM played p WHERE p.user_id = u.user_id AND p.artist_id = t.artist_id)
)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_plays DESC, artist_id) AS r FROM candidates
)
SELECT user_id, CAST(user_id AS VARCHAR) || ' -> ' || string_agg(CAST(artist_id AS VARCHAR), ', ' ORDER BY r) AS line
FROM ranked WHERE r <= 5 GROUP BY user_id"""

TEN_PLAY_SHARE_SQL = _with(PLAYS) + r"""
SELECT CAST(count(*) FILTER (WHERE play_count >= 10) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE play_count >= 10) AS DOUBLE) / nullif(count(*), 0) AS estimate
FROM plays"""

ARTIST_NAME_CONFLICTS_SQL = _with(NAMES) + r"""
SELECT artist_id, CAST(count(*) AS BIGINT) AS n_lines, list_sort(list(name)) AS names
FROM names GROUP BY artist_id HAVING count(*) > 1"""

ALIAS_CHAINS_SQL = "WITH RECURSIVE " + ALIASES.strip() + r""",
walk(alias_id, cur, hops) AS (
  SELECT alias_id, canonical_id, 1 FROM aliases
  UNION ALL
  SELECT w.alias_id, a.canonical_id, w.hops + 1
  FROM walk w JOIN aliases a ON w.cur = a.alias_id
  WHERE w.hops <= (SELECT count(*) FROM aliases)
),
ends AS (SELECT alias_id, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY alias_id)
SELECT a.alias_id, a.canonical_id,
       CASE WHEN e.cur IN (SELECT alias_id FROM aliases) THEN NULL ELSE e.cur END AS final_id,
       CASE WHEN e.cur IN (SELECT alias_id FROM aliases) THEN NULL ELSE CAST(e.hops AS INTEGER) END AS hops,
       e.cur IN (SELECT alias_id FROM aliases) AS cyclic
FROM aliases a JOIN ends e USING (alias_id)"""
