"""Expected-result SQL (DuckDB dialect) for the exact reports on the timed play log."""

from saffron.plans.music_sql import ALIASES, NAMES

TIMED_PLAYS = r"""
timed AS (
  SELECT p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, p.play_count, epoch_ms(p.ms) AS played,
         CAST(epoch_ms(p.ms) AS DATE) AS day
  FROM (SELECT CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS artist_id, CAST(f[3] AS INTEGER) AS play_count, CAST(f[4] AS BIGINT) AS ms
        FROM (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM timed_play_lines)) p
  LEFT JOIN aliases a ON p.artist_id = a.alias_id
)"""

_PLAYS = "WITH " + ALIASES + "," + TIMED_PLAYS
_NAMED_PLAYS = _PLAYS + "," + NAMES

#: Exact numbers: the report estimates artists with more than 4,096 listeners.
ARTIST_LISTENERS_28_DAYS_SQL = _PLAYS + r"""
SELECT artist_id, count(DISTINCT CASE WHEN day > last - 28 THEN user_id END) AS listeners,
       count(DISTINCT CASE WHEN day <= last - 28 THEN user_id END) AS previous
FROM timed, (SELECT max(day) AS last FROM timed) WHERE day > last - 56 GROUP BY artist_id"""

ARTIST_DAY_COUNTS_SQL = _PLAYS + r"""
SELECT artist_id, day, count(*) AS records, CAST(sum(play_count) AS BIGINT) AS plays FROM timed GROUP BY ALL"""

DAY_MEASURE_CHECKS_SQL = _NAMED_PLAYS + r""",
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM timed),
sums AS (
  SELECT day, count(*) AS records, count(DISTINCT user_id) AS users, avg(play_count) AS mean_count,
         avg(CASE WHEN artist_id IN (SELECT artist_id FROM names) THEN 0.0 ELSE 1.0 END) AS unnamed
  FROM timed GROUP BY day
),
measured AS (
  SELECT day, unnest(['records', 'users', 'mean_count', 'unnamed']) AS measure,
         unnest([CAST(coalesce(records, 0) AS DOUBLE), CAST(coalesce(users, 0) AS DOUBLE), mean_count, unnamed]) AS value
  FROM days LEFT JOIN sums USING (day)
),
compared AS (
  SELECT *, avg(value) OVER before AS expected, stddev_pop(value) OVER before AS deviation, count(value) OVER before AS n
  FROM measured WINDOW before AS (PARTITION BY measure ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT day, measure, value, expected, deviation,
       CASE WHEN value IS NOT NULL AND n >= 7 THEN abs(value - expected) > 3 * deviation AND abs(value - expected) > 1e-9 END AS is_odd
FROM compared"""

WEEKLY_TOP_100_SQL = _NAMED_PLAYS + r""",
totals AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, artist_id, count(DISTINCT user_id) AS listeners, CAST(sum(play_count) AS BIGINT) AS plays
  FROM timed WHERE play_count > 0 GROUP BY ALL
),
charts AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY listeners DESC, plays DESC, artist_id) AS position
  FROM totals QUALIFY position <= 100
)
SELECT c.week, CAST(c.position AS INTEGER) AS position, c.artist_id, (SELECT arg_min(name, line_no) FROM names n WHERE n.artist_id = c.artist_id) AS name,
       c.listeners, c.plays, CAST(any_value(p.position) FILTER (p.week = c.week - 7) AS INTEGER) AS previous,
       CAST(min(p.position) AS INTEGER) AS peak, CAST(count(*) AS INTEGER) AS weeks
FROM charts c JOIN charts p ON p.artist_id = c.artist_id AND p.week <= c.week
GROUP BY c.week, c.position, c.artist_id, c.listeners, c.plays"""

SESSION_ARTIST_PAIRS_SQL = _PLAYS + r""",
starts AS (
  SELECT *, coalesce(played - lag(played) OVER (PARTITION BY user_id ORDER BY played) > INTERVAL 30 MINUTE, true) AS is_start FROM timed
),
held AS (
  SELECT DISTINCT user_id, session, artist_id
  FROM (SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY user_id ORDER BY played RANGE UNBOUNDED PRECEDING) AS session FROM starts)
),
artists AS (SELECT artist_id, count(*) AS n FROM held GROUP BY artist_id),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, session FROM held)),
pairs AS (
  SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS sessions
  FROM held a JOIN held b ON a.user_id = b.user_id AND a.session = b.session AND a.artist_id < b.artist_id GROUP BY ALL
)
SELECT artist_a, artist_b, sessions, sessions / a.n AS a_to_b, sessions / b.n AS b_to_a,
       CAST(sessions AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN artists a ON a.artist_id = artist_a JOIN artists b ON b.artist_id = artist_b, total
WHERE sessions * 1000 >= total.n"""
