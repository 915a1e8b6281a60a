"""Expected-result SQL (DuckDB dialect) for the exact cover-type reports over ``cover_lines``."""

ROWS = r"""
vals AS (
  SELECT line_no, list_transform(string_split(line, ','), lambda x: CAST(x AS DOUBLE)) AS v FROM cover_lines
),
rows AS (
  SELECT line_no, list_slice(v, 1, 54) AS features, v[55] - 1 AS label FROM vals
),
banded AS (
  SELECT label, CAST(least(greatest(floor((features[1] - 2350) / 250), 0), 6) AS DOUBLE) AS prediction FROM rows
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


PARSED_COVER_ROWS_SQL = _with(ROWS) + "\nSELECT line_no, features, label FROM rows"

COLLAPSED_COVER_ROWS_SQL = _with(ROWS) + r"""
SELECT line_no,
       list_concat(list_slice(features, 1, 10),
                   [CAST(coalesce(list_position(list_slice(features, 11, 14), 1.0), 0) - 1 AS DOUBLE),
                    CAST(coalesce(list_position(list_slice(features, 15, 54), 1.0), 0) - 1 AS DOUBLE)]) AS features,
       label
FROM rows"""

ELEVATION_BAND_CONFUSION_SQL = _with(ROWS) + r"""
SELECT label, prediction, CAST(count(*) AS BIGINT) AS n FROM banded GROUP BY label, prediction"""

ELEVATION_BAND_ACCURACY_SQL = _with(ROWS) + r"""
SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy, CAST(count(*) AS BIGINT) AS n FROM banded"""

ELEVATION_BAND_PRECISION_RECALL_SQL = _with(ROWS) + r"""
, classes AS (SELECT CAST(range AS DOUBLE) AS label FROM range(0, 7))
SELECT c.label,
       coalesce(CAST((SELECT count(*) FROM banded b WHERE b.label = c.label AND b.prediction = c.label) AS DOUBLE)
                / nullif((SELECT count(*) FROM banded b WHERE b.prediction = c.label), 0), 0.0) AS precision,
       coalesce(CAST((SELECT count(*) FROM banded b WHERE b.label = c.label AND b.prediction = c.label) AS DOUBLE)
                / nullif((SELECT count(*) FROM banded b WHERE b.label = c.label), 0), 0.0) AS recall
FROM classes c"""

COVER_CLASS_PRIORS_SQL = _with(ROWS) + r"""
SELECT label, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS prior FROM rows GROUP BY label"""

LINE_NUMBER_SPLIT_GUESS_ACCURACY_SQL = _with(ROWS) + r"""
, tr AS (SELECT label, count(*) / sum(count(*)) OVER () AS p FROM rows WHERE line_no % 10 < 8 GROUP BY label)
, va AS (SELECT label, count(*) / sum(count(*)) OVER () AS p FROM rows WHERE line_no % 10 = 8 GROUP BY label)
SELECT coalesce(sum(tr.p * va.p), 0.0) AS accuracy FROM tr JOIN va USING (label)"""
