"""Parser of forest cover-type lines.

A line is 55 comma-separated numbers: ten measurements, four one-hot
wilderness flags, forty one-hot soil flags and the cover class 1..7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.sources.tables import require

N_FIELDS = 55
N_MEASUREMENTS = 10
N_WILDERNESS = 4
N_SOIL = 40
N_CLASSES = 7


def parse_cover_rows(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` to ``(line_no, features array<double>, label double)``.

    Every field must parse as a double and there must be 55 of them, or the
    job fails.  ``features`` is the first 54 fields, ``label`` the class minus
    one (0..6).  Repeated lines are kept.
    """
    values = F.transform(F.split(F.col("line"), ","), lambda x: x.try_cast("double"))
    # a one-row generator keeps the check from re-running the 55 casts
    parsed = lines.select("line_no", F.explode(F.array(values)).alias("_v"))
    ok = (F.size("_v") == N_FIELDS) & F.forall("_v", lambda x: x.isNotNull())
    checked = require(parsed, ok, F.concat(F.lit("malformed cover line "), F.col("line_no").cast("string")))
    return checked.select(
        "line_no",
        F.slice("_v", 1, N_FIELDS - 1).alias("features"),
        (F.element_at("_v", N_FIELDS) - 1).alias("label"),
    )
