"""Parsers of the music-listening inputs: the play log, artist names and aliases.

The play log is trusted data, so any damage fails the job.  Name lines come
from a scraped catalogue and are parsed leniently.  Alias lines are strict
except for lines with an empty first field, which are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.functions.text import strict_int, strip_control
from saffron.sources.tables import require

PLAY_FIELDS = {"user_id": "int", "artist_id": "int", "play_count": "int"}
TIMED_PLAY_FIELDS = PLAY_FIELDS | {"played_ms": "bigint"}


def parse_plays(lines: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """``(line_no, line)`` play lines to ``(line_no, user_id, artist_id, play_count)``.

    Trailing spaces are dropped, then the line must be exactly one integer per
    entry of ``fields`` (name to type), separated by single spaces.  Any other
    line fails the whole job.  Every line gives one row: repeated lines,
    repeated pairs and zero counts are kept.
    """
    fields = fields or PLAY_FIELDS
    body = F.rtrim(F.col("line"))
    parts = F.split(body, " ", len(fields))
    shape = "^" + " ".join(["[+-]?[0-9]+"] * len(fields)) + r"\z"
    parsed = F.struct(body.rlike(shape).alias("_shape"),
                      *[F.get(parts, F.lit(i)).try_cast(kind).alias(name) for i, (name, kind) in enumerate(fields.items())])
    # Parsed inside a one-row generator: the validity filter below cannot be
    # pushed under it, so each line is split and cast once, not once for the
    # check and again for the output.
    staged = lines.select("line_no", F.inline(F.array(parsed)))
    ok = F.col("_shape")
    for name in fields:
        ok = ok & F.col(name).isNotNull()
    checked = require(staged, ok, F.concat(F.lit("malformed play line "), F.col("line_no").cast("string")))
    return checked.select("line_no", *fields)


def parse_artist_names(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` name lines to ``(line_no, artist_id, name)``, leniently.

    The line splits at its first tab.  Lines with no tab, or whose id part is
    not a 32-bit integer, are dropped.  The name is trimmed of code points 32
    and below at both ends; inner tabs stay and an empty name is kept.  An id
    on several lines gives several rows.
    """
    tab = F.instr(F.col("line"), "\t")
    id_part = F.substring_index(F.col("line"), "\t", 1)
    rest = F.expr("substr(line, instr(line, '\t') + 1)")
    parsed = lines.select(
        "line_no",
        tab.alias("_tab"),
        strict_int(id_part).alias("artist_id"),
        strip_control(rest).alias("name"),
    )
    return parsed.filter((F.col("_tab") > 0) & F.col("artist_id").isNotNull()).select(
        "line_no", "artist_id", "name"
    )


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """Alias lines to ``(line_no, alias_id, canonical_id)``, one row per kept line.

    Fields are tab-separated.  A line whose first field is empty (a blank
    line too) is skipped; fields after the second are ignored; otherwise both
    fields must be 32-bit integers or the job fails.
    """
    fields = F.split(F.col("line"), "\t")
    first = fields.getItem(0)
    second = F.get(fields, 1)
    kept = lines.select(
        "line_no",
        first.alias("_first"),
        strict_int(first).alias("alias_id"),
        strict_int(second).alias("canonical_id"),
    ).filter(F.col("_first") != "")
    ok = F.col("alias_id").isNotNull() & F.col("canonical_id").isNotNull()
    checked = require(kept, ok, F.concat(F.lit("malformed alias line "), F.col("line_no").cast("string")))
    return checked.select("line_no", "alias_id", "canonical_id")


def parse_aliases(lines: DataFrame) -> DataFrame:
    """One canonical target per alias id: the kept line with the largest line_no wins.

    Chains are not followed; the target is the field as written.
    """
    return (
        parse_alias_lines(lines)
        .groupBy("alias_id")
        .agg(F.max_by("canonical_id", "line_no").alias("canonical_id"))
    )
