"""String expressions with JVM semantics.

The raw files are line-oriented text meant for JVM programs, so tokens,
trimming, integer parsing and term hashing follow the JVM's rules:

- ``String.split`` drops trailing empty tokens but keeps leading and inner
  ones; an empty string gives one empty token.
- ``String.trim`` removes every character of code point 32 or less.
- ``Integer.parseInt`` takes an optional sign and digits only.
- ``String.hashCode`` folds ``h = 31 * h + unit`` over UTF-16 code units.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then decimal digits, nothing else (the JVM integer syntax).
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(c, sep: str = " ") -> Column:
    """Split on one literal separator as the JVM does.

    ``'a  b '`` gives ``['a', '', 'b']``, ``''`` gives ``['']`` and a string
    made only of separators gives ``[]``.  Null stays null.
    """
    c = _col(c)
    quoted = re.escape(sep)
    stripped = F.rtrim(c) if sep == " " else F.regexp_replace(c, rf"(?:{quoted})+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def strip_control(c) -> Column:
    """Remove characters of code point 32 or less (spaces, tabs, CR, ...) from both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def strict_int(c) -> Column:
    """The text as a 32-bit integer when it is a sign and digits in range, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def string_hash(c) -> Column:
    """The JVM ``String.hashCode`` of the text (a signed 32-bit integer).

    Computed by the JVM itself through ``reflect``, so it agrees with the
    JVM on every character, including those outside the Basic Multilingual
    Plane that count as two UTF-16 units.
    """
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), _col(c)).cast("int")


def hash_bucket(c, width: int) -> Column:
    """Term bucket: the string hash modulo ``width``, made non-negative."""
    return F.pmod(string_hash(c), F.lit(width))


def char_bigrams(c) -> Column:
    """Overlapping two-character windows, counted in code points.

    One character gives itself, an empty string gives an empty array.
    """
    c = _col(c)
    n = F.length(c)
    windows = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(c, i, 2))
    return (
        F.when(n == 0, F.array().cast("array<string>"))
        .when(n == 1, F.array(c))
        .otherwise(windows)
    )
