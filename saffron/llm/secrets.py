"""Credentials in text: known shapes, and strings that look randomly drawn.

Known shapes are found by pattern.  Beyond those, every run of 20 or more
letters, digits and ``+ / - _`` is put through a battery of randomness tests
against the alphabet of the encoding it seems to use: chi-squared uniformity of
its characters and of its character classes, a runs test and a lag-one serial
correlation.  Their smallest p-value, times their number, is the string's
p-value for "drawn at random".  Ordinary words, names and paths fail badly.

Which p-value is low enough to call a string ordinary follows from all
candidates of about the same length (Benjamini & Hochberg 1995): among the
strings set aside, at most the share ``FALSE_SHARE`` should be random ones.
The rest are reported.  Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with the same start are listed.
KINDS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}", "random": "[A-Za-z0-9+/_-]{20,}"}
KNOWN = ["assign", "access", "hex"]
FALSE_SHARE = 0.05
_SPAN = "struct<start:int,end:int,value:string>"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from narrow to wide: the pattern that a string fits, and the alphabet's character classes.
ENCODINGS = [
    ("^[0-9]+$", [_DIGITS]),
    ("^[0-9a-f]+$", [_DIGITS, "abcdef"]),
    ("^[0-9A-F]+$", [_DIGITS, "ABCDEF"]),
    ("^[A-Z2-7]+$", ["234567", _UPPER]),
    ("^[0-9a-z]+$", [_DIGITS, _LOWER]),
    ("^[0-9A-Z]+$", [_DIGITS, _UPPER]),
    ("^[0-9A-Za-z]+$", [_DIGITS, _LOWER, _UPPER]),
    ("^", [_DIGITS, _LOWER, _UPPER, "+/"]),
]


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by a logistic fit that keeps its order far into the tail."""
    return 1 / (1 + F.exp(F.least(0.07056 * z * z * z + 1.5976 * z, F.lit(600.0))))


def _chi_squared_tail(value: Column, degrees: Column) -> Column:
    """P(X > value), by the Wilson-Hilferty cube root."""
    spread = 2 / (9 * degrees)
    return _upper_tail((F.pow(value / degrees, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def _total(items: Column, value) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda total, item: total + value(item))


def _random_p(token: Column, classes: Column) -> Column:
    """The p-value of "each character drawn at random from the alphabet that the ``classes`` make up"."""
    alphabet = F.array_join(classes, "")
    k, n = F.length(alphabet), F.length(token).cast("double")
    count = lambda letters: n - F.length(F.call_function("translate", token, letters, F.lit("")))
    letters = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    uniform = _total(letters(alphabet), lambda c: F.pow(count(c), F.lit(2.0))) * k / n - n
    expected = lambda c: n * F.length(c) / k
    mixed = _total(classes, lambda c: F.pow(count(c) - expected(c), F.lit(2.0)) / expected(c))
    places = F.transform(letters(token), lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    neighbours = F.zip_with(F.slice(places, 1, F.length(token) - 1), F.slice(places, 2, F.length(token) - 1),
                            lambda a, b: F.struct((a * b).alias("product"), ((a > 0) != (b > 0)).cast("double").alias("turn")))
    tests = [
        _chi_squared_tail(F.greatest(uniform, F.lit(0.0)), k - 1),
        F.when(F.size(classes) > 1, _chi_squared_tail(mixed, F.size(classes) - 1)),
        2 * _upper_tail(F.abs(_total(neighbours, lambda x: x.product)) / ((k * k - 1) / 12) / F.sqrt(n - 1)),
        2 * _upper_tail(F.abs(_total(neighbours, lambda x: x.turn) - (n - 1) / 2) / F.sqrt((n - 1) / 4)),
    ]
    return F.least(F.lit(1.0), F.least(*tests) * len(tests))


def _judged(spans: Column) -> Column:
    """Candidate spans with their randomness p-values and length bands (half octaves)."""
    inferred = lambda s: F.coalesce(*[F.when(s.value.rlike(pattern), F.array(*map(F.lit, parts))) for pattern, parts in ENCODINGS])
    coded = F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), inferred(s).alias("classes"),
                                                  F.translate(s.value, "-_", "+/").alias("token")))
    return F.transform(coded, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), _random_p(s.token, s.classes).alias("p"),
        F.floor(2 * F.log2(F.length(s.token))).cast("int").alias("band")))


def _with_spans(df: DataFrame, text: str, kinds: list[str]) -> DataFrame:
    """``df`` with a column ``__<kind>`` of leftmost non-overlapping matches for each kind, in code points.

    A match starts after all gaps and matches before it, so only texts with a
    match are split at the pattern.
    """
    empty = F.array().cast(f"array<{_SPAN}>")
    hits = df.withColumns({f"__hits_{k}": F.regexp_extract_all(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(KINDS[k]), F.lit(0)) for k in kinds})

    def spans(kind: str) -> Column:
        steps = F.zip_with(F.split(F.col(f"`{text}`"), KINDS[kind], -1), F.col(f"__hits_{kind}"), lambda gap, hit: F.struct(
            F.length(gap).alias("gap"), F.length(hit).alias("size"), hit.alias("value")))

        def add(state: Column, step: Column) -> Column:
            start = state.at + step.gap
            end = start + step["size"]
            span = F.struct(start.alias("start"), end.alias("end"), step.value.alias("value"))
            return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

        found = F.aggregate(F.filter(steps, lambda s: s.value.isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
                            lambda state: state.spans)
        return F.when(F.size(f"__hits_{kind}") > 0, found).otherwise(empty)

    return hits.withColumns({f"__{k}": spans(k) for k in kinds}).drop(*[f"__hits_{k}" for k in kinds])


def ordinary_cutoffs(documents: DataFrame, text: str = "text") -> dict[int, float]:
    """For each length band, the p-value up to which a string counts as ordinary text.

    The largest cutoff at which the expected number of random strings below it
    is at most ``FALSE_SHARE`` of all strings below it, over every candidate of
    every text.  Tenth powers of ten are counted, not single strings.
    """
    judged = (_with_spans(documents.select(text), text, ["random"]).select(F.explode(_judged(F.col("__random"))).alias("c"))
              .groupBy("c.band", F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest("c.p", F.lit(1e-30))))).alias("step")).count())
    band = Window.partitionBy("band")
    below = F.sum("count").over(band.orderBy(F.desc("step")))
    cutoff = F.pow(F.lit(10.0), -F.col("step") / 10)
    rows = (judged.withColumns({"below": below, "all": F.sum("count").over(band), "cutoff": cutoff})
            .filter(F.col("cutoff") * F.col("all") <= FALSE_SHARE * F.col("below")).groupBy("band").agg(F.max("cutoff").alias("cutoff")))
    return {r.band: r.cutoff for r in rows.collect()}  # at most two for each doubling of length


def find_secrets(documents: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``documents`` with an array of ``(start, kind, end)`` spans in code points, ends exclusive, in order.

    Assignments need a value of six characters or more.  Random-looking strings
    are added where they touch no known shape.  Null and empty texts have none.
    An input column called ``name`` is replaced.
    """
    cutoffs = ordinary_cutoffs(documents, text)
    limit = lambda band: F.coalesce(F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair])[band], F.lit(FALSE_SHARE)) if cutoffs else F.lit(FALSE_SHARE)
    found = _with_spans(documents, text, list(KINDS))
    found = found.withColumn("__assign", F.filter("__assign", lambda s: F.length(F.regexp_extract(s.value, ASSIGNMENT, 2)) >= 6))
    ranked = lambda rank: lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"))
    found = found.withColumn("__known", F.concat(*[F.transform(f"__{k}", ranked(i)) for i, k in enumerate(KNOWN)]))
    apart = F.filter("__random", lambda c: ~F.exists("__known", lambda k: (k.start < c.end) & (c.start < k.end)))
    random = F.transform(F.filter(_judged(apart), lambda c: c.p > limit(c.band)), ranked(len(KNOWN)))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("__known", random)), lambda s: F.struct(
        s.start.alias("start"), kinds[s["rank"]].alias("kind"), s.end.alias("end")))
    return found.withColumn(name, spans).drop("__known", *[f"__{k}" for k in KINDS])


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret replaced by ``mask``; overlapping secrets share one."""
    found = find_secrets(documents, text, "__secrets")
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.col(f"`{text}`")

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(whole, state.at + 1, span.start - state.at)
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when(span.start < state.at, state.out).otherwise(F.concat(state.out, between, F.lit(mask))).alias("out"))

    masked = F.aggregate("__secrets", empty, replace, lambda state: F.concat(state.out, F.substring(whole, state.at + 1, F.length(whole))))
    return found.withColumn(text, F.when(F.size("__secrets") > 0, masked).otherwise(whole)).drop("__secrets")
