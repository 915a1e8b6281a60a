"""A DuckDB expression for the JVM string hash bucket, shared by the expected-result SQL.

Folds ``h = 31 * h + unit`` over the UTF-16 code units of the text modulo
2^32, reads the result as a signed 32-bit integer and takes it modulo the
width, made non-negative.
"""


def string_bucket_sql(text: str, width: int) -> str:
    """DuckDB expression of the hash bucket of the SQL expression ``text``."""
    units = (
        f"flatten(list_transform(list_filter(string_split({text}, ''), lambda ch: ch <> ''), lambda ch: CASE WHEN unicode(ch) < 65536 "
        f"THEN [CAST(unicode(ch) AS BIGINT)] ELSE [CAST(55296 + (unicode(ch) - 65536) // 1024 AS BIGINT), "
        f"CAST(56320 + (unicode(ch) - 65536) % 1024 AS BIGINT)] END))"
    )
    folded = f"list_reduce({units}, lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT))"
    signed = f"(({folded} + 2147483648) % 4294967296 - 2147483648)"
    return f"CAST((({signed}) % {width} + {width}) % {width} AS INTEGER)"
