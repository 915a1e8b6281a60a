"""Column expressions shared by the jobs; all run inside the JVM."""

from saffron.functions.text import (
    char_bigrams,
    hash_bucket,
    jvm_split,
    string_hash,
    strict_int,
    strip_control,
)

__all__ = [
    "char_bigrams",
    "hash_bucket",
    "jvm_split",
    "string_hash",
    "strict_int",
    "strip_control",
]
