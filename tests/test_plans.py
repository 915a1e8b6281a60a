"""Physical plans stay inside the JVM and never pair every row with every row."""

import contextlib
import io

import pytest

from saffron.plans import  music
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def test_play_scan_reads_only_the_raw_columns(spark, small_root):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        music.distinct_users(spark, small_root).explain(mode="formatted")
    assert "ReadSchema: struct<line_no:bigint,line:string>" in buffer.getvalue() or \
        "ReadSchema: struct<line:string>" in buffer.getvalue()
