"""Mail folders: labelled training messages and the inbox to classify."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAM = "spam"
HAM = "ham"
INBOX = "inbox"


def labeled_messages(mail: DataFrame, positive: str = SPAM, negative: str = HAM) -> DataFrame:
    """``(line_no, folder, line)`` to ``(line_no, text, label)``: positive folder 1.0, negative 0.0.

    Other folders are left out; duplicates are kept and text is unchanged.
    """
    return mail.filter(F.col("folder").isin(positive, negative)).select(
        "line_no",
        F.col("line").alias("text"),
        F.when(F.col("folder") == positive, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def folder_messages(mail: DataFrame, folder: str = INBOX) -> DataFrame:
    """Messages of one folder as ``(line_no, text)``."""
    return mail.filter(F.col("folder") == folder).select("line_no", F.col("line").alias("text"))
