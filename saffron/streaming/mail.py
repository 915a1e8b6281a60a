"""Labelling inbox messages as they arrive, with a spam model that an earlier run saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saffron.models import text_classifier as tc
from saffron.plans.mail import save_text_classifier
from saffron.session import fresh_output
from saffron.sources.mail import folder_messages
from saffron.streaming.files import read_stream, start, table_files

MAIL_SCHEMA = "line_no bigint, folder string, line string"


def run_spam_filter(spark: SparkSession, source: str, model: str, out: str, files: str = "*.parquet",
                    files_per_batch: int | None = None, every: str | None = None):
    """Append ``(line_no, probability, prediction)`` of inbox messages in folder ``source`` to ``out/labels``.

    ``model`` is the path of a saved model; without one the job fails.
    Progress is kept in ``out/_progress``, so a restart labels only messages
    that have no label yet.  Runs until caught up, or every ``every``.
    """
    inbox = folder_messages(read_stream(spark, source, files, MAIL_SCHEMA, files_per_batch))
    labels = tc.classify(tc.load_text_classifier(model), inbox).select("line_no", "probability", "prediction")
    writer = labels.writeStream.format("parquet").option("checkpointLocation", f"{out}/_progress")
    return start(writer, every, f"{out}/labels")


def stream_spam_filter(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Save a spam model trained on the labelled folders, then label the inbox as a stream with it."""
    out = out or fresh_output(spark, "spam_stream")
    save_text_classifier(spark, root, f"{out}/model")
    run_spam_filter(spark, root, f"{out}/model", out, table_files("mail_lines"), files_per_batch)
    return spark.read.parquet(f"{out}/labels")
