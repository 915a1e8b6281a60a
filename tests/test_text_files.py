"""Text files become line tables that the jobs can read."""

import os

from saffron.plans import corpus, music
from saffron.sources.text_files import load_text_tables


def test_files_read_in_pieces_keep_their_order(spark, scratch):
    folder, size = f"{scratch}/plays", "spark.sql.files.maxPartitionBytes"
    os.makedirs(folder)
    lines = [f"{i} {i % 7} 1" for i in range(500)]
    with open(f"{folder}/a.txt", "w", newline="") as file:
        file.write("".join(line + ("\r\n", "\n")[i % 2] for i, line in enumerate(lines)))
    with open(f"{folder}/b.txt", "w", newline="") as file:
        file.write("7 7 7\r8 8 8")
    before = spark.conf.get(size)
    spark.conf.set(size, "300")
    try:
        for _ in range(2):  # a rerun replaces the table
            load_text_tables(spark, {"play_lines": folder}, f"{scratch}/tables")
    finally:
        spark.conf.set(size, before)
    table = spark.read.parquet(f"{scratch}/tables/play_lines.parquet").orderBy("line_no").collect()
    assert len({r["line_no"] for r in table}) == len(table) == 502
    got = [r["line"] for r in table]
    assert [x for x in got if x not in ("7 7 7", "8 8 8")] == lines and got.index("7 7 7") < got.index("8 8 8")
    assert music.parsed_plays(spark, f"{scratch}/tables").count() == 502


def test_subfolders_become_a_column(spark, scratch):
    for name, text in (("01", "something\n\n two  words\n"), ("b", "x\ny")):
        os.makedirs(f"{scratch}/notes/file_name={name}")
        with open(f"{scratch}/notes/file_name={name}/part.txt", "w") as file:
            file.write(text)
    load_text_tables(spark, {"corpus_lines": f"{scratch}/notes"}, f"{scratch}/tables", {"corpus_lines": "file_name"})
    table = spark.read.parquet(f"{scratch}/tables/corpus_lines.parquet").orderBy("file_name", "line_no")
    assert [(r["file_name"], r["line"]) for r in table.collect()] == [("01", "something"), ("01", ""), ("01", " two  words"), ("b", "x"), ("b", "y")]
    assert sorted(r["n"] for r in corpus.count_lines(spark, f"{scratch}/tables").collect()) == [2, 3, 5]  # two files and their total
