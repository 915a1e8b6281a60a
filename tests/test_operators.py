"""Small relational operators and the file-based JSON reader."""

from saffron.operators import relational


def test_sql_over_view_and_search(spark):
    df = spark.createDataFrame([(1, "lemon chicken"), (2, "Chicken pie"), (3, None)], "k int, name string")
    found = relational.search_names(df, "name", "%chicken%").collect()
    assert [r["k"] for r in found] == [1]
    out = relational.sql_over_view(df, "dishes", "SELECT count(*) AS n FROM dishes WHERE name IS NOT NULL").first()
    assert out["n"] == 2


def test_union_examples_tags_parts(spark):
    a = spark.createDataFrame([("x",)], "text string")
    b = spark.createDataFrame([("y",), ("y",)], "text string")
    out = relational.union_examples([a, b], [1.0, 0.0]).collect()
    assert sorted((r["text"], r["label"]) for r in out) == [("x", 1.0), ("y", 0.0), ("y", 0.0)]


def test_aliases_are_replaced_one_hop_without_merging(spark):
    plays = spark.createDataFrame([(i, 7, i, 1) for i in (1, 2, 3, 4)],
                                  "line_no long, user_id int, artist_id int, play_count int")
    aliases = spark.createDataFrame([(1, 2), (2, 3)], "alias_id int, canonical_id int")
    out = relational.canonicalize_ids(plays, aliases).orderBy("line_no").collect()
    assert [r["artist_id"] for r in out] == [2, 3, 3, 4]
    assert out[0].asDict().keys() == {"line_no", "user_id", "artist_id", "play_count"}


def test_one_hot_blocks_collapse_to_first_set_flag(spark):
    from saffron.operators.features import collapse_one_hot

    rows = [(0, [5.0, 0.0, 0.0, 1.0, 0.0]), (1, [6.0, 0.0, 1.0, 1.0, 0.0]), (2, [7.0, 0.0, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "line_no long, features array<double>")
    out = collapse_one_hot(df, keep=1, blocks=((1, 4),)).orderBy("line_no").collect()
    assert [r["features"] for r in out] == [[5.0, 2.0], [6.0, 1.0], [7.0, -1.0]]
