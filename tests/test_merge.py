"""Keyed merges: which row wins, and that the winner never depends on partitioning."""

import itertools

from tidemark.operators.merge import first_per_key, insert_ignore, latest_per_key, upsert, upsert_if_newer

SCHEMA = "k string, seq long, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 5, None), (None, 1, "n"), (None, 2, "m")], SCHEMA
    )
    assert rows(latest_per_key(df, ["k"], ["seq"])) == rows(
        spark.createDataFrame([("a", 3, "y"), ("b", 5, None), (None, 2, "m")], SCHEMA)
    )
    assert rows(first_per_key(df, ["k"], ["seq"])) == rows(
        spark.createDataFrame([("a", 1, "x"), ("b", 5, None), (None, 1, "n")], SCHEMA)
    )


def test_ties_break_on_values_not_on_partitioning(spark):
    data = [("a", 1, "p"), ("a", 1, "q"), ("a", 1, "r")]
    results = set()
    for order in itertools.permutations(data):
        df = spark.createDataFrame(list(order), SCHEMA)
        for n in (1, 3):
            results.add(tuple(rows(latest_per_key(df.repartition(n), ["k"], ["seq"]))))
    assert results == {(("a", 1, "r"),)}


def test_hot_key_is_combined_before_the_shuffle(spark):
    # One key holds most rows: the winner is chosen by a partial aggregate per task.
    df = spark.range(0, 30000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN concat('k', id) ELSE 'hot' END AS k", "id AS seq", "CAST(id AS string) AS v"
    )
    out = latest_per_key(df, ["k"], ["seq"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert out.filter("k = 'hot'").first().seq == 29999


def test_upsert_replaces_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 1, "keep")], SCHEMA)
    batch = spark.createDataFrame([("a", 2, None), ("c", 2, "new")], SCHEMA)
    once = upsert(target, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    want = [("a", 2, None), ("b", 1, "keep"), ("c", 2, "new")]
    assert rows(once) == rows(spark.createDataFrame(want, SCHEMA))
    assert rows(twice) == rows(once)


def test_insert_ignore_never_changes_stored_rows(spark):
    target = spark.createDataFrame([("a", 1, "old")], SCHEMA)
    batch = spark.createDataFrame([("a", 9, "other"), ("b", 9, "new")], SCHEMA)
    out = insert_ignore(target, batch, ["k"])
    assert rows(out) == rows(spark.createDataFrame([("a", 1, "old"), ("b", 9, "new")], SCHEMA))


def test_upsert_if_newer_ignores_order_and_replays(spark):
    b1 = spark.createDataFrame([("a", 1, "v1"), ("b", 4, "w4")], SCHEMA)
    b2 = spark.createDataFrame([("a", 3, "v3"), ("b", 2, "w2")], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    forward = upsert_if_newer(upsert_if_newer(empty, b1, ["k"], "seq"), b2, ["k"], "seq")
    backward = upsert_if_newer(upsert_if_newer(empty, b2, ["k"], "seq"), b1, ["k"], "seq")
    replayed = upsert_if_newer(forward, b1, ["k"], "seq")
    want = rows(spark.createDataFrame([("a", 3, "v3"), ("b", 4, "w4")], SCHEMA))
    assert rows(forward) == rows(backward) == rows(replayed) == want
