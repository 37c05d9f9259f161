"""Keyed merges against a brute-force version on random rows, under repartitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.merge import first_per_key, latest_per_key, upsert_if_newer

SCHEMA = "k string, seq long, v string"

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.sampled_from(["x", "y", "z", None])),
    max_size=25,
)


def _order(value):
    # Spark orders NULL first in ascending order.
    return (value is not None, value)


def brute_pick(rows, pick):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    return sorted(
        (pick(group, key=lambda r: (_order(r[1]), _order(r[2]))) for group in by_key.values()), key=repr
    )


def collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_winners_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    assert collect(latest_per_key(df, ["k"], ["seq"])) == brute_pick(rows, max)
    assert collect(first_per_key(df, ["k"], ["seq"])) == brute_pick(rows, min)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=rows_strategy, batch=rows_strategy)
def test_versioned_merge_is_the_latest_of_both(spark, stored, batch):
    target = latest_per_key(spark.createDataFrame(stored, SCHEMA), ["k"], ["seq"])
    merged = upsert_if_newer(target, spark.createDataFrame(batch, SCHEMA), ["k"], "seq")
    assert collect(merged) == brute_pick(stored + batch, max)
