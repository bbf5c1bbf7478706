"""Property: the history depends only on the set of changes, not their order or repeats."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from wardflow.operators.history import END, START, scd2_history

change = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["A", "B", None]),
                   st.integers(1, 6), st.integers(1, 3), st.sampled_from(["x", "y"]))


def history_rows(spark, rows, tracked=None):
    df = spark.createDataFrame(
        # The record text carries the content, as a landed record does.
        [(k, v, dt.datetime(2024, 3, s), dt.datetime(2024, 4, m), f"{v}|{r}")
         for k, v, s, m, r in rows],
        "k string, v string, updated_at timestamp, _modified_at timestamp, _record string")
    return sorted(((r.k, r.v, r[START], r[END]) for r in scd2_history(df, "k", tracked=tracked)
                   .collect()), key=str)


@settings(max_examples=10, deadline=None)
@given(st.lists(change, min_size=1, max_size=8), st.randoms(use_true_random=False))
def test_history_ignores_order_and_repeats(spark, rows, rng):
    shuffled = rows + rows[: len(rows) // 2]
    rng.shuffle(shuffled)
    for tracked in (None, ["v"]):
        expected = history_rows(spark, rows, tracked)
        assert history_rows(spark, shuffled, tracked) == expected
        by_key = {}
        for k, _, start, end in expected:
            by_key.setdefault(k, []).append((start, end))
        for spans in by_key.values():
            spans.sort()
            assert sum(end is None for _, end in spans) == 1
            assert all(spans[i][1] == spans[i + 1][0] for i in range(len(spans) - 1))
