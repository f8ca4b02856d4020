"""Randomized checks against brute-force versions (Hypothesis)."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.model.boosting import best_round
from dockcast.operators.ids import assign_ids

POLL0 = datetime(2026, 3, 22, 0, 0, 0)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.sampled_from([1, 1001, 2001]), st.integers(1, 40)),
        min_size=1,
        max_size=60,
        unique=True,
    ),
    st.integers(0, 10**9),
)
def test_ids_follow_landing_order(spark, rows, start):
    data = [(POLL0 + timedelta(minutes=10 * p), page, pos) for p, page, pos in rows]
    df = spark.createDataFrame(data, "fetched_at timestamp_ntz, first_row int, pos int")
    got = {(r.fetched_at, r.first_row, r.pos): r.id for r in assign_ids(df, start).collect()}
    want = {key: start + k for k, key in enumerate(sorted(data), start=1)}
    assert got == want


def _brute_best(losses, patience):
    """Best round by the definition: scan until `patience` rounds pass
    without a strictly lower loss."""
    best = 1
    for r in range(2, len(losses) + 1):
        if r - best > patience:
            break
        if losses[r - 1] < losses[best - 1]:
            best = r
    return best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(0, 10, allow_nan=False), min_size=1, max_size=50), st.integers(1, 8))
def test_patience_rule_matches_definition(losses, patience):
    assert best_round(losses, patience)[0] == _brute_best(losses, patience)
