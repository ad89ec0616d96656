from collections import Counter

import pytest

from keyweave.operators.logs import build_left_log
from keyweave.operators.sums import (
    overflow_audit,
    running_parent_totals,
    running_totals,
)
from tests import model
from tests.support import INT_MAX, INT_MIN, collect_multiset, create_updates_df

INCREMENTS = [
    (1, "L", "a", 5),
    (2, "L", "b", INT_MAX),
    (3, "L", "a", -7),
    (4, "L", "b", 1),
]


def test_totals_wrap_at_32_bits(spark):
    totals = running_totals(create_updates_df(spark, INCREMENTS, "L"))
    assert collect_multiset(totals, "seq", "total", "true_total") == Counter(
        [(1, 5, 5), (2, INT_MAX, INT_MAX), (3, -2, -2), (4, INT_MIN, INT_MAX + 1)]
    )


def test_audit_counts_overflows_that_cancel_out(spark):
    audit = overflow_audit(
        create_updates_df(spark, [*INCREMENTS, (5, "L", "b", -1)], "L")
    )
    assert collect_multiset(audit) == Counter(
        [("a", 2, -2, -2, 0, None), ("b", 3, INT_MAX, INT_MAX, 2, 4)]
    )


@pytest.mark.usefixtures("tiny_slices")
def test_parent_totals_match_full_recomputation_after_each_record(spark):
    events = model.generate_random_events(seed=5, sides="L")
    latest_values, expected = {}, Counter()
    for seq, _, key, value in events:
        latest_values[key] = value
        child_values = [
            v
            for k, v in latest_values.items()
            if model.extract_foreign_key(k) == model.extract_foreign_key(key)
        ]
        expected[seq, len(child_values), sum(child_values)] += 1
    totals = running_parent_totals(
        build_left_log(create_updates_df(spark, events, "L"))
    )
    assert collect_multiset(totals, "seq", "child_count", "left_total") == expected
