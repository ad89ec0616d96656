"""Row validation rules, enforced by either dropping invalid rows or failing the job."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    format_string,
    struct,
    to_json,
    when,
)

# Maps each failure reason to the condition that a valid row must satisfy.
Rules = Mapping[str, Column]


def passes_rules(rules: Rules) -> Column:
    """Return a predicate for rows that satisfy all rules."""
    return reduce(operator.and_, rules.values())


def first_failure_reason(rules: Rules) -> Column:
    """Return the reason for the first rule a row fails, or null if the row is valid."""
    return coalesce(*(when(~condition, reason) for reason, condition in rules.items()))


def enforce_rules(
    rows: DataFrame, rules: Rules, id_cols: Sequence[str], strict: bool
) -> DataFrame:
    """Drop invalid rows or, if ``strict``, fail with the reason and the row's ``id_cols``."""
    if not strict:
        return rows.filter(passes_rules(rules))
    row_id = to_json(struct(*id_cols))
    message = format_string("bad record (%s): %s", first_failure_reason(rules), row_id)
    return rows.filter(assert_true(passes_rules(rules), message).isNull())
