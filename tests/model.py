"""In-memory, record-at-a-time reference implementations of the join and sum operators.

Events are ``(seq, side, key, value)`` tuples.
"""

import random
from collections import Counter

from tests.support import INT_MAX, INT_MIN


def extract_foreign_key(key):
    fields = (key or "").rstrip(":").split(":")
    return fields[1] if len(fields) > 1 else None


def wrap(value):
    return (value - INT_MIN) % 2**32 + INT_MIN


def sort_events(events):
    """Sort events by ``seq``, breaking ties in parent, child, request order."""
    return sorted(events, key=lambda event: (event[0], "RLQ".index(event[1])))


def changelog(events):
    """Return ``(seq, side, key, fk, left, right)`` for each join output and matched request."""
    children, parents, output_rows = {}, {}, []
    for seq, side, key, value in events:
        if side == "L":
            children[key] = value
        elif side == "R":
            parents[key] = value
        affected_keys = [
            child
            for child in children
            if key == (extract_foreign_key(child) if side == "R" else child)
        ]
        output_rows += [
            (
                seq,
                side,
                child,
                extract_foreign_key(child),
                children[child],
                parents[extract_foreign_key(child)],
            )
            for child in affected_keys
            if extract_foreign_key(child) in parents
        ]
    return output_rows


def view(events):
    """Return a multiset of the latest ``(key, fk, left, right)`` row for each child key."""
    return Counter({row[2]: row[2:] for row in changelog(events)}.values())


def apply_running_sums(events):
    """Replace each child event's value with its per-key running sum, wrapping on int32 overflow."""
    totals, result = Counter(), []
    for seq, side, key, value in events:
        if side == "L":
            totals[key] = value = wrap(totals[key] + value)
        result.append((seq, side, key, value))
    return result


def generate_random_events(seed, steps=90, sides="LLR"):
    """Generate sorted events with ``seq`` ties across sides, one hot parent and one hot child."""
    rng = random.Random(seed)

    def generate_key(side):
        parent = rng.choice(["hub"] * 5 + ["p", "q", "only-" + side])
        return parent if side == "R" else f"{rng.choice('aaaabcde')}:{parent}"

    return sort_events(
        (seq, side, generate_key(side), rng.choice([1, 1, 2, -5, INT_MAX, INT_MIN]))
        for seq in range(steps)
        for side in sorted(set(rng.choices(sides, k=2)))
    )
