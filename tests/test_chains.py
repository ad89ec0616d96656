from collections import Counter, defaultdict

import pytest

from keyweave.operators.chains import find_chain_roots, aggregate_descendants
from tests.support import INT_MAX, collect_multiset, table

CHAIN = {f"c{depth}": f"c{depth - 1}" for depth in range(1, 18)}
STAR = {f"leaf{index}": "c8" for index in range(30)}
CYCLES = {
    "self": "self",
    "r0": "r1",
    "r1": "r2",
    "r2": "r0",
    "tail": "r0",
    "tip": "tail",
}


def ancestors(parents, child):
    """Return the ancestors from parent to root, or None if the path contains a cycle."""
    path = []
    while child in parents and len(path) <= len(parents):
        child = parents[child]
        path.append(child)
    return None if child in parents else path


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(CHAIN | STAR | CYCLES | {"": "c2"}, id="deep, wide and ringed"),
        pytest.param(CYCLES, id="only rings"),
        pytest.param({"a": "root", "b": "root"}, id="flat"),
    ],
)
def test_roots_and_descendant_totals_match_reference_traversal(spark, parents):
    values = {child: INT_MAX - index for index, child in enumerate(parents)}
    rows = [(child, parent, values[child]) for child, parent in parents.items()]
    edges_df = table(spark, rows, "child_id string, parent_id string, record_value int")
    paths = {child: ancestors(parents, child) for child in parents}

    assert collect_multiset(find_chain_roots(edges_df)) == Counter(
        (child, parents[child], path and path[-1], path and len(path))
        for child, path in paths.items()
    )

    descendant_depths = defaultdict(dict)
    for child, path in paths.items():
        for depth, ancestor in enumerate(path or [], start=1):
            descendant_depths[ancestor][child] = depth
    assert collect_multiset(aggregate_descendants(edges_df)) == Counter(
        (ancestor, len(depths), sum(map(values.get, depths)), max(depths.values()))
        for ancestor, depths in descendant_depths.items()
    )
