"""Trees against a walk from node to node; all trees are made up."""

import pytest

from tillroll.operators.trees import ancestors, flatten_tree

NODES = "id long, parent_id long, name string, level string"


def chain(depth, first=0):
    """One root with ``depth - 1`` nodes below each other, and a leaf beside every second one."""
    rows = [(first + k, first + k - 1 if k else None, f"n{k}", f"l{k}") for k in range(depth)]
    return rows + [(first + 100 + k, first + k, f"leaf{k}", "leaf") for k in range(0, depth, 2)]


@pytest.mark.parametrize("depth", [1, 2, 3, 7, 10])
def test_flat_tree_equals_a_walk(spark, depth):
    rows = chain(depth) + [(900, 12345, "its parent is no node", "l0")]
    parent = {i: p for i, p, _, _ in rows}
    got = {r.id: [x.id for x in r.path] for r in flatten_tree(spark.createDataFrame(rows, NODES), "level", ["name"]).collect()}
    for node in parent:
        path = [node]
        while parent.get(path[0]) in parent:
            path.insert(0, parent[path[0]])
        assert got[node] == path
    assert len(got) == len(parent)


def test_loops_are_found_and_named(spark):
    rows = chain(4) + [(50, 52, "a", "x"), (51, 50, "b", "x"), (52, 51, "c", "x"), (53, 52, "below", "x"), (60, 60, "itself", "x")]
    nodes = spark.createDataFrame(rows, NODES)
    pairs, stray = ancestors(nodes)
    assert sorted(r.id for r in stray.collect()) == [50, 51, 52, 53, 60]
    assert pairs.filter("id >= 50 and id < 100").count() == 0 and pairs.filter("id = 3").count() == 4
    with pytest.raises(ValueError, match="node 50 "):
        flatten_tree(nodes, "level", [])
    assert ancestors(nodes.limit(0))[0].count() == 0
