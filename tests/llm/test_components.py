"""Connected components, against a plain search."""

import numpy as np
import pytest

from marquee.llm.components import connected_components


@pytest.mark.parametrize("few", [0, 500_000])
def test_every_node_finds_the_smallest_one_it_reaches(spark, few):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(i, i + 1) for i in range(1000, 1060)] + [(7, 7), (1001, 1000)]
    part = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((part[a], part[b]))
        part = {node: low if p == high else p for node, p in part.items()}
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(3), few).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == {node: root for node, root in part.items() if node != root}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), few).count() == 0
