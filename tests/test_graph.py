import random
from itertools import pairwise

from stationqc.operators.graph import connected_components
from tests.building import make_df, tuples


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 600)
    chain = nodes[:200]
    star = nodes[200:400]
    random_nodes = nodes[400:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *(rng.sample(random_nodes, 2) for _ in range(110)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    assert tuples(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a int, b int"), "a", "b").count() == 0
