import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

from tests.comparison import assert_same_rows
from txrisk.operators.graph import find_connected_components, smooth_over_neighbours


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    star = [(999, leaf) for leaf in range(500, 560)]
    cycle = [(301, 302), (302, 300), (300, 301), (301, 300), (300, 300)]
    edges = spark.createDataFrame([*pairwise(chain), *star, *cycle], "a long, b long")
    components = (chain, [999, *range(500, 560)], [300, 301, 302])
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(find_connected_components(edges), expected)


def test_smoothing_is_unchanged_by_sharding_high_degree_nodes(spark):
    rng = random.Random(4)
    neighbours = defaultdict(set)
    for _ in range(150):
        left = rng.choice((0, rng.randrange(30)))
        right = rng.choice((0, rng.randrange(30)))
        neighbours[True, left].add((False, right))
        neighbours[False, right].add((True, left))
    initial = {node: rng.random() for node in neighbours}
    values = initial
    for _ in range(3):
        means = {
            node: fmean(values[dst] for dst in neighbours[node]) for node in initial
        }
        values = {node: 0.25 * initial[node] + 0.75 * means[node] for node in initial}

    nodes = [(*node, len(neighbours[node]), initial[node]) for node in initial]
    edges = [(*node, dst) for node in initial for _, dst in neighbours[node]]
    result = smooth_over_neighbours(
        spark.createDataFrame(
            nodes, "side boolean, node long, degree long, own_value double"
        ),
        spark.createDataFrame(edges, "side boolean, node long, neighbour long"),
        steps=3,
        own_weight=0.25,
        edges_per_shard=4,
    )
    expected = [(*node, value) for node, value in values.items()]
    assert_same_rows(result.select("side", "node", "value"), expected)
