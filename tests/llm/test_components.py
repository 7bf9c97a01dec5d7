import random

from aerocast.llm.components import components
from aerocast.llm.scratch import Scratch


class Recorder(Scratch):
    """Notes how many links each written table of links has."""

    def __init__(self, spark):
        super().__init__(spark, "test")
        self.links = []

    def write(self, df, name, compression=None):
        table = super().write(df, name, compression)
        if table.columns == ["a", "b"]:
            self.links.append(table.count())
        return table


def smallest_reachable(links):
    root = {n: n for link in links for n in link}
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_roots_match_brute_force(spark):
    rng = random.Random(8)
    path = rng.sample(range(1000, 2000), 60)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + list(zip(path, path[1:])) + [(i, i + 1) for i in range(3000, 3040)]
    links += [(5000, n) for n in range(4000, 4030)]  # a hub that is larger than all its neighbours
    links = [(a, b) for a, b in links if a != b]
    got = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"), "x")
    assert {r.node: r.root for r in got.collect()} == smallest_reachable(links)


def test_links_within_a_group_are_followed_once(spark):
    scratch = Recorder(spark)
    links = [(a, b) for a in range(40) for b in range(40)]
    got = components(spark.createDataFrame(links, "a long, b long"), scratch, "x").collect()
    assert {tuple(r) for r in got} == {(n, 0) for n in range(40)}
    assert scratch.links == [780, 0]


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test"), "x").count() == 0
