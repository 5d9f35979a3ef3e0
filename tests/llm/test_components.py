"""Connected components on small made-up graphs."""

import random

from stockroom.llm import components


def plain_components(links):
    lowest = {i: i for link in links for i in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(lowest[a], lowest[b])
            changed |= lowest[a] != lowest[b]
            lowest[a] = lowest[b] = least
    return lowest


def test_components_of_chains_stars_and_loops(spark, monkeypatch):
    written = []
    materialize = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: written.append(df) or materialize(df, name))
    draw = random.Random(3)
    chain = list(range(100, 140))
    draw.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(7, i) for i in range(20, 40)], (50, 51), (51, 50), (51, 52), (52, 50)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_components(links).items())
    # A round reads its links four times at most, so its plan stays short.
    rounds = [df._jdf.queryExecution().analyzed().toString().count("Relation [") for df in written[1:]]
    assert rounds and max(rounds) <= 4


def test_components_of_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
    assert components.connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).collect() == []
