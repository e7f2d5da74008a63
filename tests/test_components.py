"""Connected components: the in-task path and the distributed rounds agree."""

import random

from dendrospark.operators import components
from dendrospark.operators.components import connected_components


def test_rounds_match_local(spark):
    rnd = random.Random(3)
    edges = [(i, i + 1) for i in range(1, 60)] + [(rnd.randint(100, 200), rnd.randint(100, 200)) for _ in range(80)]
    edges = [(g, a, b) for g in (1, 2) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "g long, src long, dst long")
    local = sorted(tuple(r) for r in connected_components(df, ["g"]).collect())
    rounds = sorted(tuple(r) for r in connected_components(df, ["g"], local_limit=5).collect())
    assert local == rounds
    chain = [r for r in local if r[0] == 1 and r[1] <= 60]
    assert all(r[2] == 1 for r in chain)


def test_rounds_end_when_the_links_between_labels_fit_one_task(spark, monkeypatch):
    ids = random.Random(5).sample(range(1000), 60)
    links = spark.createDataFrame([(min(p), max(p)) for p in zip(ids, ids[1:])], "src long, dst long")
    rounds, resolve = [], components.resolve_roots
    monkeypatch.setattr(components, "resolve_roots", lambda *given: rounds.append(1) or resolve(*given))
    found = connected_components(links, local_limit=40).collect()
    assert sorted(tuple(r) for r in found) == [(i, min(ids)) for i in sorted(ids)]
    assert len(rounds) == 1
