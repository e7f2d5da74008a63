"""Spanning forests and their merges in one task: the right edges, with little memory for each."""

import tracemalloc

import numpy as np

from dendrospark.operators import kernels


def test_edges_join_clusters_as_if_taken_one_at_a_time():
    random = np.random.default_rng(5)
    for _ in range(200):
        n, m = random.integers(1, 30), random.integers(0, 60)
        a, b = random.integers(0, n, m), random.integers(0, n, m)
        label, expected = np.arange(n), []
        for i in range(m):
            if label[a[i]] != label[b[i]]:
                expected.append(i)
                label[label == label[a[i]]] = label[b[i]]
        edges, cluster = kernels.joining_edges(a, b, n)
        assert edges.tolist() == expected
        assert ((cluster[:, None] == cluster) == (label[:, None] == label)).all()


def test_numbering_merges_takes_few_bytes_an_edge():
    random, m = np.random.default_rng(6), 50_000
    src, dist = random.integers(0, m, m), random.random(m)
    dst = src + random.integers(1, 1000, m)
    tracemalloc.start()
    kernels.kruskal_merges(src, dst, dist, 10**9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * m
