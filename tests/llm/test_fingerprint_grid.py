"""Segment counts of fingerprints: a lower bound, and cells that miss no link however many groups there are."""

from __future__ import annotations

import numpy as np
import pytest

from steerage.llm import simhash


def test_manhattan_distance_is_a_lower_bound():
    a, b = np.random.default_rng(1).integers(0, 1 << 63, (2, 500), dtype=np.uint64)
    b[:250] = a[:250] ^ np.uint64(0b1011)

    def counts(bits):
        return np.array([[(int(x) >> 2 * s & 1) + (int(x) >> 2 * s + 1 & 1) for s in range(32)] for x in bits])

    distance = np.bitwise_count(simhash.segment_counts(a) ^ simhash.segment_counts(b))
    assert (distance == np.abs(counts(a) - counts(b)).sum(axis=1)).all()
    assert (distance <= np.bitwise_count(a ^ b)).all()


def test_groups_grow_with_the_table():
    found = [simhash.agreeing_groups(n, 4) for n in (0, 1_000_000, 10 ** 8, 10 ** 10, 10 ** 30)]
    assert found[:2] == [3, 3] and found == sorted(found) and found[3] > found[2] > 3 and found[4] == 28


@pytest.mark.parametrize("full_cell", [4096, 1, 1 / 64])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, full_cell):
    monkeypatch.setattr(simhash, "FULL_CELL", full_cell)
    draw = np.random.default_rng(2)
    seeds = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    bits = {0, *(int(s) for s in seeds)}
    for s in seeds:
        for flips in (1, 4, 5, 9):
            for place in draw.choice(63, flips, replace=False):
                s = np.uint64(int(s) ^ 1 << int(place))
            bits.add(int(s))
    bits = sorted(bits)

    def groups(links):
        of = list(range(len(bits)))
        for u, v in links:
            low, high = sorted((of[u], of[v]))
            of = [low if x == high else x for x in of]
        return of

    points = spark.createDataFrame(list(enumerate(bits)), "id long, bits long")
    links = [(r.u, r.v) for r in simhash.near_fingerprints(points, 4).collect()]
    assert all((bits[u] ^ bits[v]).bit_count() <= 4 for u, v in links)
    assert groups(links) == groups((u, v) for u in range(len(bits)) for v in range(u)
                                   if (bits[u] ^ bits[v]).bit_count() <= 4)
