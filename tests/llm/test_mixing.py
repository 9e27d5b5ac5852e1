import random

import pytest

from geoledger.llm import mixing
from tests.llm.corpus import frame, rows


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Cut what exceeds the cap and hand it on by weight, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    w = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while left > 1e-9 and free:
        unit, used = left / sum(w[s] for s in free), 0.0
        for s in list(free):
            add = min(unit * w[s], most * sizes[s] - target[s])
            target[s] += add
            used += add
            if target[s] >= most * sizes[s] - 1e-9:
                free.remove(s)
        left -= used
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    sources = ["a", "b", "c", "d", None]
    data = [(i, "w " * rng.randint(0, 60), "en", sources[min(4, int(rng.expovariate(0.8)))], 1, "r", 0)
            for i in range(6000)]
    got = mixing.mix(frame(spark, data)).collect()
    again = mixing.mix(frame(spark, data[::-1]).repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert r.taken % max(r["size"], 1) == 0 and r.taken <= 2 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 60


def test_rows_under_null_and_repeated_ids_are_taken_each_on_its_own(spark):
    data = [(None if i % 2 else 7, f"text{i} " * 9, "en", "s", 1, "r", i) for i in range(20)]
    got = mixing.mixed(frame(spark, data), share=2.0).collect()
    assert sorted(r.text for r in got) == sorted(2 * [t for _, t, *_ in data])


def test_odd_rows(spark):
    data = rows()
    data += [data[3], (None, "a b", "en", "s1", 1, "r", 1)]
    assert mixing.mix(frame(spark, data)).count() == len(data)
    assert mixing.mix(frame(spark, [])).count() == 0
