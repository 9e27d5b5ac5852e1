import random

import numpy as np
import xxhash

from geoledger.llm import simhash
from tests.llm.corpus import frame, prose, rows


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, max_bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if bin(a ^ b).count("1") <= max_bits:
                root[find(a)] = find(b)
    return {v: find(v) for v in values}


def test_groups_match_brute_force(spark):
    data = rows(n=50)
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, data)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in data}
    roots = plain_components(set(prints.values()), 4)
    first = {}
    for i in sorted(prints):
        first.setdefault(roots[prints[i]], i)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", first[roots[p]]) for i, p in prints.items()}


def test_links_complete_for_either_number_of_blocks(spark):
    rng = random.Random(5)
    values = []
    for _ in range(60):
        v = rng.getrandbits(64)
        values.append(v)
        for bits in range(1, 7):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    want = {(a, b) for a in signed for b in signed
            if a < b and bin((a ^ b) & (2 ** 64 - 1)).count("1") <= 4}
    prints = spark.createDataFrame([(v,) for v in set(signed)], "fp long")
    for blocks in (2, 3):
        assert {tuple(r) for r in simhash.links(prints, 4, blocks).collect()} == want


def test_different_texts_stay_under_null_and_repeated_ids(spark):
    rng = random.Random(9)
    texts = [prose(rng, 60) for _ in range(12)]
    data = [(None if i < 6 else 7, t, "en", "s", 1, "r", i) for i, t in enumerate([*texts, texts[8]])]
    kept = simhash.one_per_group(frame(spark, data)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_one_row_stays_per_group(spark):
    data = rows(n=40)
    data += [data[0], data[20], (None, "alone here", "en", "s", 1, "r", 1)]
    kept = simhash.one_per_group(frame(spark, data))
    groups = simhash.near_duplicates(frame(spark, data)).select("component_id").distinct().count()
    assert kept.columns == frame(spark, data).columns
    assert kept.count() == groups
    assert simhash.one_per_group(frame(spark, [])).count() == 0
