import random
from itertools import groupby
from operator import itemgetter

import numpy as np

from geoledger.llm import induced
from geoledger.llm.repeats import Units, keyed, repeated_windows
from tests.llm.corpus import frame, rows


def test_suffixes_in_order_also_from_disk():
    rng = random.Random(1)
    for letters, n in ((2, 60), (3, 400), (200, 300), (1, 50), (4, 1)):
        data = [rng.randint(1, letters) for _ in range(n)] + [0]
        for memory_rows in (0, 10 ** 6):
            got = np.concatenate(list(induced.sorted_suffixes(np.array(data), memory_rows))).tolist()
            assert got == sorted(range(n + 1), key=lambda i: data[i:])


def plain(data, size):
    seen, out = set(), {}
    for i, text in sorted({(r[0], r[1] or "") for r in data}):
        b = text.encode()
        gone = [False] * len(b)
        for s in range(len(b) - size + 1):
            if b[s:s + size] in seen:
                gone[s:s + size] = [True] * size
            seen.add(b[s:s + size])
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out.setdefault(i, set()).add((len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return out


def check(spark, data, size):
    got = induced.remove_repeated_bytes(frame(spark, data), min_bytes=size).collect()
    want = plain(data, size)
    assert len(got) == len(data)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) in want[r.doc_id]


def test_matches_all_strings_compared(spark):
    data = rows(n=50)
    data += [data[3], (9, "another text under a used id " * 9, "en", "s", 1, "r", 1)]
    check(spark, data, 100)


def test_few_letters_and_common_anchors(spark, monkeypatch):
    """Texts of two letters repeat everywhere, so fragments overlap in every possible way."""
    rng = random.Random(6)
    data = [(i, "".join(rng.choice("ab") for _ in range(rng.randint(0, 150))), "en", "s", 1, "r", 0)
            for i in range(40)]
    check(spark, data, 12)
    monkeypatch.setattr("geoledger.llm.repeats.HOT_FRAGMENTS", 3)
    check(spark, data, 12)


def test_no_task_gets_all_copies_of_a_common_passage(spark, monkeypatch):
    """The passage ends differently in each text, so its last anchor lies in many different fragments."""
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    passage = "".join(rng.choice(letters) for _ in range(60))
    data = [(i, passage + "".join(rng.choice(letters) for _ in range(30)), "en", "s", 1, "r", 0) for i in range(40)]
    monkeypatch.setattr("geoledger.llm.repeats.HOT_FRAGMENTS", 5)

    def search(fragments, units):
        for anchor, members in groupby(fragments, key=itemgetter(0)):
            assert len(list(members)) <= 5
        yield from ()
    units = Units(20, 6, bytewise=True)
    found = repeated_windows(keyed(frame(spark, data), "doc_id", "text"), units, "bigint", search).collect()
    assert {r.doc_id for r in found} == set(range(1, 40))
    check(spark, data, 20)


def test_empty_table(spark):
    assert induced.remove_repeated_bytes(frame(spark, [])).count() == 0
