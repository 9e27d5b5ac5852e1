import random

from geoledger.llm import automata
from tests.llm.corpus import frame, prose, rows


def plain(data, size):
    """Kept words of each document, every window compared with all earlier ones."""
    seen, out = set(), {}
    for i, text in sorted({(r[0], r[1] or "") for r in data}):
        words = text.encode().split()
        gone = set()
        for s in range(len(words) - size + 1):
            w = tuple(words[s:s + size])
            if w in seen:
                gone.update(range(s, s + size))
            seen.add(w)
        out[i, text] = [w for j, w in enumerate(words) if j not in gone]
    return out


def check(spark, data, size=20):
    got = automata.remove_repeated_passages(frame(spark, data), min_words=size).collect()
    assert len(got) == len(data)
    want = plain(data, size)
    by_id = {}
    for (i, text), kept in want.items():
        by_id.setdefault(i, set()).add((len(text.encode().split()), b" ".join(kept).decode()))
    for r in got:
        assert (r.n_words, r.kept_text) in by_id[r.doc_id]
        assert r.n_removed == r.n_words - len(r.kept_text.split(" ") if r.kept_text else [])


def test_matches_all_windows_compared(spark):
    data = rows(n=60)
    data += [data[3], (9, "another text under a used id " * 9, "en", "s", 1, "r", 1)]
    check(spark, data)


def test_few_different_words_and_hot_anchors(spark, monkeypatch):
    """Two-letter texts repeat everywhere, so fragments overlap in every possible way."""
    rng = random.Random(4)
    data = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 80))), "en", "s", 1, "r", 0)
            for i in range(40)]
    check(spark, data, size=7)
    monkeypatch.setattr("geoledger.llm.repeats.HOT_FRAGMENTS", 3)
    check(spark, data, size=7)


def test_matching_statistics():
    automaton = automata.SuffixAutomaton()
    known = ["a b c a b d".split(), "b b a".split()]
    for k in known:
        automaton.add(k)
    text = "a b c a b b a c a b d x b".split()
    inside = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i, len(k) + 1)}
    assert list(automaton.matches(text)) == [
        max(n for n in range(e + 1) if tuple(text[e - n:e]) in inside) for e in range(1, len(text) + 1)]


def test_empty_table(spark):
    assert automata.remove_repeated_passages(frame(spark, [])).count() == 0


def test_layout_of_the_rest_is_kept(spark):
    rng = random.Random(8)
    passage = prose(rng, 30).strip()
    data = [(1, "head\n" + passage + "\nend", "en", "s", 1, "r", 0),
            (2, "new  start\n\n" + passage + "\n\ttail", None, None, 1, "r", 0), (3, None, "en", "s", 1, "r", 0)]
    got = {r.doc_id: r for r in automata.without_repeats(frame(spark, data)).collect()}
    assert (got[1].text, got[2].text, got[3].text) == (data[0][1], "new  start\n\ntail", None)
    assert got[2].n_chars == len(got[2].text)
