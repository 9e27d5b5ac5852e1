import re

from geoledger.llm import quality_rules
from tests.llm.corpus import frame, prose, rows

import random


def counts(text):
    """Plain restatement of the counts, window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_restatement(spark):
    data = [r for r in rows() if len(r[1] or "") < 20_000]
    data += [(900, "a b c d e f g h i\n" * 3 + "#x <y>", "en", "s0", 1, "r", 0)]
    got = {r.doc_id: r for r in quality_rules.judge(frame(spark, data)).collect()}
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        r = got[doc_id]
        want = counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_limits_follow_each_source(spark):
    """A source of tables keeps its symbols; the same text is rejected where symbols are unusual."""
    rng = random.Random(3)
    clean = [prose(rng, 60) for _ in range(80)]
    tables = [prose(rng, 60).replace(" ", " | ") for _ in range(40)]
    data = [(i, t, "en", "prose", 1, "r", 0) for i, t in enumerate([*clean, tables[0]])]
    data += [(1000 + i, t, "en", "tables", 1, "r", 0) for i, t in enumerate(tables)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(frame(spark, data)).collect()}
    assert not kept[80]
    assert all(v for k, v in kept.items() if k != 80)


def test_stuttered_texts_go(spark):
    """The stuttered text is made up for the test; no eight words of it come twice."""
    rng = random.Random(5)
    data = [(i, prose(rng, 60), "en", "s", 1, "r", 0) for i in range(60)]
    data.append((60, " ".join(w for w in prose(rng, 30).split() for _ in range(3)), "en", "s", 1, "r", 0))
    got = {r.doc_id: r for r in quality_rules.judge(frame(spark, data)).collect()}
    assert not got[60].base_failed
    assert [i for i, r in got.items() if not r.kept] == [60]


def test_junk_does_not_set_the_limit_of_a_small_source(spark):
    """The texts full of symbols are made up for the test."""
    rng = random.Random(6)
    data = [(i, prose(rng, 60), "en", "large", 1, "r", 0) for i in range(60)]
    data += [(60 + i, prose(rng, 60).replace(" ", " # "), "en", "small", 1, "r", 0) for i in range(3)]
    data += [(63, prose(rng, 60), "en", "small", 1, "r", 0)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(frame(spark, data)).collect()}
    assert [i for i, k in kept.items() if not k] == [60, 61, 62]


def test_limits_change_gradually_with_the_size_of_a_source(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60).replace(" ", " | ") for _ in range(64)]
    data = [(i, prose(rng, 60), "en", "prose", 1, "r", 0) for i in range(400)]
    for n in (8, 29, 30, 64):
        data += [(len(data), t, "en", f"tables {n}", 1, "r", 0) for t in texts[:n]]
    measured = quality_rules.measure(frame(spark, data).selectExpr("struct(doc_id) AS row", "lang", "source", "text"))
    limit = {r.source: r.symbol_share_limit for r in quality_rules.adaptive_limits(measured, 3.0).collect()}
    assert limit["prose"] < limit["tables 8"] < limit["tables 29"] < limit["tables 64"]
    assert abs(limit["tables 30"] - limit["tables 29"]) < 0.1 * (limit["tables 64"] - limit["prose"])


def test_empty_table(spark):
    assert quality_rules.judge(frame(spark, [])).count() == 0
