import numpy as np
import pyarrow as pa

from geoledger.llm import scoring
from geoledger.llm.words import split_lists, split_words


def test_every_word_is_learned(spark):
    """Each word has a class of its own, where only a word that was predicted gains."""
    numbers = {b"w%d" % i: i * scoring.MEMBERS + 1 for i in range(50)}
    docs = spark.createDataFrame([(" ".join(w.decode() for w in numbers),)], "text string")
    net = scoring.Network(scoring.train(docs, spark.sparkContext.broadcast(numbers)))
    assert np.all(net.member_bias[:50, 1] > 0)


def test_rare_words_score_by_their_counts(spark):
    """Two words outside the numbered ones have the same ending; one is four times as frequent."""
    usual = " ".join(f"u{i}" for i in range(scoring.FREQUENT + 1))
    data = [*enumerate([usual] * 6), *((10 + i, "once-end" if i == 4 else "often-end") for i in range(5))]
    got = {r.doc_id: r for r in scoring.score_documents(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert abs(got[10].log_likelihood - got[14].log_likelihood - np.log(4)) < 1e-4


def test_rare_words_are_numbered_by_distinct_endings(monkeypatch):
    asked, find = [], scoring.rare_class
    monkeypatch.setattr(scoring, "rare_class", lambda word: asked.append(word) or find(word))
    words = [b"%d-%s" % (i, end) for i in range(200) for end in (b"ing", b"ed.")] + [b"the", b"a"]
    ids, _ = scoring.numbered([words, [], [b"the"]], {b"the": 9})
    assert sorted(asked) == [b"a", b"ed.", b"ing"]
    gap = [0] * scoring.SIDE
    want = [find(w) for w in words[:-2]] + [9, find(b"a")]
    assert ids.tolist() == [*gap, *want, *gap, *gap, 9, *gap, *[0] * scoring.RUN]


def test_words_of_arrow_texts():
    """Arrow's white space and Python's are the same, also at both ends of a text and in parts of an array."""
    texts = [" a b\n\x0bc ", "", None, " ", "x\x1cy\xa0z\x85 é", "\t"]
    for at in range(3):
        assert split_lists(pa.array(texts)[at:]).to_pylist() == [split_words(t) for t in texts[at:]]


def test_slope_is_that_of_the_log_chances():
    """Over two texts, one of them longer than a run, and for values of every kind."""
    numbers = {b"w%d" % i: 1 + 70 * i for i in range(40)}
    ids, runs = scoring.numbered([[b"w%d" % (i * i % 40) for i in range(n)] for n in (45, 3)], numbers)
    net, slope = scoring.Network.start(), scoring.Network.zeros()
    rng = np.random.default_rng(1)
    for weights in (net.classes, net.members):
        weights[:] = rng.normal(0, 0.3, weights.shape)
    net.slope(ids, runs, slope)
    for name, at in (("words", (71, 3)), ("sides", (4, 2)), ("bias", 5), ("classes", (1, 24)), ("members", (1, 7, 2))):
        values, sums = getattr(net, name), []
        for change in (0.01, -0.02):
            values[at] += change
            sums.append(net.log_chances(ids, np.flatnonzero(ids)).sum())
        assert abs((sums[1] - sums[0]) / 0.02 - getattr(slope, name)[at]) < 0.02


def test_rare_words_are_counted_under_their_class(spark):
    docs = spark.createDataFrame([("é a ab abc xabc a",), (None,), ("a",)], "text string")
    found = {bytes(r.word): (r.ending, r.n) for r in scoring.count_words(docs).collect()}
    assert found == {w.encode(): (scoring.rare_class(w.encode()), n) for w, n in {"é": 1, "a": 3, "ab": 1, "abc": 1, "xabc": 1}.items()}
