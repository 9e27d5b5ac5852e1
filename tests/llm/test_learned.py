"""Operators that learn: held-out accuracy on made-up texts, exact checks of the inner sums, odd rows."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from geoledger.llm import crf, ranking, scoring
from tests.llm.corpus import frame, prose, rows

LETTERS = {"xx": "abcdef", "yy": "efghij", "zz": "klmnoa"}


def test_preferences_separate_held_out_documents(spark):
    rng = random.Random(1)
    data, labels = [], []
    for i in range(240):
        text = prose(rng, rng.randint(1, 80))
        good = int(rng.random() < 0.8)
        data.append((i, text if good else text.replace(" ", "# ").upper() + " ##", "en", "s", 1, "r", 0))
        labels.append((i, good))
    data += [(1000, None, "en", "s", 1, "r", 0), (1001, "", None, None, 1, "r", 0), data[0]]
    table = spark.createDataFrame(labels + [(None, 1), (2000, None)], "doc_id long, quality int")
    got = ranking.classify(frame(spark, data), table, train=F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(data)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    right = [dict(labels)[r.doc_id] == r.predicted for r in got if r.doc_id < 1000 and r.doc_id % 3 == 0]
    assert np.mean(right) > 0.95
    assert ranking.classify(frame(spark, data), table.limit(0)).count() == len(data)
    assert ranking.classify(frame(spark, []), table).count() == 0


def test_all_labels_set_weights_and_cut(spark):
    """Weights are least in loss over every pair, and as many rows lie below the cut as are labelled bad."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, ranking.FEATURES))
    y = (x[:, 0] + rng.normal(size=60) > 0).astype(int)
    rows = spark.createDataFrame([(int(k), *map(float, r)) for k, r in zip(y, x)], ["y", *ranking.COLUMNS])
    spread = x.std(0)
    w = ranking.fit_preferences(rows)[1:] * spread
    ahead = ((x[y == 1][:, None] - x[y == 0]) / spread).reshape(-1, ranking.FEATURES)
    slope = -(ahead / (1 + np.exp(ahead @ w))[:, None]).mean(0) + 1e-4 * w
    assert np.abs(slope).max() < 1e-3 < np.abs(w).max()

    words = random.Random(8)
    data = [(i, prose(words, words.randint(20, 60)), "en", "s", 1, "r", 0) for i in range(22_000)]
    bad = {i for i in range(22_000) if words.random() < 0.2}
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(22_000)], "doc_id long, quality int")
    assert ranking.classify(frame(spark, data), labels).where("predicted = 0").count() == len(bad)


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(2)
    scores = [rng.normal(size=(n, 3)) for n in (4, 1, 3)]
    moves = rng.normal(size=(3, 3))
    chance, expected = crf.forward_backward(scores, moves)
    want_moves = np.zeros((3, 3))
    for s, p in zip(scores, chance):
        paths = list(itertools.product(range(3), repeat=len(s)))
        weight = np.array([np.exp(sum(s[i, y] for i, y in enumerate(path))
                                  + sum(moves[a, b] for a, b in zip(path, path[1:]))) for path in paths])
        weight /= weight.sum()
        want = np.zeros_like(s)
        for path, w in zip(paths, weight):
            for i, y in enumerate(path):
                want[i, y] += w
            for a, b in zip(path, path[1:]):
                want_moves[a, b] += w
        assert np.allclose(p, want)
    assert np.allclose(expected, want_moves)


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(3)
    data = [(i, prose(rng, rng.randint(3, 60), LETTERS[lang]), lang, "s", 1, "r", 0)
            for i, lang in enumerate(rng.choices(list(LETTERS), k=300))]
    odd = [(1000, None, "xx", "s", 1, "r", 0), (1001, "12 !?", "xx", "s", 1, "r", 0),
           (1002, prose(rng, 30_000, LETTERS["zz"]), None, None, 1, "r", 0)]
    got = {r.doc_id: r for r in crf.predict_languages(frame(spark, data + odd), train=F.col("doc_id") % 3 != 0).collect()}
    right = [got[i].lang_pred == lang for i, _, lang, *_ in data if i % 3 == 0]
    assert np.mean(right) > 0.95
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und", "und", "zz"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in crf.predict_languages(frame(spark, odd), train=F.lit(False)).collect()} == {"und"}


def test_all_letters_of_text_without_spaces_count(spark):
    """Each joined text begins and ends with letters of another language than most of it."""
    rng = random.Random(6)
    data = [(i, prose(rng, 40, LETTERS[lang]), lang, "s", 1, "r", 0)
            for i, lang in enumerate(rng.choices(["xx", "zz"], k=200))]
    joined = ["".join(prose(rng, n, LETTERS[lang]).replace("\n", "").replace(" ", "")
                      for n, lang in ((4, "xx"), (60, "zz"), (4, "xx"))) for _ in range(10)]
    data += [(1000 + i, t, None, "s", 1, "r", 0) for i, t in enumerate(joined)]
    got = {r.doc_id: r.lang_pred for r in crf.predict_languages(frame(spark, data)).collect()}
    assert {got[1000 + i] for i in range(10)} == {"zz"}


def test_words_switch_language_within_a_text():
    rng = random.Random(4)
    model = crf.fit([(prose(rng, 60, LETTERS[lang]), lang) for lang in LETTERS for _ in range(40)])
    words = crf.word_pieces(prose(rng, 25, LETTERS["xx"]) + " " + prose(rng, 25, LETTERS["zz"]))
    chance = crf.forward_backward([model.word_scores(words)], model.moves)[0][0]
    labels = np.array(model.labels)[chance.argmax(1)]
    assert np.mean(labels == ["xx"] * 25 + ["zz"] * 25) > 0.9


def test_usual_order_of_words_scores_higher(spark):
    rng = random.Random(5)
    cycle = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(cycle[(s + i) % 10] for i in range(80)) for s in range(10) for _ in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), 80)) for t in texts[::60]]
    data = [(i, t, "en", "s", 1, "r", 0) for i, t in enumerate([*texts, *shuffled, None, ""])]
    got = {r.doc_id: r for r in scoring.score_documents(frame(spark, data).repartition(2)).collect()}
    usual = [got[i].mean_log_likelihood for i in range(600)]
    assert min(usual) > max(got[i].mean_log_likelihood for i in range(600, 610))
    assert (got[610].n_words, got[610].log_likelihood) == (0, 0.0)
    odd = rows(n=30)
    assert scoring.score_documents(frame(spark, odd)).count() == len(odd)
    assert scoring.score_documents(frame(spark, [])).count() == 0


def test_chances_of_all_words_sum_to_one():
    net = scoring.Network.start()
    ids = np.array([0, 0, 0, 5, 9, 7, 0, 0, 0])
    total = 0.0
    for target in range(scoring.CLASSES * scoring.MEMBERS):
        ids[4] = target
        total += np.exp(net.log_chances(ids, np.array([4]))[0])
    assert abs(total - 1) < 1e-3
