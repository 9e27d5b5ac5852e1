import hashlib
import random

from pyspark.sql import functions as F

from geoledger.llm import order_minhash
from tests.llm.corpus import frame, prose, rows


def test_edited_texts_and_order_of_documents(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BUCKET_ROWS", 7)
    monkeypatch.setattr(order_minhash, "RANGES", 3)
    data = [r for r in rows() if r[0] != 51]
    got = {r.doc_id: r for r in order_minhash.fingerprints_with_edits(frame(spark, data)).collect()}
    assert len(got) == len(data)
    texts = sorted(((i, t or "") for i, t, *_ in data), reverse=True)
    prints = {}
    for (i, text), (j, following) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.near_next == 1 or r.fingerprint != got[j].fingerprint
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        if edited == text:
            assert r.near_edited == 1


def test_likeness_falls_with_edits_and_reordering(spark):
    rng = random.Random(2)
    words = prose(rng, 400).split()
    edited = [w if rng.random() > 0.05 else "new" for w in words]
    half = words[200:] + words[:200]
    mixed = rng.sample(words, 400)
    table = spark.createDataFrame([(" ".join(words), " ".join(x)) for x in (words, edited, half, mixed)], "a string, b string")
    like = [r[0] for r in table.select(order_minhash.likeness(
        order_minhash.order_minhash(F.col("a")), order_minhash.order_minhash(F.col("b")))).collect()]
    assert like[0] == 1 and 0.5 < like[1] < 1 and like[3] < 0.2 and like[3] < like[2] < 0.9


def test_repeated_words_are_numbered(spark):
    table = spark.createDataFrame([("a b " * 5, "a b " * 50)], "a string, b string")
    a, b = table.select(order_minhash.order_minhash(F.col("a")), order_minhash.order_minhash(F.col("b"))).first()
    assert a != b


def test_empty_and_single_rows(spark):
    assert order_minhash.fingerprints_with_edits(frame(spark, [])).count() == 0
    only = order_minhash.fingerprints_with_edits(frame(spark, [(4, "a b c d e f", None, None, 1, "r", 0)])).first()
    assert only.near_next == 1
    odd = [(None, "x y z", None, None, 1, "r", 0), (3, None, None, None, 1, "r", 0), (3, None, None, None, 1, "r", 0)]
    assert order_minhash.fingerprints_with_edits(frame(spark, odd)).count() == 3


def test_buckets_stay_small_beside_outlying_and_common_ids(spark, monkeypatch):
    """Every row has the same follower as in one sorted list, and no bucket gets most rows."""
    monkeypatch.setattr(order_minhash, "BUCKET_ROWS", 20)
    monkeypatch.setattr(order_minhash, "RANGES", 8)
    ids = [*range(300), 1 << 62, -(1 << 62), *[77] * 300, *[None] * 300]
    docs = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    got = order_minhash._with_next(docs).collect()
    buckets = {}
    for r in sorted(got, key=lambda r: (r.copied, r.place, r.tie, r.text)):
        buckets.setdefault(r.bucket, []).append(r)
    assert max(map(len, buckets.values())) < 100
    follower = {a.text: b.text for rows in buckets.values() for a, b in zip(rows, rows[1:]) if not a.copied}
    whole = sorted((r for r in got if not r.copied), key=lambda r: (r.place, r.tie, r.text))
    assert follower == {a.text: b.text for a, b in zip(whole, whole[1:] + whole[:1])}
    numbers = [r.doc_id for r in whole]
    assert numbers == sorted((i for i in ids if i is not None), reverse=True) + [None] * 300
