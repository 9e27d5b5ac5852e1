"""Embedding near-duplicates against every pair compared."""

from collections import defaultdict

import numpy as np
import pytest

from geoledger.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, node long, cell string, copies int"


def plain(rows, threshold=0.98):
    """All cosines within a label, and groups by repeated minima."""
    groups, out = defaultdict(list), []
    for vec_id, vector, label, *_ in rows:
        if label is None or not vector or None in vector or not np.isfinite(vector).all() or not any(vector):
            out.append((vec_id, 0, vec_id, True))
        else:
            groups[label, len(vector)].append((vec_id, vector))
    for members in groups.values():
        ids = np.array([i for i, _ in members])
        x = np.array([v for _, v in members], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, True)
        least = ids
        while True:
            new = np.array([least[row].min() for row in linked])
            if (new == least).all():
                break
            least = new
        out += [(int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), least)]
    return sorted(out)


def made_up(seed, n=900, width=24):
    """Random vectors with chains and dense groups of near copies, and unusable ones."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width))
    for i in range(1, n // 3):
        x[i] = x[i - 1 if i % 40 else i] + rng.normal(size=width) * 0.08
    x[n // 2:n // 2 + 120] = x[n // 2] + rng.normal(size=(120, width)) * 0.05
    rows = [[i * 7 % n, v.tolist(), int(i % 400 > 350), 1, "c", 2] for i, v in enumerate(x)]
    rows += [[2000 + i, rows[5][1], 0, 1, "c", 2] for i in range(60)]
    bad = [None, [], [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width, [1.0, 2.0], [2.0, 4.0]]
    rows += [[3000 + i, v, 0, 1, "c", 2] for i, v in enumerate(bad)] + [[3100, rows[5][1], None, 1, "c", 2]]
    return rows + [list(rows[7])]


@pytest.mark.parametrize("cell_rows, block_rows", [(4096, 8192), (100, 8192), (150, 60)])
def test_equals_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    data = made_up(3)
    found = embeddings.near_duplicates(spark.createDataFrame(data, SCHEMA), block_rows=block_rows)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    found, right = sorted(map(tuple, found.collect())), plain(data)
    if cell_rows == 4096:
        assert found == right
    else:
        assert len(found) == len(right)
        assert sum(r[1] for r in right) >= sum(r[1] for r in found) >= 0.98 * sum(r[1] for r in right)


def test_recall_at_the_threshold(spark, monkeypatch):
    """Pairs of cosine just above the threshold are the hardest to keep together."""
    monkeypatch.setattr(embeddings, "CELL_ROWS", 100)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    pairs = np.concatenate([x, 0.981 * x + np.sqrt(1 - 0.981 ** 2) * side])
    found = embeddings.near_duplicates(spark.createDataFrame([(i, v.tolist(), 1, 1, "c", 2) for i, v in enumerate(pairs)], SCHEMA))
    assert found.where("n_links = 1").count() >= 0.99 * len(pairs)


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    found = embeddings.near_duplicates(spark.createDataFrame([(1, None, 1, 1, "c", 2)], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 1, True)]
