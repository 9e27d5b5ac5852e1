"""Token alignment against a plain restatement that encodes every text whole."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from geoledger.llm.alignment import align_tokens
from geoledger.llm.perfect_hash import PerfectHash, build
from tests.llm.corpus import frame, rows

NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
# Made-up texts with unusual spacing, controls, special tokens' names and characters one vocabulary respells.
ODD = ["  two  spaces ", "line\n\n next\tword\r\n", " ", "   ", "a", "▁ under", "x ▁", "<s> </s> <|endoftext|> a",
       "tab\t\tend ", "nul\x00 \x1c \x85 x", "café 中文 \U0001f600\U0001f600", "no break 　 wide", "don't  'll '",
       "<0x41> b", "a \n b", "a  b   c    d", "ﬁ ½"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(data):
    """The same result, text by text and token by token."""
    a_path, b_path = paths()
    a_tool = Tokenizer.from_file(a_path)
    a_tool.encode_special_tokens = True
    b_tool = sentencepiece.SentencePieceProcessor(model_file=b_path)
    seen = list(range(33, 127)) + list(range(161, 173)) + list(range(174, 256))
    letters = {chr(b): b for b in seen}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}
    aligned = []
    for doc_id, text in data:
        if not text:
            aligned.append((doc_id, [], [], [], []))
            continue
        a = a_tool.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i)
              else b_tool.id_to_piece(i).replace("▁", " ").encode()) for i in b_tool.encode(text)]
        if b"".join(t for _, t in b) != (" " + text).encode() or b"".join(t for _, t in a) != (" " + text).encode():
            aligned.append((doc_id, [], [], [], []))
            continue
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(t) for _, t in tokens])
            spans.append([(i, e - len(t), e) for (i, t), e in zip(tokens, ends.tolist())])
        links, at = [], 0
        for i, start, end in spans[0]:
            while spans[1][at][2] <= start:
                at += 1
            k = at
            while k < len(spans[1]) and spans[1][k][1] < end:
                links.append((i, spans[1][k][0]))
                k += 1
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [([], []) for _ in common]
        for side in (0, 1):
            g = 0
            for i, _, e in spans[side]:
                groups[g][side].append(str(i))
                g += e == common[g]
        aligned.append((doc_id, spans[0], spans[1], links, groups))
    count = Counter(pair for *_, links, _ in aligned for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [(doc_id, len(a), len(b), len(groups), len(links), ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups),
             sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links)) for doc_id, a, b, links, groups in aligned]


@pytest.mark.parametrize("pairs_per_slice", [1 << 22, 700])
def test_equals_plain_alignment(spark, pairs_per_slice):
    data = rows(n=50, words=40) + [(900 + i, t, None, None, 1, "r", i) for i, t in enumerate(ODD)]
    data += [data[3], (None, "null id", None, None, 1, "r", 0)]
    found = align_tokens(frame(spark, data).repartition(5), *paths(), pairs_per_slice=pairs_per_slice)
    assert found.columns == NAMES
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain([r[:2] for r in data])))


def test_nothing_to_align(spark):
    assert align_tokens(frame(spark, []), *paths()).collect() == []
    found = align_tokens(frame(spark, [(1, None, None, None, 1, "r", 0), (2, "", None, None, 1, "r", 0)]), *paths()).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 0, 0, "", 0, 0), (2, 0, 0, 0, 0, "", 0, 0)]


def test_perfect_hash_gives_every_key_its_own_index():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000)).astype(np.uint64)
    own, foreign = keys[::2], keys[1::2]
    sizes, bits = build(own)
    index = PerfectHash(sizes, bits).index(own)
    assert sorted(index) == list(range(len(own)))
    ordered = np.empty_like(own)
    ordered[index] = own
    table = PerfectHash(sizes, bits, ordered)
    assert (table.index(own) == index).all() and (table.index(foreign) == -1).all()
    assert len(bits) < 3 * len(own)
