import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from geoledger.llm import packing
from tests.llm.corpus import frame, rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_round_trip_and_layout(spark):
    data = rows()
    data += [data[2], (1001, "ab  cd\n ef gh's  <|endoftext|> x1 ² _a", "en", "s0", 1, "r", 1)]
    pieces = packing.pack(frame(spark, data), PATH, bin_tokens=20_000).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = defaultdict(list)
    for i, text, *_ in data:
        want[i].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    got, fill = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        got[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        fill[p.sequence_id].append((p.offset, p.length))
    for i, docs in want.items():
        parts = sorted(got[i])
        if len(docs) == 1:
            assert sum((ids for _, ids in parts), []) == docs[0]
        else:
            assert sum(len(ids) for _, ids in parts) == sum(map(len, docs))
    for parts in fill.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 1024 or end & (end - 1) == 0


def test_a_text_is_encoded_in_one_call():
    class Counting:
        calls = 0

        def __getattr__(self, name):
            self.calls += 1
            return getattr(packing.vocabulary(PATH), name)
    encoding, text = Counting(), " ".join(f"word{i}," for i in range(300))
    ids = packing.token_ids(encoding, text, 7)
    assert encoding.calls == 1
    assert ids.tolist() == Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids + [7]
    assert packing.token_ids(encoding, None, 7).tolist() == packing.token_ids(encoding, "", 7).tolist() == [7]


def test_windows_keep_to_proportions(spark):
    data = [(i, "word " * (50 + i % 90), "en", "big" if i % 4 else "small", 1, "r", 0) for i in range(800)]
    pieces = packing.pack(frame(spark, data), PATH, chunk=64).collect()
    total, windows = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for p in pieces:
        total[p.source] += p.length
        windows[p.sequence_id][p.source] += p.length
    share = total["small"] / sum(total.values())
    full = [w for w in windows.values() if sum(w.values()) == 1024]
    assert len(full) > 20
    for w in full[:-4]:
        assert abs(w["small"] / 1024 - share) < 0.15


def test_empty_table(spark):
    assert packing.pack(frame(spark, []), PATH).count() == 0
