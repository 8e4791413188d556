"""Packed documents against the tokenizer itself, and the number of sequences against its least."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm.packing import pack_documents, plan_sequences, sequences

FOLDER = os.environ["TOKENIZER_DIR"]


def test_plans_hold_every_piece_and_waste_little():
    luck = random.Random(4)
    for sizes in ([luck.randint(1, 1024) for _ in range(20000)], [luck.randint(1, 90) for _ in range(5000)], [600] * 7):
        plan = plan_sequences(Counter(sizes), 1024)
        assert all(sum(own) <= 1024 for _, own in plan)
        assert sum((Counter({s: times * n for s, n in Counter(own).items()}) for times, own in plan), Counter()) == Counter(sizes)
        least = max(-(-sum(sizes) // 1024), sum(s > 512 for s in sizes))
        assert sum(times for times, _ in plan) <= 1.005 * least


def test_two_pieces_take_the_place_of_a_smaller_one():
    # 6 and 3 leave a gap of 1; two pieces of 2 fill it in place of the 3
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def test_pieces_read_back_as_the_tokenizers_ids(spark):
    luck = random.Random(5)
    word = lambda: "".join(luck.choices("abcdefghijé’字 1'", k=luck.randint(1, 9)))
    texts = [None, "", " ", "<|endoftext|> x", "a" * 3000, "\n\n  \t", *(" ".join(word() for _ in range(luck.choice([2, 30, 200, 900]))) for _ in range(80))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "again", "x", 1), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, task string, number int").repartition(4)
    packed = pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), length=256, keep_ids=True)
    found = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = Counter()
    for name, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 256 + 1
        starts = [0, *range(first, len(ids), 256)]
        for piece, start in enumerate(starts):
            own = ids[start : first if piece == 0 else start + 256]
            want[name, piece, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    places = {}
    for row in found:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length, row.ids))
    for own in places.values():
        own.sort()
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        assert sum(n for _, n, _ in own) <= 256
    joined = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert joined == {name: [i for _, _, ids in own for i in ids] for name, own in places.items()}


def test_empty_table_packs_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
