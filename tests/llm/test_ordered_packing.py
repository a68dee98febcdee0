"""Packing that keeps the order of documents; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlens.llm import packing


def test_sequences_follow_the_order_and_hold_every_piece_once(spark):
    rng = random.Random(4)
    rows = [(i % 50, "ab"[i // 400], i % 400, " ".join(["word"] * rng.randint(0, 90)) or None) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, file string, row long, text string").repartition(5)
    placed = packing.pack_in_order(docs, ["file", "row"], capacity=64, range_docs=100).collect()
    plain = packing.token_pieces(docs, packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=64)
    assert sorted(r[:5] for r in placed) == sorted(map(tuple, plain.collect()))
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(sequences) == set(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    # Documents come sixteen times, once in every half-range, and their copies stay that far apart.
    firsts = sorted(r.sequence_id for r in placed if r.doc_id == 7 and r.piece == 0)
    assert len(firsts) == 16 and firsts[-1] > 0.8 * len(sequences) and firsts[0] < 0.2 * len(sequences)
    assert sum(sum(n for _, n in parts) for parts in sequences.values()) > 0.9 * 64 * len(sequences)


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumns({"file": F.lit("a"), "row": F.lit(0)})
    assert packing.pack_in_order(docs, ["file", "row"]).count() == 0
