"""Token ids against the tokenizer's own, exact round trips, and damaged files."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kandela.llm.jobs import tokenizer_file
from kandela.llm.token_records import DamagedRecord, PieceEncoder, frame, read_token_records, unframe, write_token_records


def test_pieces_encode_like_whole_texts():
    encoder, tokenizer = PieceEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(1)
    for letters in (list(" \n\t  \x1c\x85\xa0 abZ'sç1٣,.!|") + ["<|endoftext|>", "'ll", "  ", "é"], list(" \nabZ1.,!|é") + ["ab", "Zb"]):
        for _ in range(10_000):
            text = "".join(rng.choice(letters) for _ in range(rng.randrange(14)))
            assert np.frombuffer(encoder.encode([text])[0], "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_in_order(spark, tmp_path):
    texts = {i: text for i, text in enumerate(["A first text.", None, "", "long " * 40_000, "été\n\n", "A first text."])}
    rows = [(i, text, 0) for i, text in texts.items()]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([*rows, (2, "", 0)], "doc_id long, text string, start int").repartition(5)
    write_token_records(docs, f"file://{tmp_path}/records", tokenizer_file())
    got = sorted(read_token_records(spark, f"file://{tmp_path}/records").collect(), key=lambda row: row.start)
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    assert [row.doc_id for row in got] == [0, 1, 2, 2, 3, 4, 5]
    for row in got:
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)


def test_empty_table(spark, tmp_path):
    write_token_records(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "records"), tokenizer_file())
    assert read_token_records(spark, str(tmp_path / "records")).count() == 0


def test_damage_is_noticed():
    record = frame(b"some payload")
    assert unframe(record) == b"some payload"
    for place in range(len(record)):
        damaged = bytearray(record)
        damaged[place] ^= 1  # deliberately corrupted for the test
        with pytest.raises(DamagedRecord):
            unframe(bytes(damaged))
    assert os.path.basename(tokenizer_file()) == "byte_bpe_50k.json"
