"""Sequence files against the tokenizer library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratal.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.read_tokenizer()


def made_up_texts():
    rng = random.Random(3)
    parts = ["ore", "the", "ing", " ", "  ", "\n", "\t", "É", "100", "'s", "漢", "🤷🏽", "\xa0", "\x1c", "\x85", "://", "#", "...", " a", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)] + [None, "", " ", " x ", "ore tin " * 9000, "#" * 5000]


def test_encoding_equals_the_library(tokenizer):
    texts = made_up_texts()
    want = [t.ids for t in Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(b, np.uint32).tolist() for b in token_files.SegmentEncoder(tokenizer).encode(texts)] == want


def test_documents_come_back_in_order(spark, tmp_dir, tokenizer):
    texts = made_up_texts()
    rng = random.Random(4)
    rows = list(zip(rng.sample(range(10 ** 6), len(texts)), texts)) + [(None, "no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    files = token_files.write_token_files(docs, tmp_dir, tokenizer, end_id=2, length=64, file_tokens=5000)
    library = Tokenizer.from_str(tokenizer)
    ids = {row: [*library.encode(row[1] or "", add_special_tokens=False).ids, 2] for row in rows}
    got = sorted(files.collect(), key=lambda r: r.start)
    # All sequences, one after the other, without padding.
    flat, ends = [], []
    for f in got:
        sequences = token_files.SequenceFile(f.path.removeprefix("file:"))
        assert all(not view.flags.owndata for k in range(len(sequences)) for view in sequences[k])
        with pytest.raises(IndexError):
            sequences[len(sequences)]
        for k in range(len(sequences)):
            tokens, mask, last = sequences[k]
            mask, last = (np.unpackbits(bits, bitorder="little").astype(bool) for bits in (mask, last))
            assert len(tokens) == len(mask) == len(last) == 64
            flat += tokens[mask].tolist()
            ends += last[mask].tolist()
    read = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    assert len(got) > 5 and sum(f.documents for f in got) == len(rows) == len(read)
    assert [r.doc_id for r in read] == [None, None, *sorted(i for i, _ in rows if i is not None)]
    by_id = {i: v for (i, _), v in ids.items()}
    for r in read:
        tokens = flat[r.start:r.start + r.n_tokens]
        assert r.doc_id is None or tokens == by_id[r.doc_id]
        assert r.ids_crc32 == zlib.crc32(np.array(tokens, np.uint32).tobytes())
        assert ends[r.start:r.start + r.n_tokens] == [False] * (r.n_tokens - 1) + [True]
    assert read[-1].start + read[-1].n_tokens == len(flat)


def test_an_empty_table_gives_no_files(spark, tmp_dir, tokenizer):
    docs = spark.createDataFrame([], "doc_id string, text string")
    files = token_files.write_token_files(docs, tmp_dir, tokenizer, end_id=2)
    assert files.count() == 0 and token_files.read_documents(files).count() == 0
