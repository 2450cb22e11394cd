"""Exact merge-type subword encoding by backtracking, and decoding.

The vocabulary is a sentencepiece model file of merge type with byte fallback.
Instead of replaying merges over a whole text, the encoder walks it from left
to right.  An Aho-Corasick automaton lists the vocabulary pieces that start at
each position, longest first.  A piece may follow the previous one only if
merging their joined text again yields the same two pieces.  When no piece
fits, the position is marked in a bitfield of failed positions and the walk
steps back to the next shorter piece.  The one sequence whose neighbours are all
compatible is what the merges would have produced.

A space is only ever the start of a piece and a character outside the
vocabulary never merges, so texts are cut before spaces and at line feeds, and each
distinct segment is encoded once for as long as the worker remembers it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stratal.llm.common import text_slices

SPACE = "▁"
SEGMENT = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
# Segments and piece pairs that a worker remembers; beyond that it starts afresh.
REMEMBERED = 200_000


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; the default file lies in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceCodec:
    """Encoder and decoder for one vocabulary."""

    _loaded: dict[bytes, PieceCodec] = {}

    @classmethod
    def load(cls, model: bytes) -> PieceCodec:
        """The codec of a model, built once per worker process."""
        if model not in cls._loaded:
            cls._loaded = {model: cls(model)}
        return cls._loaded[model]

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        self.byte_id = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.byte_id.items()}
        special = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or i in byte_of}
        self.pieces = {i: vocabulary.id_to_piece(i) for i in ids if i not in special}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.score = {piece: vocabulary.get_score(i) for i, piece in self.pieces.items()}
        # A control token decodes to nothing, the unknown token to its sign.
        self.surface = [byte_of[i] if i in byte_of else b"" if vocabulary.is_control(i)
                        else " ⁇ ".encode() if i in special else self.pieces[i].replace(SPACE, " ").encode()
                        for i in ids]
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merge(piece) == [piece]:
                self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        self.size = [len(self.pieces.get(i, "")) for i in ids]
        # The longest piece that is a proper start of each piece, or -1.
        self.shorter = [next((self.ids[p[:k]] for k in range(len(p) - 1, 0, -1) if self.matcher.exists(p[:k])), -1)
                        for p in (self.pieces.get(i, "") for i in ids)]
        self.segments: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours of a short text, best score and then leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(-self.score[p], k) for k, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in self.score]
            if not joined:
                break
            k = min(joined)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, first: int, second: int) -> bool:
        """Whether two pieces stay apart when their joined text is merged again."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        a, b = self.pieces[first], self.pieces[second]
        answer = self.pairs[first << 32 | second] = self.merge(a + b) == [a, b]
        return answer

    def encode_known(self, text: str, longest: list[int]) -> list[int]:
        """Token ids of a text, given the longest piece that starts at each of its positions."""
        pairs, size, shorter = self.pairs, self.size, self.shorter
        taken: list[int] = []
        pos, last, failed, n, token = 0, -1, 0, len(text), longest[0]
        while True:
            while token >= 0:
                end = pos + size[token]
                if not (failed and failed >> end & 1):
                    if last < 0:
                        break
                    fits = pairs.get(last << 32 | token)
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                if end == n:
                    return taken
                pos, last, token = end, token, longest[end]
            else:
                failed |= 1 << pos
                token = taken.pop()
                pos -= size[token]
                last, token = taken[-1] if taken else -1, shorter[token]

    def encode_segment(self, segment: str) -> bytes:
        """Token ids of one segment as 32-bit integers; characters outside the vocabulary become bytes."""
        longest, size = [-1] * len(segment), self.size
        for end, token in self.matcher.iter(segment):
            longest[end + 1 - size[token]] = token
        if -1 not in longest:
            return array("i", self.encode_known(segment, longest)).tobytes()
        out, start = array("i"), 0
        for k, token in enumerate([*longest, -1]):
            if token < 0:
                if k > start:
                    out.extend(self.encode_known(segment[start:k], longest[start:k]))
                out.extend(self.byte_id[b] for b in segment[k:k + 1].encode())
                start = k + 1
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as 32-bit integers; an empty text has none."""
        if not text:
            return b""
        known, out = self.segments, []
        for segment in SEGMENT.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(segment)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = self.encode_segment(segment)
                if len(segment) <= 64:
                    known[segment] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, without the space that encoding puts before it."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _token_lists(codec: PieceCodec, texts: Iterable[str | None]) -> pa.ListArray:
    coded = [codec.encode(text or "") for text in texts]
    offsets = np.cumsum([0, *map(len, coded)]) // 4
    tokens = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(coded))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)


def _decoded(codec: PieceCodec, tokens: pa.ListArray) -> pa.Array:
    return pa.array([codec.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in tokens], pa.string())


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """(id, token_ids) for every row; a null or empty text has no tokens, repeated rows are kept.

    With ``decode`` also ``decoded``, the text that the tokens give back, in the same pass: one worker a core then
    holds the vocabulary instead of two.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.load(model)
        for batch in text_slices(batches, "text"):
            tokens = _token_lists(codec, batch.column("text").to_pylist())
            columns = [batch.column("id"), tokens, *([_decoded(codec, tokens)] if decode else [])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           *([T.StructField("decoded", T.StringType())] if decode else [])])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(coded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """(id, token_ids, decoded) for every row; null token ids decode to the empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.load(model)
        for batch in batches:
            tokens = batch.column("token_ids")
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens, _decoded(codec, tokens)], schema.names)

    rows = coded.select(coded[id_col].alias("id"), coded[ids_col].alias("token_ids"))
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(decode, schema).withColumnRenamed("id", id_col)
