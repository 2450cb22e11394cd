"""Token ids in Arrow stream files of equal-length sequences.

A file is a stream of record batches with three fixed-size-list columns: ``ids``, sequences of token ids in the narrowest type
that holds the vocabulary; ``mask``, one bit per place that holds a token and no padding; and ``ends``, one bit per place
that holds a document's last token.  Documents follow each other
without gaps and run on from one sequence into the next; only the end of a file is padded.  Every list has the same
length and no value is null, so a mapped file gives any sequence and its bits as views of its bytes, without parsing or copying.

Documents are written in the order of their ids by sorted partitions, each into files of its own, so no task and no
process sees all tokens.  A small table lists the finished files in order.  Files of a failed task never enter it: its
repetition writes new ones.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from stratal.llm.common import text_slices

# Tokens in a sequence; a multiple of eight, so that bits of a sequence begin with a byte.
SEQUENCE = 2048
# Sequences in a record batch.
ROWS = 256
# Tokens after which a task starts another file.
FILE_TOKENS = 1 << 24
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Segments that a byte-level vocabulary encodes alike alone and in their text: a word with the space before it, and whatever
# stands between words.  White space is cut only before its last space or after a line feed that stands alone.
SEGMENT = re.compile(rf" ?[{LETTERS}]++(?=[ \t\r\n!-/:-@\[-`{{-~]|\Z)|.+?(?:(?= [{LETTERS}])|(?<=\S\n)(?=\S)|\Z)", re.S)
# Segments that a worker remembers; beyond that it starts afresh.
REMEMBERED = 800_000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; the default file lies in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class SegmentEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct segment once."""

    _loaded: dict[str, SegmentEncoder] = {}

    @classmethod
    def load(cls, tokenizer: str) -> SegmentEncoder:
        """The encoder of a tokenizer file, built once per worker process."""
        if tokenizer not in cls._loaded:
            cls._loaded = {tokenizer: cls(tokenizer)}
        return cls._loaded[tokenizer]

    def __init__(self, tokenizer: str):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.dtype = np.min_scalar_type(self.tokenizer.get_vocab_size() - 1)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers."""
        cut = [SEGMENT.findall(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        new = list({s for segments in cut for s in segments if s not in known})
        for k in range(0, len(new), 10_000):
            part = new[k:k + 10_000]
            for segment, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[segment] = array("I", coded.ids).tobytes()
        return [b"".join([known[s] for s in segments]) for segments in cut]


class SequenceWriter:
    """Writes documents one after the other into one file, in batches of equal size."""

    def __init__(self, store: fs.FileSystem, path: str, length: int, dtype: np.dtype):
        def lists(kind: pa.DataType) -> pa.DataType:
            return pa.list_(pa.field("item", kind, False), length)

        self.length, self.dtype, self.tokens, self.held, self.parts = length, dtype, 0, 0, []
        self.schema = pa.schema([pa.field("ids", lists(pa.from_numpy_dtype(dtype)), False), pa.field("mask", lists(pa.bool_()), False),
                                 pa.field("ends", lists(pa.bool_()), False)])
        self.file = store.open_output_stream(path)
        self.stream = pa.ipc.new_stream(self.file, self.schema)

    def add(self, ids: np.ndarray) -> None:
        ends = np.zeros(len(ids), bool)
        ends[-1] = True
        self.parts.append((ids.astype(self.dtype), np.ones(len(ids), bool), ends))
        self.tokens += len(ids)
        self.held += len(ids)
        if self.held >= self.length * ROWS:
            self._write(self.held // (self.length * ROWS) * self.length * ROWS)

    def _write(self, upto: int) -> None:
        columns = [np.concatenate(column) for column in zip(*self.parts)]
        for k in range(0, upto, self.length * ROWS):
            cut = slice(k, min(upto, k + self.length * ROWS))
            self.stream.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(c[cut]), type=t) for c, t in zip(columns, self.schema.types)], schema=self.schema))
        self.parts, self.held = [tuple(c[upto:] for c in columns)], self.held - upto

    def close(self) -> None:
        """Pad the last sequence and finish the file."""
        if self.held:
            padding = -self.held % self.length
            self.parts.append((np.zeros(padding, self.dtype), *np.zeros((2, padding), bool)))
            self.held += padding
            self._write(self.held)
        self.stream.close()
        self.file.close()


class SequenceFile:
    """Random access to the sequences of a mapped file.

    ``file[k]`` gives views of the ids, the mask and the document ends of a sequence.  The last two are bits, eight to a
    byte; ``np.unpackbits(bits, bitorder="little")`` gives one value per token.
    """

    def __init__(self, path: str):
        def view(column: pa.FixedSizeListArray) -> np.ndarray:
            values = column.flatten()
            flat = (np.frombuffer(values.buffers()[1], np.uint8)[:len(values) // 8] if pa.types.is_boolean(values.type)
                    else values.to_numpy(zero_copy_only=True))
            return flat.reshape(len(column), -1)

        with pa.ipc.open_stream(pa.memory_map(path)) as stream:
            self.batches = [tuple(map(view, batch.columns)) for batch in stream]

    def __len__(self) -> int:
        return sum(len(columns[0]) for columns in self.batches)

    def __getitem__(self, k: int) -> tuple[np.ndarray, ...]:
        if not 0 <= k < len(self):
            raise IndexError(k)
        return tuple(column[k % ROWS] for column in self.batches[k // ROWS])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      length: int = SEQUENCE, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all texts into files below ``folder``, which every executor reaches, and return the table of files in order.

    Each document's tokens are followed by ``end_id``; a null or empty text has no others.  Repeated rows are all written, and rows
    without an id come first.  Columns: ``path``, ``start`` (tokens in earlier files), ``tokens``, ``documents``, ``first_id``.
    """
    end = array("I", [end_id]).tobytes()
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentEncoder.load(tokenizer)
        store, root = fs.FileSystem.from_uri(f"{folder}/sequences")
        store.create_dir(root)
        part, number, writer, ids = TaskContext.get().partitionId(), 0, None, []

        def finished() -> pa.RecordBatch:
            writer.close()
            listed = pa.concat_arrays(ids)
            with store.open_output_stream(f"{root}/{name}.documents") as f, pa.ipc.new_stream(f, pa.schema([("id", listed.type)])) as out:
                out.write_batch(pa.RecordBatch.from_arrays([listed], ["id"]))
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([f"{folder}/sequences/{name}"]),
                                               pa.array([writer.tokens]), pa.array([len(listed)]), listed[:1]], schema.names)

        for batch in text_slices(batches, "text", 1 << 20):
            first = 0
            for k, coded in enumerate(encoder.encode(batch.column("text").to_pylist())):
                if writer is None:
                    name = f"part-{part:06d}-{number:04d}-{uuid.uuid4().hex[:12]}.arrow"
                    writer, ids = SequenceWriter(store, f"{root}/{name}", length, encoder.dtype), []
                writer.add(np.frombuffer(coded + end, np.uint32))
                if writer.tokens >= file_tokens or k == batch.num_rows - 1:
                    ids.append(batch.column("id")[first:k + 1])
                    first = k + 1
                if writer.tokens >= file_tokens:
                    yield finished()
                    number, writer = number + 1, None
        if writer is not None:
            yield finished()

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("number", T.IntegerType()), T.StructField("path", T.StringType()),
                           T.StructField("tokens", T.LongType()), T.StructField("documents", T.LongType()),
                           T.StructField("first_id", rows.schema["id"].dataType)])
    rows.orderBy("id", F.xxhash64("text")).mapInArrow(write, schema).write.parquet(f"{folder}/files")
    return token_files(docs.sparkSession, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below a folder, in the order of their documents, with the number of tokens before each."""
    # One row per file of some million tokens.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder.rstrip('/')}/files").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .select("path", "start", "tokens", "documents", "first_id"))


def read_documents(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the files, read from their sequences batch by batch.

    ``start`` counts the tokens of all documents before it, and the checksum covers its ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.select(["path", "start"]).to_pylist()):
            store, local = fs.FileSystem.from_uri(path)
            with store.open_input_stream(f"{local}.documents") as f, pa.ipc.open_stream(f) as stream:
                ids = pa.chunked_array([b.column("id") for b in stream]).combine_chunks()
            done, check, size = 0, 0, 0
            with store.open_input_stream(local) as f, pa.ipc.open_stream(f) as stream:
                for batch in stream:
                    tokens, mask, ends = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
                    tokens = tokens.astype("<u4")
                    starts, sizes, checks, at = [], [], [], 0
                    for end in (np.flatnonzero(ends) + 1).tolist():
                        sizes.append(size + end - at)
                        checks.append(zlib.crc32(tokens[at:end], check))
                        starts.append(start)
                        start, at, check, size = start + sizes[-1], end, 0, 0
                    rest = tokens[at:][mask[at:]]
                    check, size = zlib.crc32(rest, check), size + len(rest)
                    yield pa.RecordBatch.from_arrays([ids.slice(done, len(sizes)), *(pa.array(c, pa.int64()) for c in (starts, sizes, checks))], names)
                    done += len(sizes)

    names = ["id", "start", "n_tokens", "ids_crc32"]
    schema = T.StructType([T.StructField("id", files.schema["first_id"].dataType), *(T.StructField(n, T.LongType()) for n in names[1:])])
    # Files are spread over tasks, however few partitions list them.
    spread = files.select("path", "start").repartition(F.col("path"))
    return spread.mapInArrow(read, schema).withColumnRenamed("id", id_col)
