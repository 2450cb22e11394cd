"""Secret scan with multipart credential linking.

Three kinds of span are reported wherever they stand: values assigned to a
password-like name (``assign``), cloud access identifiers (``access``) and long
hexadecimal runs (``hex``).

Credentials often come in parts, and some parts mean nothing alone.  Three more
kinds are weak candidates, linked by an interval join inside one scope (a block
of lines without an empty line between them):

* ``key``: a free-standing run of 40 mixed letters and digits, reported next to an identifier;
* ``user``: a value assigned to a user, client or account name, reported next to a secret;
* ``endpoint``: a web or host:port address, reported next to an identifier and a secret.

Both sides of the join are sorted by position, so a text with many parts costs
a binary search for each, never a comparison of all pairs.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.llm.common import text_slices

KINDS = ("assign", "access", "hex", "key", "user", "endpoint")

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = re.compile(r"(?ai:(password|passwd|secret|token|api_?key))" + VALUE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])(?<!==)(?=[+/A-Za-z]*[0-9])(?=[+/A-Z0-9]*[a-z])(?=[+/a-z0-9]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
# Names may follow a prefix, as in DB_USER, but a secret access key is no name.
USER = re.compile(r"(?ai:(?<![a-z0-9])(?<!secret_)((?:user|client|account|access_?key)(?:_?(?:id|name))?))" + VALUE)
# A match starts only where a run of such characters does, so that long runs are read once.
ENDPOINT = re.compile(r"(?ai:(?<![\w+])[a-z][a-z0-9+]*+://[^\s\"'<>]+|(?<![\w.-])[a-z0-9][a-z0-9.-]*+:[0-9]{2,5}\b)")
HOST = re.compile(r"(?ai:[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,}:[0-9]+)")
BLANK = re.compile(r"\n[ \t\r]*\n")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
USER_WORDS = ("user", "client", "account", "accesskey", "access_key")

Span = tuple[int, int]


def scope_join(parts: list[Span], others: list[Span], breaks: list[int]) -> list[Span]:
    """The parts that have another part in their scope, with no blank line between them."""
    others = sorted(others)
    starts = [s for s, _ in others]
    ends = sorted(e for _, e in others)
    found = []
    for start, end in parts:
        k = bisect_left(breaks, start)
        low = breaks[k - 1] + 1 if k else 0
        high = breaks[k] if k < len(breaks) else inf
        after = bisect_left(starts, end)
        before = bisect_right(ends, start) - 1
        if after < len(starts) and starts[after] <= high or before >= 0 and ends[before] >= low:
            found.append((start, end))
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All reported spans of a text as (kind, start, end), in the order of their starts."""
    folded = text.lower()
    found: dict[str, list[Span]] = {"hex": [m.span() for m in HEX.finditer(text)]}
    if any(word in folded for word in ASSIGN_WORDS):
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found["access"] = [m.span() for m in ACCESS.finditer(text)]
    strong = sorted(span for spans in found.values() for span in spans)
    users = [m.span() for m in USER.finditer(text) if len(m[2]) >= 3] if any(w in folded for w in USER_WORDS) else []
    if found.get("access") or users:
        # Weak candidates count only outside the spans that are reported anyway.
        starts = [s for s, _ in strong]
        longest = max((e - s for s, e in strong), default=0)

        def free(spans: list[Span]) -> list[Span]:
            return [(s, e) for s, e in spans
                    if all(b <= s for _, b in strong[bisect_left(starts, s - longest):bisect_left(starts, e)])]

        breaks = [m.start() for m in BLANK.finditer(text)]
        users, keys = free(users), free([m.span() for m in KEY.finditer(text)])
        names = found.get("access", []) + users
        found["key"] = scope_join(keys, names, breaks)
        secrets = found.get("assign", []) + found["hex"] + found["key"]
        found["user"] = scope_join(users, secrets, breaks)
        if secrets:
            endpoints = free([m.span() for m in ENDPOINT.finditer(text) if "://" in m[0] or HOST.fullmatch(m[0])])
            found["endpoint"] = scope_join(scope_join(endpoints, names, breaks), secrets, breaks)
    return sorted(((kind, s, e) for kind, spans in found.items() for s, e in spans),
                  key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row, spans as an array of (kind, start, end) in code points, end exclusive.

    A null or empty text has no spans; repeated rows are kept and each is scanned.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, arrow)], ["id", "spans"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("spans", T.ArrayType(span))])
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
