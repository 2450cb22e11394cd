"""Main text of web pages by wrapper inference.

Pages of one host come from a few templates.  A wrapper is a union-free regular expression over a page's
elements: a sequence in which each part is required, optional or repeated, and whose texts are either
constant or slots.  Every page starts as its own wrapper.  Wrappers of the same host are aligned one
after the other: elements found on one side only become optional, runs of equal elements become repeated
groups, and texts that differ become slots.

Partial wrappers are built inside each task, so only they are shuffled, never pages.  The finished wrapper says which
element holds the article: an ``article`` or ``main`` element, or else the one with most slot text outside
links.  Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out by the names of their elements,
but never an element that holds the article, such as a layout named after its sidebar.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.llm.common import broadcast_below, text_slices

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

BLOCKS = frozenset("""address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td
    textarea tfoot th thead title tr ul""".split())
VOID = frozenset("hr br img input meta link wbr area base col embed source track".split())
# An element of the key ends where one of its values begins.
CLOSED_BY = {"p": BLOCKS - {"button"}, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "head": {"body"}}
LEFT_OUT = frozenset("aside button dialog fieldset footer form head header menu nav option select textarea title".split())
LEFT_OUT_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related reply replies
    respond share sharing sidebar social sponsor sponsored subscribe widget""".split())
# Words that add nothing to such a name: "comments-area" is as good as "comments", "related-work" is not "related".
FILLERS = frozenset("""area articles bar block body box button buttons container form icons inner items links list menu outer posts section signup
    slot title wrap wrapper""".split())
# These hold the article or are it, whatever their names.
KEPT = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Hosts whose wrappers a task holds at a time; further ones go out as they are and meet later.
OPEN_HOSTS = 2000

# Elements nested deeper than this only lend their text to the one around them.
DEEPEST = 100

Element = tuple[str, list]  # label, then texts and elements in page order


def parse(page: str) -> Element:
    """The block elements of a page with their texts; inline markup only joins text.

    A label is the tag with its classes, id and role, reduced to letters and hyphens.  Unclosed elements end where HTML lets them.
    """
    root: Element = ("", [])
    # Inline elements are open too, but their text goes to the block around them.
    stack, tags, blocks, at = [root], [""], [0], 0
    still_open: Counter[str] = Counter()

    def text(upto: int) -> None:
        if upto > at:
            stack[-1][1].append(html.unescape(page[at:upto]))

    def close(first: int) -> None:
        """End the element at place ``first`` and all inside it."""
        still_open.subtract(tags[first:])
        if len(blocks) > DEEPEST and blocks[-1] >= first:
            stack[first - 1][1].append(" ")
        while blocks[-1] >= first:
            blocks.pop()
        del stack[first:], tags[first:]

    for m in MARKUP.finditer(page):
        text(m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            stack[-1][1].append(" ")
        if not tag or tag in VOID:
            continue
        if m["end"]:
            if still_open[tag] > 0:
                last = len(tags) - 1
                while tags[last] != tag:
                    last -= 1
                close(last)
            continue
        tokens = " ".join(map("".join, NAMES.findall(m["attrs"]))).lower().split()
        names = [name for t in tokens if (name := "-".join(re.findall(r"[a-z]+", t)))]
        inline = tag not in BLOCKS and tag != "a" and LEFT_OUT_NAMES.isdisjoint("-".join(names).split("-"))
        if not inline:
            while tag in CLOSED_BY.get(tags[blocks[-1]], ()):
                close(blocks[-1])
            blocks.append(len(tags))
        if inline or len(blocks) > DEEPEST:
            if tag in BLOCKS:
                stack[-1][1].append(" ")
            stack.append(stack[-1])
        else:
            element: Element = (".".join([tag, *dict.fromkeys(names)]) if tag != "a" else "a", [])
            stack[-1][1].append(element)
            stack.append(element)
        tags.append(tag)
        still_open[tag] += 1
    text(len(page))
    return root


def left_out(label: str, inside: bool) -> bool:
    """Whether an element is not part of an article.

    Outside the article one word of a name is enough.  Inside, and for headings, the whole name must say so, and a
    header belongs to the article.
    """
    tag, *names = label.split(".")
    if inside and tag == "header" or not inside and tag in KEPT:
        return False
    if tag in LEFT_OUT:
        return True
    words = [set(name.split("-")) for name in names]
    if inside or tag in HEADINGS:
        return any(w & LEFT_OUT_NAMES and w <= LEFT_OUT_NAMES | FILLERS and "header" not in w for w in words)
    return any(w & LEFT_OUT_NAMES for w in words)



def fold(parts: list[dict]) -> list[dict]:
    """Turn runs of equal sequences of up to four elements into one repeated sequence."""
    out: list[dict] = []
    for part in parts:
        out.append(part)
        for size in range(1, 5):
            last, before = out[-size:], out[-2 * size:-size]
            if len(before) == size and [p["label"] for p in last] == [p["label"] for p in before]:
                out[-2 * size:] = [{**align(a, b), "repeated": True} for a, b in zip(before, last)]
                break
    return out


def wrapper_of(element: Element) -> dict:
    """A page's own wrapper; ``text`` is a digest of its constant text, or null for a slot, and ``chars`` the text outside links."""
    label, parts = element
    words = " ".join("".join(p for p in parts if isinstance(p, str)).split())
    return {"label": label, "text": hashlib.blake2b(words.encode(), digest_size=8).hexdigest(), "chars": 0 if label == "a" else len(words), "optional": False, "repeated": False,
            "parts": fold([wrapper_of(p) for p in parts if not isinstance(p, str)])}


def align(a: dict, b: dict) -> dict:
    """The wrapper that matches what either of two wrappers of equal label matches."""
    x, y = a["parts"], b["parts"]
    common = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in reversed(range(len(x))):
        for j in reversed(range(len(y))):
            common[i][j] = (common[i + 1][j + 1] + 1 if x[i]["label"] == y[j]["label"]
                            else max(common[i + 1][j], common[i][j + 1]))
    parts, i, j = [], 0, 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i]["label"] == y[j]["label"]:
            parts.append(align(x[i], y[j]))
            i, j = i + 1, j + 1
        elif j == len(y) or i < len(x) and common[i + 1][j] >= common[i][j + 1]:
            parts.append({**x[i], "optional": True})
            i += 1
        else:
            parts.append({**y[j], "optional": True})
            j += 1
    return {"label": a["label"], "text": a["text"] if a["text"] == b["text"] else None, "chars": a["chars"] + b["chars"],
            "optional": a["optional"] or b["optional"], "repeated": a["repeated"] or b["repeated"], "parts": fold(parts)}


def article_paths(wrapper: dict) -> list[str]:
    """The paths of labels, from the root, of the elements that hold the article."""
    named: dict[str, list[str]] = {"article": [], "main": []}
    weights: dict[str, int] = {}
    opened: list[str] = []

    def size(node: dict) -> int:
        return node["chars"] + sum(map(size, node["parts"]))

    def holds(node: dict, wanted: str) -> bool:
        # Comments and teasers are often article elements too, but say so in their names.
        return any(part["label"].split(".")[0] == wanted and not (wanted == "article" and left_out(part["label"], True))
                   or holds(part, wanted) for part in node["parts"])

    whole = size(wrapper)

    def is_layout(node: dict, wanted: str) -> bool:
        """Whether an element named like a part of the page's furniture holds the article."""
        tag, *names = node["label"].split(".")
        return holds(node, wanted) or (2 * size(node) > whole and tag not in LEFT_OUT - {"form"}
                                       and not left_out(".".join(["div", *names]), True))

    def walk(node: dict, path: str, wanted: str = "main") -> int:
        total = node["chars"] if node["text"] is None or not node["repeated"] else 0
        for part in node["parts"]:
            below = f"{path}/{part['label']}"
            furniture = left_out(part["label"], False)
            if not furniture or is_layout(part, wanted):
                if furniture:
                    opened.append(below)
                tag = part["label"].split(".")[0]
                if tag in named and not any(below.startswith(p + "/") for p in named[tag]):
                    named[tag].append(below)
                total += walk(part, below, wanted)
        weights[path] = total
        return total

    walk(wrapper, "")
    if not any(named.values()) and holds(wrapper, "article"):
        walk(wrapper, "", "article")
    if found := named["article"] or named["main"]:
        return list(dict.fromkeys(found))
    # Go down while one element holds most of the text.
    best = ""
    while True:
        below = [p for p in weights if p.startswith(best + "/") and "/" not in p[len(best) + 1:]]
        top = max(below, key=weights.__getitem__, default=None)
        if top is None or weights[top] < 0.7 * weights[best] or not weights[top] or top.split("/")[-1].split(".")[0] in ("p", "a"):
            return [best, *(p for p in dict.fromkeys(opened) if p.startswith(best + "/"))]
        best = top


def article_text(page: Element, paths: list[str]) -> str | None:
    """The text under the given paths, blocks joined by one space; null if the page has none of them."""
    pieces: list[str] = []
    found = "" in paths

    def leads(path: str) -> bool:
        return any(p == path or p.startswith(path + "/") for p in paths)

    def walk(element: Element, path: str, inside: bool) -> None:
        # Where the page itself holds the text, its menus and notices lie beside it.
        article = inside and path.split("/")[-1].split(".")[0] not in ("", "html", "body")
        nonlocal found
        for part in element[1]:
            if isinstance(part, str):
                if inside:
                    pieces.append(part)
                continue
            below = f"{path}/{part[0]}"
            here = inside or below in paths
            found |= here
            if not left_out(part[0], article) or leads(below):
                gap = part[0].split(".")[0] in BLOCKS and here
                if gap:
                    pieces.append(" ")
                walk(part, below, here)
                if gap:
                    pieces.append(" ")

    walk(page, "", "" in paths)
    return " ".join("".join(pieces).split()) if found else None


def infer_wrappers(pages: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """(host, wrapper): the wrapper of every host, as JSON."""
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict] = {}
        for frame in frames:
            for host, page in zip(frame["host"], frame["html"]):
                own = wrapper_of(parse(page))
                known[host] = align(known[host], own) if host in known else own
            if len(known) > OPEN_HOSTS:
                yield packed(known)
                known = {}
        yield packed(known)

    def packed(known: dict[str, dict]) -> pd.DataFrame:
        return pd.DataFrame({"host": list(known), "wrapper": [json.dumps(w) for w in known.values()]}, dtype=object)

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        first, *rest = sorted(frame["wrapper"])
        whole = json.loads(first)
        for other in rest:
            whole = align(whole, json.loads(other))
        return packed({frame["host"].iloc[0]: whole})

    rows = pages.where(pages[html_col].isNotNull()).select(
        F.coalesce(pages[host_col], F.lit("")).alias("host"), pages[html_col].alias("html"))
    schema = "host string, wrapper string"
    parts = rows.mapInPandas(partial, schema)
    # A host found in very many tasks is joined in two steps.
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(32))).applyInPandas(joined, schema)
    return some.groupBy("host").applyInPandas(joined, schema)


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every row, ``text`` being the page's article.

    A null or empty page gives the empty text.  Pages without a host share a wrapper, and a page that has none of its
    host's article elements is read by its own wrapper.  Repeated rows are kept.
    """
    host = F.lower(F.regexp_extract(pages[url_col], r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"),
                        F.coalesce(host, F.lit("")).alias("host"))

    def find(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: article_paths(json.loads(w)))

    paths = infer_wrappers(rows).select("host", F.pandas_udf(find, T.ArrayType(T.StringType()))("wrapper").alias("paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = []
            for page, known in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist()):
                tree = parse(page or "")
                text = article_text(tree, known or [])
                texts.append(article_text(tree, article_paths(wrapper_of(tree))) if text is None else text)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    joined = rows.join(broadcast_below(paths, 100_000), "host", "left").select("id", "url", "html", "paths")
    schema = T.StructType([rows.schema["id"], rows.schema["url"], T.StructField("text", T.StringType())])
    return joined.mapInArrow(extract, schema).withColumnsRenamed({"id": id_col, "url": url_col})
