"""Token counts under a unigram vocabulary, with work shared between words of equal beginnings.

A unigram tokenizer cuts a word into the pieces whose scores add up highest.
The best score of a word's first k characters is the same for every word that
begins with them.  So the distinct words of a slice of texts are put in sorted order,
which walks their trie depth first: the forward scores of the current path stay on
a stack, a word reuses those of the beginning it shares with the word before,
and its last entry is the terminal count.  Texts then add up the counts of their words.
No row leaves its task, whatever the size of the table.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stratal.llm.common import text_slices

SPACE = "▁"
# Bytes of text whose distinct words share one trie.
SHARED_BYTES = 16 << 20


def ranked_scores(path: str | None = None) -> dict[str, float]:
    """Unigram scores of a vocabulary file whose pieces are listed from frequent to rare.

    Word frequencies fall about as one over the rank, so a piece's log probability is
    minus the log of its rank, shifted so that the probabilities add up to one.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def piece_matcher(scores: Mapping[str, float]) -> ahocorasick.Automaton:
    """An automaton that finds every piece of the vocabulary in a word."""
    matcher = ahocorasick.Automaton()
    for piece, score in scores.items():
        matcher.add_word(piece, (len(piece), score))
    matcher.make_automaton()
    return matcher


def count_words(words: list[str], matcher: ahocorasick.Automaton, longest: int, unknown: float) -> list[int]:
    """The token count of each of the given sorted words.

    A character that no piece covers is a token for each of its UTF-8 bytes, each
    at the score ``unknown``.  Of cuts with equal scores, the one with the longer last piece wins.
    """
    counts, before = [], ""
    best, tokens = [0.0], [0]  # of each beginning on the trie's path
    for word in words:
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        done = shared
        for last, (size, score) in matcher.iter(word, max(0, shared + 1 - longest)):
            while done <= last:
                width = len(word[done].encode())
                best.append(best[done] + width * unknown)
                tokens.append(tokens[done] + width)
                done += 1
            if last >= shared:
                start = last + 1 - size
                if best[start] + score > best[last + 1]:
                    best[last + 1] = best[start] + score
                    tokens[last + 1] = tokens[start] + 1
        for char in word[done:]:
            width = len(char.encode())
            best.append(best[-1] + width * unknown)
            tokens.append(tokens[-1] + width)
        counts.append(tokens[-1])
        before = word
    return counts


def count_tokens(docs: DataFrame, scores: Mapping[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) for every row.

    Words are what ASCII white space separates, each with a leading word mark.  A null, empty or
    blank text has no words and no tokens; repeated rows are kept.  ``scores`` is a vocabulary of fixed size.
    """
    scores = dict(scores)
    longest, unknown = max(map(len, scores), default=1), min(scores.values(), default=0.0) - 10

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = piece_matcher(scores)
        for batch in text_slices(batches, "text", SHARED_BYTES):
            words = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            owner = pc.list_parent_indices(words).to_numpy()
            flat = words.flatten()
            real = pc.not_equal(flat, "")
            owner, coded = owner[real.to_numpy(zero_copy_only=False)], flat.filter(real).dictionary_encode()
            order = pc.sort_indices(coded.dictionary).to_numpy()
            # Arrow sorts by UTF-8 bytes, which is the order of code points.
            per_word = np.zeros(len(order), np.int64)
            per_word[order] = count_words([SPACE + w for w in coded.dictionary.take(order).to_pylist()],
                                          matcher, longest, unknown)
            tokens = np.bincount(owner, per_word[coded.indices.to_numpy()], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.bincount(owner, minlength=batch.num_rows)), pa.array(tokens)],
                ["id", "n_words", "n_tokens"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)
