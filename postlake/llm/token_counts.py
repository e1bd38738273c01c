"""Token counts of whole texts under a unigram tokenizer, without making the tokens.

A unigram tokenizer splits each word into the vocabulary pieces with the
highest sum of scores. An Aho-Corasick automaton lists all pieces in a word,
and a dynamic program over its characters keeps the best score up to each
one and how many pieces it takes. Of equal scores the piece that begins first
wins, as in the tokenizers library; characters that no piece covers fall back
to one piece for each byte. Each distinct word is solved once per task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import words_of

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Distinct words a task remembers the counts of, 16 bytes each.
REMEMBERED = 4_000_000


def unigram_vocabulary(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file with scores, in the file's order.

    The file ranks its pieces by frequency; by Zipf's law the log-probability of
    the piece of rank r is taken as -log(r + 1).
    """
    import sentencepiece

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, name))
    return [(model.id_to_piece(i), -math.log(i + 1.0)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of single words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """The number of pieces of one word, its leading space mark included."""
        text = word if word.startswith(SPACE) else SPACE + word
        n = len(text)
        best, pieces = [-math.inf] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        at = 0

        def close(to: int) -> None:
            """Let characters that are no piece themselves end at each place up to ``to``."""
            nonlocal at
            while at < to:
                if text[at] not in self.single:
                    score = best[at] + self.unknown
                    if score > best[at + 1]:
                        best[at + 1], pieces[at + 1] = score, pieces[at] + len(text[at].encode("utf-8"))
                at += 1

        for last, (size, own) in self.automaton.iter(text):
            end = last + 1
            close(last)
            score = best[end - size] + own
            if score > best[end]:
                best[end], pieces[end] = score, pieces[end - size] + 1
        close(n)
        return pieces[n]


class _Memory:
    """Word hashes with their counts, as two sorted arrays."""

    def __init__(self) -> None:
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int32)
        return self.hashes[at] == hashes, self.counts[at]

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self.__init__()
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.counts = np.insert(self.hashes, at, hashes), np.insert(self.counts, at, counts)


def token_counts(
    docs: DataFrame,
    vocabulary: list[tuple[str, float]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row's id with ``n_words`` and ``n_tokens`` of the whole text.

    Words are separated by space and U+0009..U+000D. Null and empty texts have
    no tokens. Repeated rows are counted one by one.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, memory = PieceCounter(pieces.value), _Memory()
        for batch in batches:
            words, tokens = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for part in words_of(batch.column(1), fold=False):
                hashes, first, place = np.unique(part.hashes, return_index=True, return_inverse=True)
                known, counts = memory.find(hashes)
                new = np.flatnonzero(~known)
                data = part.data.tobytes()
                ends = part.ends()
                solved = [
                    counter.count(data[a:b].decode("utf-8"))
                    for a, b in zip(part.starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
                ]
                counts[new] = solved
                memory.add(hashes[new], counts[new])
                sums = np.concatenate([[0], np.cumsum(counts[place], dtype=np.int64)])
                here = slice(part.first, part.first + len(part.bounds) - 1)
                words[here], tokens[here] = part.counts, np.diff(sums[part.bounds])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(tokens)], [id_col, "n_words", "n_tokens"])

    return rows.mapInArrow(count, f"`{id_col}` long, n_words long, n_tokens long")
