"""Token counts by greedy longest match, without building the tokens.

A trie of the vocabulary gets failure links: where no longer piece can match, the link leads to the
place in the trie that stands for the rest of what was read, and a number stored with it says how
many tokens the greedy match has cut off on the way. One pass over a word's bytes then gives its
number of tokens.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.llm.byte_bpe import REMEMBERED, letter_bytes, read_vocabulary, words_of
from forumops.sources.tables import read_table


class PieceCounter(dict):
    """Maps a word to the number of vocabulary pieces that greedy longest match cuts it into.

    ``continuation`` is the mark with which the vocabulary writes pieces inside a word (such as
    ``##``), or empty if any piece may stand anywhere. A word that can't be cut counts as one
    unknown token, an empty one as none.
    """

    def __init__(self, pieces: Iterable[bytes], continuation: bytes = b""):
        self.step: list[dict[int, int]] = [{}]
        whole = set()
        for piece in [continuation, *pieces]:
            node = 0
            for b in piece:
                if b not in self.step[node]:
                    self.step[node][b] = len(self.step)
                    self.step.append({})
                node = self.step[node][b]
            whole.add(node)
            if piece == continuation:
                self.inside = node
        whole -= {0, self.inside}
        self.fail: list[int] = [-1] * len(self.step)
        self.cut = [0] * len(self.step)
        # The start inside a word has no failure link, whatever leads to it.
        roots = deque(dict.fromkeys([0, self.inside]))
        seen = set(roots)
        while roots:
            node = roots.popleft()
            for b, child in self.step[node].items():
                if child in seen:
                    continue
                seen.add(child)
                if child in whole:
                    self.fail[child], self.cut[child] = self.inside, 1
                else:
                    at, cut = self.fail[node], self.cut[node]
                    while at >= 0 and b not in self.step[at]:
                        at, cut = self.fail[at], cut + self.cut[at]
                    if at >= 0:
                        self.fail[child], self.cut[child] = self.step[at][b], cut
                roots.append(child)

    def count(self, word: bytes) -> int:
        step, fail, cut, node, tokens = self.step, self.fail, self.cut, 0, 0
        for b in word:
            while b not in step[node]:
                if fail[node] < 0:
                    return 1
                tokens += cut[node]
                node = fail[node]
            node = step[node][b]
        while node != self.inside and word:
            if fail[node] < 0:
                return 1
            tokens += cut[node]
            node = fail[node]
        return tokens

    def __missing__(self, word: str) -> int:
        n = self.count(word.encode())
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = n
        return n


@lru_cache(maxsize=2)
def load(vocabulary: str) -> PieceCounter:
    letters = letter_bytes()
    return PieceCounter(bytes(map(letters.__getitem__, piece)) for piece in json.loads(vocabulary)["model"]["vocab"])


def count_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens): the greedy piece count of each whole text; null and empty texts have none.

    ``vocabulary`` is the text of a byte-level tokenizer file, which has a piece for every byte.
    Other columns of ``docs`` are not read.
    """
    def run(batches):
        counts = load(vocabulary)
        for batch in batches:
            n = [sum(sum(map(counts.__getitem__, words)) for words in words_of(text or "")) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64())], ["id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


def document_piece_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of word pieces in every document."""
    return count_pieces(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir, "byte_bpe_50k.json"))
