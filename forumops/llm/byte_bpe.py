"""Byte-pair encoding of whole texts into token ids, and decoding back into text.

The encoder reads a word byte by byte. For every prefix it knows the one last token that the merge
list gives it: the token whose boundary with the prefix before it survives all merges. A token is
written as soon as every continuation must begin with it, so memory does not grow with the word.
The decoder is a state machine from bytes to text that holds at most one incomplete character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.sources.tables import read_table

#: Words whose ids a worker remembers, and words handled at once in one text.
REMEMBERED, AT_ONCE = 300_000, 100_000


def letter_bytes() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def word_pattern(characters: int = 0x110000) -> re.Pattern:
    """How byte-level vocabularies cut a text into words before merging: English endings, letters,
    numbers and other signs, each with one space before, and white space.

    A pattern for the first 65,536 characters alone is several times faster.
    """
    kinds = np.frombuffer("".join(category(chr(c))[0] for c in range(characters)).encode(), dtype=np.uint8)

    def of(kind: str) -> str:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kinds == ord(kind), [False]]).astype(np.int8))).tolist()
        return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2], strict=True))

    letter, number, space = of("L"), of("N"), r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def words_of(text: str) -> Iterator[list[str]]:
    """The words of a text in lists of bounded length."""
    common = len(text.encode("utf-16-le")) == 2 * len(text)
    pattern = word_pattern(0x10000 if common else 0x110000)
    if len(text) < AT_ONCE:
        yield pattern.findall(text)
    else:
        found = (m[0] for m in pattern.finditer(text))
        while part := list(islice(found, AT_ONCE)):
            yield part


class Transducer(dict):
    """Maps a word to its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, pieces: dict[bytes, int], merges: Iterable[tuple[bytes, bytes]]):
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        self.rank: dict[tuple[bytes, bytes], int] = {}
        born = {bytes([b]): -1 for b in range(256)}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        beyond = dict.fromkeys(born, 0)
        rivals: dict[bytes, int] = {}
        for r, (a, b) in enumerate(merges):
            self.rank[a, b] = r
            if a + b not in born:
                born[a + b], self.parts[a + b] = r, (a, b)
                # b may still go to an earlier merge with what follows it.
                beyond[a + b] = max(beyond[b], rivals.get(b, 0))
            rivals[a] = max(rivals.get(a, 0), len(b) + beyond[b])
        self.born = born
        #: Bytes after a token that can decide whether the merge list forms it.
        self.lookahead = max(beyond.values())
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int, int]]] = {}
        #: Neighbouring tokens that were asked for so far, and whether they stand.
        self.firm: dict[bytes, dict[bytes, bool]] = defaultdict(dict)
        #: A trie of the reversed tokens; a node's entry -1 is the token that ends there.
        self.reversed: dict = {}
        for piece in pieces:
            node = self.reversed
            for b in reversed(piece):
                node = node.setdefault(b, {})
            node[-1] = piece

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """The tokens that stand at one end of ``token`` while it is merged, and from which merge
        until which."""
        if (token, side) not in self.edges:
            until, end, out = len(self.rank) + 1, token, []
            while end:
                out.append((end, self.born[end], until))
                until, end = self.born[end], self.parts.get(end, (b"", b""))[side]
            self.edges[token, side] = out
        return self.edges[token, side]

    def stands(self, left: bytes, right: bytes) -> bool:
        """Whether no merge ever crosses the boundary between two neighbouring tokens.

        Of equal merges the leftmost comes first: one inside ``left`` precedes the crossing one,
        which precedes one inside ``right``.
        """
        rank = self.rank
        for a, a_from, a_until in self._edge(left, 1):
            for b, b_from, b_until in self._edge(right, 0):
                if (a, b) in rank and a_from < rank[a, b] < a_until and b_from < rank[a, b] <= b_until:
                    return False
        return True

    def tokens(self, word: bytes) -> Iterator[bytes]:
        """The tokens of a word, each as soon as it is stable."""
        firm = self.firm
        last: dict[int, bytes] = {0: b""}  # the last token of the prefix that ends at each position
        done, look = 0, self.longest + self.lookahead
        for end in range(1, len(word) + 1):
            node, start = self.reversed, end
            while start > done:
                start -= 1
                node = node.get(word[start])
                if node is None:
                    break
                if -1 in node and start in last:
                    token, before = node[-1], last[start]
                    stands = firm[before].get(token) if before else True
                    if stands is None:
                        stands = firm[before][token] = self.stands(before, token)
                    if stands:
                        last[end] = token
                        break
            if end - done >= 2 * look and end < len(word):
                # Any later token starts at one of the last positions; what they share is stable.
                ends = {e for e in range(end - self.longest + 1, end + 1) if e in last}
                while len(ends) > 1:
                    top = max(ends)
                    ends.remove(top)
                    ends.add(top - len(last[top]))
                stable = ends.pop()
                yield from self._back(last, done, stable)
                done, last = stable, {e: t for e, t in last.items() if e >= stable}
        yield from self._back(last, done, len(word))

    @staticmethod
    def _back(last: dict[int, bytes], start: int, end: int) -> list[bytes]:
        out = []
        while end > start:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = b"".join([self.pieces[t].to_bytes(4, "little") for t in self.tokens(word.encode())])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def load(vocabulary: str) -> tuple[Transducer, dict[str, int], list[bytes]]:
    """The encoder, the special tokens and the bytes of each id, from a tokenizer file's text."""
    spec = json.loads(vocabulary)
    letters = letter_bytes()
    raw = lambda piece: bytes(map(letters.__getitem__, piece))
    pieces = {raw(p): i for p, i in spec["model"]["vocab"].items()}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    table = [b""] * (max([*pieces.values(), *special.values()]) + 1)
    for piece, i in [*pieces.items(), *((s.encode(), i) for s, i in special.items())]:
        table[i] = piece
    return Transducer(pieces, [(raw(a), raw(b)) for a, b in pairs]), special, table


def read_vocabulary(folder: str | None, name: str) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids): each whole text's ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the text of a byte-level tokenizer file. The strings of its special tokens
    become these tokens. Null and empty texts have no tokens. Other columns are not read.
    """
    def run(batches):
        ids_of, special, _ = load(vocabulary)
        cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, out = batch.slice(at, 1000), []
                for text in part["text"].to_pylist():
                    ids = []
                    for k, run_of_text in enumerate(cut.split(text or "") if cut else [text or ""]):
                        if k % 2:
                            ids.append(special[run_of_text].to_bytes(4, "little"))
                        else:
                            ids += [b"".join(map(ids_of.__getitem__, words)) for words in words_of(run_of_text)]
                    out.append(b"".join(ids))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(out, pa.binary())], ["id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """(id, token_ids, text): the text of ids as ``encode`` packs them, special tokens included.

    Bytes that form no character become U+FFFD. Null ids give an empty text.
    """
    def run(batches):
        _, _, table = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, out = batch.slice(at, 1000), []
                for packed in part["token_ids"].to_pylist():
                    ids, machine = np.frombuffer(packed or b"", dtype="<u4"), codecs.getincrementaldecoder("utf-8")("replace")
                    text = [machine.decode(b"".join(map(table.__getitem__, ids[k: k + AT_ONCE].tolist()))) for k in range(0, len(ids), AT_ONCE)]
                    out.append("".join(text) + machine.decode(b"", final=True))
                yield pa.RecordBatch.from_arrays([part["id"], part["token_ids"], pa.array(out, pa.string())], ["id", "token_ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), "token_ids").mapInArrow(
        run, f"id {kind}, token_ids binary, text string").withColumnRenamed("id", id_col)


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    vocabulary = read_vocabulary(tokenizer_dir, "byte_bpe_50k.json")
    decoded = decode(encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
