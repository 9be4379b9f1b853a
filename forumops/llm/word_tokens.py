"""Token ids and counts of whole texts by the tokenizers library, with recent words remembered.

No token of a lower-casing word tokenizer reaches across white space, so the ids of a text are those
of its stretches between white space, one after another. The library's normaliser and word pattern cost
more than its merging; stretches of plain Latin letters, digits and signs therefore go straight to
the merging, and all others through the whole library. Byte-level vocabularies are only counted here.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumops.llm.byte_bpe import letter_bytes, words_of

#: Words that one of a worker's two generations of remembered ones holds, with their ids or only
#: their counts. Counting often follows other steps in the same workers, so it leaves them more memory.
REMEMBERED, COUNTED = 700_000, 200_000

#: Lower-case Latin text whose parts do not depend on the version of the Unicode tables.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class _Recent(dict):
    """A dictionary that computes missing values and forgets those not asked for lately."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def most(self) -> int:
        return REMEMBERED

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most():
            self.older = dict(self)
            self.clear()
        if len(key) < 64:
            self[key] = value
        return value


class _Parts(_Recent):
    """Ids of runs of letters, single digits and runs of signs."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = {b: letter for letter, b in letter_bytes().items()}
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def compute(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(letters)])


class WordTokens(_Recent):
    """Maps a stretch of UTF-8 bytes without white space to its ids, packed as little-endian
    unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.parts = _Parts(self.tokenizer)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts in which a special token may stand are left to the library.
        self.special = re.compile("|".join(special) or "(?!)")

    def compute(self, stretch: bytes) -> bytes:
        text = stretch.decode()
        if _PLAIN.fullmatch(text) and not self.special.search(text):
            return b"".join(map(self.parts.__getitem__, _PARTS.findall(text.lower())))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        return b"".join(map(self.__getitem__, text.encode().split()))


class WordCounts(_Recent):
    """Maps a word with its leading space to the number of its tokens in a byte-level vocabulary."""

    def __init__(self, vocabulary: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(vocabulary)
        self.model = tokenizer.model
        self.letters = {b: letter for letter, b in letter_bytes().items()}
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def most(self) -> int:
        return COUNTED

    def compute(self, word: str) -> int:
        return len(self.model.tokenize(word.encode().decode("latin-1").translate(self.letters)))

    def count(self, text: str) -> int:
        """The tokens of a whole text; the string of a special token is one."""
        runs = self.special.split(text)
        return len(runs) - 1 + sum(sum(map(self.__getitem__, words)) for run in runs for words in words_of(run))


@lru_cache(maxsize=2)
def load_counts(vocabulary: str) -> WordCounts:
    """One counter for each Python worker."""
    return WordCounts(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens): the tokens of each whole text; null and empty texts have none.

    ``vocabulary`` is the text of a byte-level tokenizer file. Other columns are not read.
    """
    def run(batches):
        counts = load_counts(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([counts.count(t.as_py() or "") for t in batch["text"]], pa.int64())], ["id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def load(vocabulary: str) -> WordTokens:
    """One encoder for each Python worker."""
    return WordTokens(vocabulary)
