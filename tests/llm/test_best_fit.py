import os
import random
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from forumops.llm import best_fit, word_tokens
from forumops.llm.byte_bpe import read_vocabulary

#: Made-up texts: signs, white space of many kinds, capitals that change length, special tokens.
ODD = [None, "", " \n\t ", "It's ÉTÉ, l'été; 42nd!", "a\x0bb\x0cc\x1cd\x85e f\xa0g", "İSTANBUL ΑΣ ΑΣ. é ́x", "don't<|endoftext|>'S <|x|> '''s's",
       "１２ ½ ² ª µ × ÷ ÿ Ÿ ß ẞ", "日本語 text 😀😀", "x\x00y ﻿ z​", "AbcÀÖØ" * 40, "well " * 9000]


def plain_best_fit(sizes, capacity):
    """Room left in each sequence when pieces are placed one by one."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= size
        else:
            rooms.append(capacity - size)
    return sorted(rooms)


def test_plan_fills_sequences_like_single_placing():
    rnd = random.Random(5)
    for _ in range(300):
        capacity = rnd.randrange(1, 40)
        counts = {s: rnd.randrange(1, 12) for s in rnd.sample(range(1, capacity + 1), rnd.randrange(1, capacity + 1))}
        used = defaultdict(list)
        plan = sorted(best_fit.best_fit_plan(counts, capacity))
        for size, count in counts.items():
            rows = [r for r in plan if r[0] == size]
            assert rows[0][1] == 0
            for (_, first, sequence, offset, each), after in zip(rows, [*[r[1] for r in rows[1:]], count], strict=True):
                for k in range(after - first):
                    used[sequence + k // each].append((offset + k % each * size, size))
        for parts in used.values():
            at = 0
            for offset, size in sorted(parts):
                assert offset == at
                at += size
            assert at <= capacity
        assert sorted(capacity - sum(s for _, s in parts) for parts in used.values()) == plain_best_fit([s for s, n in counts.items() for _ in range(n)], capacity)


def test_ids_equal_those_of_the_library():
    vocabulary = read_vocabulary(None, "word_bpe_49k.json")
    library, tokens = Tokenizer.from_str(vocabulary), word_tokens.WordTokens(vocabulary)
    rnd = random.Random(6)
    letters = "aeEst'’.,-;09éÉßÿ×÷ªµ½ \ńΣςİǅŉK<|>"
    for text in [t or "" for t in ODD] + ["".join(rnd.choices(letters, k=rnd.randrange(30))) for _ in range(4000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert tokens.ids(text) == struct.pack(f"<{len(ids)}I", *ids), text


def test_counts_equal_those_of_the_library(spark):
    vocabulary = read_vocabulary(None, "byte_bpe_50k.json")
    library, rnd = Tokenizer.from_str(vocabulary), random.Random(6)
    texts = ODD + ["".join(rnd.choices("aeEst'’.,-;09éÉß½  \n\x85\xa0Ω<|>", k=rnd.randrange(40))) for _ in range(2000)]
    docs = spark.createDataFrame([(k, t, 3) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for r in word_tokens.count_tokens(docs, vocabulary).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids), texts[r.doc_id]


def test_old_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED", 3)
    vocabulary = read_vocabulary(None, "word_bpe_49k.json")
    tokens, text = word_tokens.WordTokens(vocabulary), "one two three four one two five six seven one"
    ids = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert tokens.ids(text) == struct.pack(f"<{len(ids)}I", *ids) and len(tokens) <= 3 and len(tokens.older) <= 3


def test_document_sequences_hold_every_token_once(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(best_fit, "SHARD_ROWS", 50)
    rnd = random.Random(7)
    texts = ODD + [" ".join(rnd.choices(["alpha", "beta,", "it's", "42"], k=rnd.randrange(900))) for _ in range(300)] + ["same text"] * 40
    spark.createDataFrame([(k, t, 0, -1) for k, t in enumerate(texts)], "doc_id long, text string, offset int, size int").repartition(5).write.parquet(f"{tmp_dir}/documents.parquet")
    rows = best_fit.document_sequences(spark, tmp_dir).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 2048):
            part = ids[at: at + 2048]
            expected.add((k, at // 2048, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert len(rows) == len(expected) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) == len(plain_best_fit([r.length for r in rows], 2048))


def test_odd_lengths_and_empty_table(spark):
    rows = best_fit.pack(spark.createDataFrame([(1, None), (2, 0), (3, 99), (3, 99), (4, 9)], "id int, length int"), capacity=10).collect()
    assert len(rows) == 5 and len({r.sequence_id for r in rows}) == 4
    assert best_fit.pack(spark.createDataFrame([], "id int, length int")).collect() == []
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.token_pieces(docs, read_vocabulary(None, "word_bpe_49k.json")).collect() == []
