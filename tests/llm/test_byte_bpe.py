import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from forumops.llm import byte_bpe

# Made-up texts: mixed scripts, white space, endings, long words and the special token's string.
TEXTS = [None, "", " ", "\n\n \t x", "It's they'll I'D", "a" * 5000, "ab" * 900 + "é", "中文 и ß 😀‍ ²½ 12,5", "<|endoftext|>",
         " a<|endoftext|><|endoftext|> b <|endoftext", "==== ----- ####\r\n\x85\x1c　 end ", "word " * 120_000]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(None, "byte_bpe_50k.json")


def test_round_trip_equals_the_tokenizers_library(spark, vocabulary):
    rnd = random.Random(5)
    texts = TEXTS + ["".join(rnd.choice("aabthe ions\n  .'s1é中😀") for _ in range(rnd.randrange(300))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_long_words_are_written_in_parts(vocabulary):
    encoder, _, _ = byte_bpe.load(vocabulary)
    kept = []
    encoder_back = encoder._back
    word = bytes(random.Random(1).choice(b"aabthereingon") for _ in range(20_000))
    try:
        encoder._back = lambda last, start, end: kept.append(len(last)) or encoder_back(last, start, end)
        assert b"".join(encoder.tokens(word)) == word
    finally:
        del encoder._back
    assert len(kept) > 20 and max(kept) <= 4 * (encoder.longest + encoder.lookahead)


def test_ids_that_form_no_text(spark, vocabulary):
    half = np.array([byte_bpe.load(vocabulary)[0].pieces[b"\xc3"]], "<u4").tobytes()
    rows = byte_bpe.decode(spark.createDataFrame([(1, half), (2, None)], "doc_id long, token_ids binary"), vocabulary).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "�", 2: ""}


def test_query_gives_digests(spark, sf001):
    row = byte_bpe.byte_pair_round_trip(spark, sf001).where("doc_id = 7").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id = 7").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() and row.n_tokens > 0
