import itertools

from forumops.llm import byte_bpe, piece_counts


def greedy(word, pieces, mark):
    """Number of pieces by trying the longest first; an impossible word is one unknown token."""
    at = n = 0
    while at < len(word):
        for end in range(len(word), at, -1):
            if (mark if at else b"") + word[at:end] in pieces:
                break
        else:
            return 1
        at, n = end, n + 1
    return n


def test_counts_of_all_short_words():
    for pieces in ({b"a", b"b", b"ab", b"abba", b"bab", b"aabb"}, {b"a", b"ab", b"abab", b"ba"}, {b"abc", b"b", b"c", b"bcab"}):
        counter = piece_counts.PieceCounter(pieces)
        for size in range(8):
            for word in map(bytes, itertools.product(b"abc", repeat=size)):
                assert counter.count(word) == greedy(word, pieces, b""), (pieces, word)


def test_marked_pieces_inside_words():
    pieces = {b"a", b"ab", b"abba", b"##a", b"##b", b"##bb", b"##ba", b"##abb"}
    counter = piece_counts.PieceCounter(pieces, b"##")
    for size in range(8):
        for word in map(bytes, itertools.product(b"abc", repeat=size)):
            assert counter.count(word) == greedy(word, pieces, b"##"), word


def test_texts(spark):
    vocabulary = byte_bpe.read_vocabulary(None, "byte_bpe_50k.json")
    texts = [None, "", "the", " the  the\nthe", "é中😀" * 3, "a" * 3000, "the cat " * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = set(byte_bpe.load(vocabulary)[0].pieces)
    expected = {k: sum(greedy(w.encode(), pieces, b"") for part in byte_bpe.words_of(t or "") for w in part) for k, t in enumerate(texts[:-1])}
    rows = {r.doc_id: r.n_tokens for r in piece_counts.count_pieces(docs, vocabulary).collect()}
    assert {k: n for k, n in rows.items() if k < 6} == expected and rows[6] == 120_001
