import os
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from llm.bpe import MergedWords, decode, encode, merge, round_trip
from llm.tokens import SPLIT_PATTERN, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
with open(RANKS, "rb") as file:
    ranks = read_ranks(file.read())
plain = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@given(st.text("abeinrst é😀日́!1", min_size=1, max_size=60))
def test_merges_as_the_reference_encoder_does(word):
    assert merge(word.encode(), ranks) == plain._encode_single_piece(word)


def test_texts_against_the_reference_encoder(spark):
    letters = "".join(f"{chr(c)}a {chr(c)}{chr(c)}1\n" for c in range(1, 0x3400) if chr(c).isprintable() or c < 0xA1)
    texts = [letters, "", None, "it's  \t\n x", "\r\n\x0b\x1c\x85  　", "ab" * 20_000, "word " * 30_000, " " * 5000]
    docs = spark.createDataFrame([(i, t, "en", [1]) for i, t in enumerate(texts)], "doc_id long, text string, lang string, ids array<int>")
    ids = encode(docs, RANKS)
    assert ids.columns == ["doc_id", "lang", "ids"]
    got = {r.doc_id: r for r in ids.collect()}
    back = {r.doc_id: r.decoded for r in decode(ids, RANKS).collect()}
    digests = {r.doc_id: r for r in round_trip(docs, RANKS).collect()}
    for i, text in enumerate(texts):
        expected = plain.encode_ordinary(text or "")
        assert got[i].ids == expected
        assert back[i] == (text or "").encode()
        assert digests[i].n_tokens == len(expected)
        assert digests[i].ids_sha256 == sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_forgets_words_beyond_its_limit(monkeypatch):
    monkeypatch.setattr("llm.bpe.REMEMBERED_WORDS", 2)
    words = MergedWords(ranks)
    assert [words[w] for w in ("a", "b", "c", "a")][0] == words["a"]
    assert len(words) <= 2


def test_no_rows_and_null_ids(spark):
    assert round_trip(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
    none = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in decode(none, RANKS).sort("doc_id").collect()] == [b"", b""]
