import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from llm.tokens import SPLIT_PATTERN, attribute, encode_whole, line_tokens, read_ranks, section_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = {1: "One line\n\n\nand  another 日本語\n", 2: "", 3: None, 4: "x" * 9, 5: "word né 😀\n" * 20_000, 6: "\n"}


@pytest.fixture(scope="module")
def bpe():
    with open(RANKS, "rb") as file:
        return tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})


def test_rules_for_a_token_that_crosses_a_border():
    ends, borders = np.array([2, 5, 8]), np.array([3, 3, 8])  # the second section is empty
    assert attribute(ends, borders, "first").tolist() == [2, 0, 1]
    assert attribute(ends, borders, "most").tolist() == [1, 0, 2]
    assert attribute(ends, borders, "share") == pytest.approx([1 + 1 / 3, 0, 1 + 2 / 3])


def by_letter(bpe, text, lengths):
    """Give each token to sections letter by letter, as the rule "most" does."""
    section = [k for k, n in enumerate(lengths) for _ in range(n)]
    counts, at = [0] * len(lengths), 0
    data, letters = text.encode(), []
    for i, c in enumerate(text):
        letters += [i] * len(c.encode())
    for token in bpe.encode_ordinary(text):
        size = len(bpe.decode_single_token_bytes(token))
        own = [i for i in dict.fromkeys(letters[at : at + size]) if at == 0 or letters[at - 1] != i] or [letters[at]]
        held = [section[i] for i in own]
        counts[max(sorted(set(held)), key=held.count)] += 1
        at += size
    assert at == len(data)
    return counts


def test_lines_against_counting_by_letter(spark, bpe):
    docs = spark.createDataFrame([(k, v, 0) for k, v in TEXTS.items()], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in line_tokens(docs, RANKS).collect()}
    assert set(got) == set(TEXTS)
    for k, text in TEXTS.items():
        assert got[k].n_tokens == len(bpe.encode_ordinary(text or "")) == sum(got[k].section_tokens)
        lines = (text or "").split("\n")
        lengths = [len(x) + 1 for x in lines[:-1]] + [len(lines[-1])]
        if text and k != 5:
            assert got[k].section_tokens == by_letter(bpe, text, lengths)


def test_missing_sections_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c")], "doc_id long, text string")
    parts = F.when(F.col("doc_id") == 1, F.array(F.lit(2)))
    assert [r.section_tokens for r in section_tokens(docs, parts, RANKS).sort("doc_id").collect()] == [[2, 1], [3]]
    assert line_tokens(docs.limit(0), RANKS).count() == 0
    with pytest.raises(ValueError, match="rule"):
        section_tokens(docs, parts, RANKS, "last")


def test_very_long_white_space(spark, bpe):
    text = "a" + " " * 2_000_000 + "b\n" + "\t" * 20_000 + "\x1c" + " " * 12_000
    row = line_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).first()
    assert row.n_tokens == sum(row.section_tokens)
    short = "a" + " " * 12_000 + "b\n" + "\u00a0" * 11_000 + "\x1c " + " " * 12_000
    assert encode_whole(bpe, short) == bpe.encode_ordinary(short)
