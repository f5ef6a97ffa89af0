"""Periodic runs against a search through all periods and places."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from llm.runs import collapse_runs, run_digests


def all_runs(words: list[str], least_words: int, least_times: int) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // least_times + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_words, least_times * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str]:
    rng = random.Random(5)
    out = ["", "a", "a " * 5, "a " * 6, "\t\n a\x0b" * 9, "é b " * 7 + "x", "a b " * 4, "A a " * 2 + "a a a a a a"]
    for _ in range(300):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdé") for _ in range(rng.randint(1, 80))]
        for _ in range(rng.randint(0, 3)):
            at, size = rng.randrange(len(words)), rng.randint(1, 6)
            words[at:at] = words[at : at + size] * rng.randint(2, 8)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (9, 3)])
def test_against_all_periods(spark, least):
    rows = list(enumerate(texts()))
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), *least).collect()
    assert len(got) == len(rows)
    for row in got:
        words = rows[row.doc_id][1].encode().split()
        words = [w.decode() for w in words]
        expected = all_runs(words, *least)
        assert [tuple(r) for r in row.runs] == expected, words
        assert row.collapsed == collapsed(words, expected)
        assert row.n_words == len(words)


def test_long_and_odd_rows(spark):
    long = " ".join(str(i) for i in range(3000)) + " "
    rows = [(1, None, 3), (None, long * 4, 3), (2, "b " * 200_000, 3), (2, "b " * 200_000, 3), (3, "x" * 3_000_000, 3)]
    got = run_digests(spark.createDataFrame(rows, "doc_id int, text string, runs int"))
    got = {r.doc_id: r for r in got.collect()}
    empty = sha256(b"").hexdigest()
    assert tuple(got[1])[:7] == (1, 0, None, None, None, empty, empty)
    assert (got[None].n_runs, got[None].start, got[None].length, got[None].period) == (1, 0, 12_000, 3000)
    assert got[None].exponent_milli == 4000
    assert got[None].collapsed_sha256 == sha256(long.strip().encode()).hexdigest()
    assert got[2].runs_sha256 == sha256(b"0,200000,1\n").hexdigest()
    assert got[2].collapsed_sha256 == sha256(b"b").hexdigest()
    assert got[3].n_runs == 0


def test_longest_run_of_several(spark):
    text = "x y a a a a a a q b b b b b b b r c c c c c c c"
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 9, 7, 1, 7000)
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
