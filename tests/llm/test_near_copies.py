import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from llm.align import bags, edit_distance, fewest_edits, similar
from llm.near_copies import drop_near_copies, near_copies
from llm.staging import stage

few_words = st.lists(st.integers(0, 3), max_size=14)


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(few_words, few_words, st.integers(0, 14))
def test_band_finds_the_edit_distance(a, b, most):
    assert edit_distance(np.array(a), np.array(b), most) == min(plain_distance(a, b), most + 1)
    limit = int(0.2 * max(len(a), len(b)) + 1e-9)
    assert similar(np.array(a, np.uint16), np.array(b, np.uint16), 0.8) == (plain_distance(a, b) <= limit)


@given(few_words, few_words, st.sampled_from([1, 300]))
def test_word_counts_never_ask_for_too_many_edits(a, b, times):
    both = bags(np.array(a * times + b * times, np.uint64), np.cumsum([0, len(a) * times, len(b) * times]))
    assert fewest_edits(both[:1], both[1:])[0] <= plain_distance(a, b) * times


def invented(n, rng):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def edited(words, part, rng):
    return [w if rng.random() > part else f"e{rng.randrange(9000)}" for w in words]


def test_groups_against_all_pairs(spark):
    rng = random.Random(4)
    common = invented(60, rng)
    texts = []
    for size in (30, 80, 200, 500):
        base = invented(size, rng)
        texts += [base] + [edited(base, part, rng) for part in (0.02, 0.05, 0.08, 0.4)]
    texts += [common + invented(40, rng) for _ in range(30)]  # a shared passage makes no copy
    texts += [texts[2][::-1], texts[0], texts[0], ["one"], ["one"], ["one", "two"]]
    rows = [(500 - i, " ".join(t), "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, " ", "x"), (902, "", "x")]
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(texts):
        for j in range(i):
            if plain_distance(a, texts[j]) <= int(0.2 * max(len(a), len(texts[j])) + 1e-9):
                low, high = sorted((group[500 - i], group[500 - j]))
                group = {k: low if v == high else v for k, v in group.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_id string")
    got = {r.doc_id: (r.group_id, r.kept) for r in near_copies(docs).collect()}
    assert got == {k: (v, k == v) for k, v in group.items()}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_case_and_punctuation_do_not_count_and_long_texts(spark):
    long = " ".join(invented(30_000, random.Random(1)))
    rows = [(1, long), (2, long.upper().replace(" ", ", ")), (None, long), (4, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (2, 1, False), (4, 4, True)]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_down_to_the_lowest_similarity_are_found(spark):
    rng = random.Random(6)
    rows = []
    for k in range(240):
        base = invented((20, 100, 400)[k % 3], rng)
        changed = list(base)
        edits = len(base) * (10, 15, 20, 20)[k // 3 % 4] // 100
        evenly = range(2, len(base), 5)
        for i in evenly if k // 3 % 4 == 3 else rng.sample(range(len(base)), edits):
            changed[i] = "changed"
        rows += [(2 * k, " ".join(base)), (2 * k + 1, " ".join(changed))]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i // 2 * 2 for i, _ in rows}


def test_pairs_that_were_aligned_are_not_dealt_again(spark, monkeypatch):
    rng = random.Random(8)
    rows, staged = [], {}
    for k in range(40):  # two texts with half of their words in common are no copies
        common = invented(60, rng)
        rows += [(2 * k + i, " ".join(common + invented(60, rng))) for i in range(2)]

    def counted(df, purpose):
        written = stage(df, purpose)
        staged.setdefault(purpose, []).append(written.count())
        return written

    monkeypatch.setattr("llm.near_copies.stage", counted)
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.kept for r in got)
    assert staged["shared-buckets"][0] > 0
    assert staged["mixed-buckets"] == [0]
