from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from llm.fingerprints import PrefixHashes, common_extension, fingerprint, fingerprint_neighbours, likeness, same_span

few_letters = st.text("ab😀", max_size=40)


@given(few_letters, few_letters, st.integers(0, 40), st.integers(0, 40), st.integers(0, 40))
def test_spans_compare_as_their_text_does(a, b, i, j, length):
    i, j = min(i, len(a)), min(j, len(b))
    x, y = PrefixHashes(a), PrefixHashes(b)
    whole = i + length <= len(a) and j + length <= len(b)
    assert same_span(x, i, y, j, length) == (whole and a[i : i + length] == b[j : j + length])
    common = next((k for k, (p, q) in enumerate(zip(a[i:], b[j:])) if p != q), min(len(a) - i, len(b) - j))
    assert common_extension(x, i, y, j) == common


def test_likeness_follows_the_common_part():
    text = "".join(chr(97 + i * i % 23) for i in range(4000))
    other = "".join(chr(65 + i * i % 19) for i in range(4000))
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(other)) < 0.01
    for part in (500, 2000, 3500):
        edited = text[:part] + other[part:]
        assert abs(likeness(fingerprint(text), fingerprint(edited)) - part / 4000) < 0.1
        assert abs(likeness(fingerprint(text), fingerprint(edited[::-1])) - 0) < 0.1
    assert fingerprint(None) == fingerprint("")


def test_neighbours_against_plain_python(spark):
    texts = {i * 7 - 20: "né😀 x"[i % 6 :] * (i * i % 50) for i in range(60)} | {1 << 60: "long " * 30_000, 3: None}
    docs = spark.createDataFrame([(k, v, "extra") for k, v in texts.items()], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in fingerprint_neighbours(docs.repartition(3)).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    for own, after in zip(order, order[1:] + order[:1], strict=True):
        text, half = texts[own] or "", len(texts[own] or "") // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        row = got[own]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert row.near_next == likeness(fingerprint(text), fingerprint(texts[after]))


def test_repeated_null_and_no_rows(spark):
    odd = spark.createDataFrame([(None, "a"), (None, None), (5, "b"), (5, "b")], "doc_id long, text string")
    assert fingerprint_neighbours(odd).count() == 4
    assert fingerprint_neighbours(odd.limit(0)).count() == 0
