import pandas as pd
import pytest

from llm.mixture import mixture_report, source_targets


def test_targets_stop_at_the_limit_and_share_the_rest():
    sizes = pd.DataFrame({"source": [None, "b", "a"], "size": [1000, 1000, 10]})
    got = source_targets(sizes, (3, 1, 2), 1.5, 2).set_index("source", drop=True).target
    # in order a, b, null with weights 3, 1, 2: a stops at 20; b gets a third and null two thirds of the rest
    assert got.tolist() == pytest.approx([20, (3015 - 20) / 3, (3015 - 20) * 2 / 3])


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i * i % 997), None if i % 3 == 0 else f"s{i % 5}", 1.0) for i in range(4000)]
    rows += [(9001, None, "s1", 1.0), (9002, "", "s1", 1.0), (9003, "w w\x0bw", "z", 1.0), (9004, "w " * 20_000, "s2", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    first, again = mixture_report(docs).toPandas(), mixture_report(docs.repartition(7)).toPandas()
    order = ["doc_id"]
    pd.testing.assert_frame_equal(
        first.sort_values(order).reset_index(drop=True), again.sort_values(order).reset_index(drop=True)
    )
    assert len(first) == len(rows)
    assert first.set_index("doc_id")["size"].loc[[9001, 9002, 9003]].tolist() == [0, 0, 2]
    assert (first.taken <= 2 * first["size"]).all()
    by = first.merge(docs.select("doc_id", "source").toPandas()).fillna({"source": "-"}).groupby("source")
    assert by.target.nunique().eq(1).all()
    assert (by.taken.sum() - by.target.first()).abs().max() < 0.01 * by.target.first().max()
    assert by.target.first().sum() == pytest.approx(1.5 * first["size"].sum())


def test_no_rows(spark):
    assert mixture_report(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
