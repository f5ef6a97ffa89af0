"""Labels missing from the vocabulary, with suggestions."""

from __future__ import annotations

import pytest

from areapanel import jobs
from areapanel.plans import labels
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(jobs.unknown_labels(spark, folder), folder, labels.UNKNOWN_LABELS_SQL)


def test_suggestions(spark):
    # made-up labels: other case, decomposed accent, odd spaces, two candidates, no candidate
    known = [("kind", "Café Bar"), ("kind", "Bar"), ("kind", "BAR"), ("other", "Hotel")]
    found = ["CAFÉ  bar ", "bar", "Bar", "Hotel", " ", "", None, "bar"]
    got = labels.unknown_labels(
        {"t": spark.createDataFrame([(x,) for x in found], "c string")},
        spark.createDataFrame(known, "domain string, label string"),
        {"kind": ("t", "c", False)},
    )
    assert sorted(map(tuple, got.collect())) == [
        ("kind", " ", 1, None),
        ("kind", found[0], 1, "Café Bar"),
        ("kind", "Hotel", 1, None),
        ("kind", "bar", 2, None),
    ]
