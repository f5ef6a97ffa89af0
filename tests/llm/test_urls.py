"""URL rules against the same rules in SQL."""

from __future__ import annotations

import random

import duckdb

from llm import urls
from llm.urls import URL_VERDICTS_SQL, judge_urls

RULE = "host string, path string, verdict string"


def compare(spark, pages, rules):
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(rules, RULE))
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    con = duckdb.connect()
    con.execute("create table pages (page_id long, url varchar)")
    con.execute("create table rules (host varchar, path varchar, verdict varchar)")
    for table, rows, width in (("pages", pages, 2), ("rules", rules, 3)):
        if rows:
            con.executemany(f"insert into {table} values ({', '.join('?' * width)})", rows)
    assert got == sorted(con.execute(URL_VERDICTS_SQL).fetchall(), key=repr)
    return got


def test_nested_rules_on_random_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "SECTION", 40)
    rng = random.Random(3)
    name = lambda n: ".".join(rng.choice(["a", "b", "ab", "com"]) for _ in range(rng.randint(1, n)))
    path = lambda n: "/" + "".join(rng.choice("ab/é") for _ in range(rng.randint(0, n)))
    rules = {(name(3), path(4)): rng.choice(["allow", "block"]) for _ in range(120)}
    pages = [(i, f"http://{name(5)}{path(8)}{rng.choice(['', '?q=/a', '#/b'])}") for i in range(800)]
    got = compare(spark, pages, [(*k, v) for k, v in rules.items()])
    assert {row[4] for row in got} == {"allow", "block"}


def test_odd_urls(spark):
    pages = [
        (1, None), (2, ""), (3, "no scheme.org/"), (4, "http://"), (5, "HTTP://WWW.Example.ORG/ES/"), (6, "x://org"),
        (7, "x://org/"), (7, "x://org/"), (None, "x://a.org/x"), (8, "x://notorg/"), (9, "x://org:80/"), (10, "x://a..org/\n/x"),
        (11, "x://y://org/"), (12, "x://org?/"), (13, "x://" + "a." * 3000 + "org/" + "z" * 100_000),
    ]
    got = compare(spark, pages, [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/E", "block")])
    assert (5, "www.example.org", "/ES/", "example.org/E", "block") in got
    assert (4, "", "", None, "allow") in got


def test_empty_tables_and_extra_columns(spark):
    pages = spark.createDataFrame([(1, "x://a/b", "own", 5)], "page_id long, url string, rule string, height int")
    rules = spark.createDataFrame([("a", "/", "block"), ("a", "/", "allow"), (None, "/", "block")], RULE)
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, "a", "/b", "a/", "block")]
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "a", "/b", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
