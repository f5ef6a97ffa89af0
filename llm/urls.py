"""Allow and block URLs by rules on hosts and path prefixes.

A host's labels in reverse, followed by a path, are a canonical key
(``org.example/es/``), so that all URLs under a rule lie in one interval of keys: from
the rule's own key to that key followed by the highest byte. Intervals of
prefixes either nest or lie apart.

Rules and URLs are sorted together by key and swept once. The number of rules
open at a key is the height of a stack, and the rule last opened at that height
is its top: the longest prefix of the key. A URL takes part with one key for each parent
domain that a rule may name, as a rule with a path also fits subdomains.

The sweep is cut into sections that hold bounded shares of a domain's URLs.
Each section gets all rules of its domain, and is large enough that
these copies never outnumber the URLs. A domain with most of all URLs
is therefore swept by many tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.staging import stage

#: URLs of one domain that are swept together, at least.
SECTION = 20_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _reversed(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Find the longest rule that fits each URL.

    ``pages`` has ``page_id`` and ``url``. ``rules`` has ``host``, ``path`` and
    ``verdict``; a rule fits URLs of its host and all subdomains whose path starts with
    its path. The longest rule (host and path together; of equally long ones
    the one with the longer host) decides. If a rule is
    given with several verdicts, the last in alphabetical order holds, so
    ``block`` goes before ``allow``. Rules with a null are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    rule, or null) and ``verdict`` for every row of ``pages``, repeated rows
    and null ids included. URLs without a rule, null ones too, get ``otherwise``.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))

    rules = rules.where("host is not null and path is not null and verdict is not null")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(
        F.array_join(_reversed(F.col("host")), ".").alias("domain"),
        F.col("path").cast("binary").alias("first"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            F.length("host").alias("host_size"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    )
    named = rules.groupBy("domain").agg(F.count("*").alias("rules"))
    deepest = named.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0

    names = _reversed(F.col("host"))
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(deepest, 1)))), lambda k: F.array_join(F.slice(names, 1, k), ".")
    )
    keys = pages.select("host", "path").distinct().select("host", "path", F.explode(parents).alias("domain"))
    keys = stage(keys.join(named.select("domain"), "domain", "left_semi"), "url-keys")

    sections = keys.groupBy("domain").agg(F.count("*").alias("urls")).join(named, "domain")
    sections = sections.select(
        "domain", F.ceil(F.col("urls") / F.greatest("rules", F.lit(SECTION))).cast("int").alias("sections")
    )
    urls = keys.join(sections, "domain").select(
        "domain",
        F.pmod(F.xxhash64("host", "path"), F.col("sections")).cast("int").alias("section"),
        F.col("path").cast("binary").alias("key"),
        F.lit(0).alias("opens"),
        "host",
        "path",
        F.lit(None).cast(rules.schema["found"].dataType).alias("found"),
    )
    # no text holds the byte FF, so the rule's interval ends right after its last key
    edges = F.array(
        F.struct(F.col("first").alias("key"), F.lit(1).alias("opens"), "found"),
        F.struct(F.concat("first", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("opens"), F.lit(None).alias("found")),
    )
    bounds = rules.join(sections, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("sections") - 1)).alias("section"), edges.alias("edges")
    )
    bounds = bounds.select("domain", "section", F.inline("edges"))

    sweep = Window.partitionBy("domain", "section").orderBy("key", F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0)
    stack = Window.partitionBy("domain", "section", "height").orderBy("key", F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        urls.unionByName(bounds, allowMissingColumns=True)
        .withColumn("height", F.sum("opens").over(sweep))
        .withColumn("found", F.last("found", ignorenulls=True).over(stack))
        .where("opens = 0 and height > 0")
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")
    )


#: Verdicts of ``pages`` by the table ``rules``, in DuckDB's SQL.
URL_VERDICTS_SQL = """
WITH rest AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest FROM pages),
hosts AS (SELECT page_id, rest, regexp_extract(rest, '^[^/?#]*') AS host FROM rest),
urls AS (SELECT row_number() OVER () AS row, page_id,
                translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                regexp_extract(substr(rest, length(host) + 1), '^[^?#]*') AS path FROM hosts)
SELECT page_id, any_value(u.host) AS host, any_value(u.path) AS path,
       max_by(r.host || r.path, 1000000 * length(r.host || r.path) + length(r.host)) AS rule,
       coalesce(max_by(r.verdict, 1000000 * length(r.host || r.path) + length(r.host)), 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY row, page_id
"""
