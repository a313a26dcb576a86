"""URL verdicts against reference SQL and a plain reading of the rules."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tracewise.llm.url_filter import (JUDGED_PAGES_SQL, RULES, bloom_filter, judge_urls, judged_pages,
                                      possible_rules, rule_table)


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].translate({c: c + 32 for c in range(65, 91)}), rest[end:]
    path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fit = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, "allow")))


ODD = [None, "", "no scheme/en/", "http://", "http://COM/", "http://É.Example.COM/en/x?y", "a://b://net/es/",
       "http://example.com?/en/", "http://example.com#/en/", "x://.com/", "x://com./", "http://acom/",
       "http://example.com:80/en/", "http://net/es", "http://a.net/es/" + "x" * 100_000, "h://a\nb.com/\n"]


def test_odd_urls(spark):
    urls = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(ODD)] + [(None, ODD[4], "y", 2)] * 3,
                                 "page_id long, url string, host string, at int")
    got = judge_urls(urls, rule_table(spark, RULES), "page_id", "url").collect()
    want = [(i, *plain_verdict(u, RULES)) for i, u in enumerate(ODD)] + [(None, *plain_verdict(ODD[4], RULES))] * 3
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert judge_urls(urls.limit(0), rule_table(spark, RULES), "page_id", "url").count() == 0
    none = judge_urls(urls, rule_table(spark, RULES).limit(0), "page_id", "url")
    assert none.filter("rule is null and verdict = 'allow'").count() == len(want)


def test_many_rules(spark):
    rng = random.Random(8)
    names = ["a", "b", "com", "net", "x1"]
    hosts = [".".join(rng.choices(names, k=rng.randrange(1, 5))) for _ in range(400)]
    paths = ["/" + "/".join(rng.choices(names, k=rng.randrange(0, 3))) for _ in range(400)]
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in zip(hosts[:250], paths)]
    urls = [(i, f"http://{rng.choice(hosts)}{rng.choice(paths)}") for i in range(400)]
    got = judge_urls(spark.createDataFrame(urls, "i int, u string"),
                     spark.createDataFrame(rules, "host string, path string, verdict string"), "i", "u")
    assert sorted(map(tuple, got.collect())) == [(i, *plain_verdict(u, rules)) for i, u in urls]


def test_urls_without_a_rule_are_spread_over_tasks(spark):
    urls = spark.range(8000).select("id", F.concat(F.lit("http://a.org/"), F.col("id") % 3).alias("url"))
    rows = possible_rules(urls, rule_table(spark, RULES), "id", "url")
    dealt = rows.repartition(8, "form_host", "form_path").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in dealt) == 8000 and max(r["count"] for r in dealt) < 2000


def test_filter_is_a_small_array(spark):
    assert len(bloom_filter(rule_table(spark, RULES), 2).first()[0]) == 2


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS FROM '{data_root}/{name}/pages.parquet'")
    want = con.execute(JUDGED_PAGES_SQL).fetchall()
    got = judged_pages(spark, f"{data_root}/{name}")
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
