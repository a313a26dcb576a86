"""URL filter: allow and block rules for hosts and paths.

A rule fits its host and all subdomains if the URL's path starts with the rule's
path. So a URL is listed if one of its shortened forms, some last labels of the
host with a start of the path, is a rule. A blocked Bloom filter of the rules drops
nearly all forms that are none; an exact join with the rules settles the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import read

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UNLISTED = "allow"
BITS_PER_RULE, BITS_SET = 16, 4
# One block of the filter is a long. A list that would need more blocks than this (1 MB) gets a
# denser filter: more forms reach the join, and the verdicts stay exact.
MAX_BLOCKS = 1 << 17

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, ``allow`` or ``block``) as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
            for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _place(form: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a form in the filter, and the bits that it sets there."""
    number = F.xxhash64(form)
    bits = F.lit(0).cast("long")
    for at in range(BITS_SET):
        bit = F.shiftrightunsigned(number, 6 * at).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.shiftrightunsigned(number, 40).bitwiseAND(blocks - 1), bits


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter: an array of ``blocks`` longs."""
    block, bits = _place(F.concat("host", "path"), blocks)
    filled = rules.select(block.alias("id"), bits.alias("bits")).groupBy("id").agg(
        F.bit_or("bits").alias("bits"))
    every = rules.sparkSession.range(blocks).join(filled, "id", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(
        F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))), lambda b: b.bits)
        .alias("filter"))


def possible_rules(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """The shortened forms of each URL that the Bloom filter takes for rules, by place ``at``.

    Each row also comes once with place 0 and a key of its own that is no rule, so that URLs
    without a rule are kept and spread evenly when they are joined with the rules.
    """
    n_rules = rules.count()
    blocks = 1
    while blocks * 64 < n_rules * BITS_PER_RULE and blocks < MAX_BLOCKS:
        blocks *= 2

    # The shapes that rules have: labels of the host and length of the path. Few, however many rules.
    shapes = rules.select(F.size(F.split("host", r"\.")), F.char_length("path")).distinct().collect()
    host, path = url_parts(url_col)
    parted = urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    forms = [F.when((F.size(F.split("host", r"\.")) >= labels) & (F.char_length("path") >= length), F.struct(
        F.substring_index("host", ".", -labels).alias("form_host"),
        F.substring("path", 1, length).alias("form_path"))) for labels, length in sorted(shapes)]
    # No host holds a slash.
    own = F.struct(F.concat(F.lit("/"), F.xxhash64("id", "host", "path").cast("string")).alias("form_host"),
                   F.lit("").alias("form_path"))
    shortened = parted.select("id", "host", "path", F.posexplode(F.array(own, *forms)).alias("at", "form"))
    block, bits = _place(F.concat("form.form_host", "form.form_path"), blocks)
    bloom = bloom_filter(rules, blocks).scalar()
    return shortened.filter((F.col("at") == 0) | (
        F.get(bloom, block.cast("int")).bitwiseAND(bits) == bits)).select("id", "host", "path", "at", "form.*")


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str,
               unlisted: str = UNLISTED) -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``; of rules that differ only in
    the verdict, blocking wins. Returns one row per input row: ``id``, ``host``,
    ``path``, ``rule`` (host and path, or null) and ``verdict`` (``unlisted`` without
    a rule). Null URLs have an empty host and path and fit no rule.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").filter(
        ~F.contains("host", F.lit("/")) & F.col("path").isNotNull())
    possible = possible_rules(urls, rules, id_col, url_col)

    # Length of the rule, then of its host, then the verdict, in one number: its maximum names the
    # rule, as the URL itself holds the rule's text. Numbers are aggregated without sorting.
    exact = rules.groupBy(F.col("host").alias("form_host"), F.col("path").alias("form_path")).agg(
        F.max((F.col("verdict") == "block").cast("long")).alias("blocked")).withColumn(
        "rank", (F.char_length(F.concat("form_host", "form_path")).cast("long") * (1 << 24)
                 + F.char_length("form_host")) * 2 + F.col("blocked")).drop("blocked")
    best = possible.join(exact, ["form_host", "form_path"], "left").groupBy("id", "host", "path").agg(
        F.max("rank").alias("rank"), F.count_if(F.col("at") == 0).alias("rows"))

    host_length = F.floor(F.col("rank") / 2).bitwiseAND((1 << 24) - 1).cast("int")
    path_length = F.floor(F.col("rank") / (1 << 25)).cast("int") - host_length
    rule = F.concat(F.substr("host", F.char_length("host") - host_length + 1),
                    F.substring(F.col("path"), F.lit(1), path_length))
    verdict = F.when(F.col("rank").isNull(), unlisted).when(
        F.col("rank") % 2 == 1, "block").otherwise("allow")
    # Equal rows were counted as one and come back as many as they were.
    return best.select("id", "host", "path", rule.alias("rule"), verdict.alias("verdict"),
                       F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))).drop("col")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return judge_urls(read(spark, tables_dir, "pages"), rule_table(spark, RULES), "page_id",
                      "url").withColumnRenamed("id", "page_id")


JUDGED_PAGES_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rests AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
parts AS (
  SELECT row_number() OVER () AS n, page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM rests),
fits AS (
  SELECT p.*, rule_host || rule_path AS rule, verdict
  FROM parts p LEFT JOIN rules r
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM fits
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC NULLS LAST) = 1
"""
