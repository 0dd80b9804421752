"""Which web pages to keep, judged by their addresses alone.

There are two kinds of rules. A site rule names a host and the start of a path;
it fits the host and all its subdomains, and of the site rules that fit an
address the longest decides. Where none fits, patterns decide: ``*`` stands for
any text and ``^`` for the start, the end or a character other than A-Z and
digits. An address that nothing fits is allowed.

Every rule is indexed by one of the words that an address must hold for the
rule to fit: the one that the fewest addresses hold. The words of an address
look up its candidate rules, and only those run as regular expressions. A rule
without such a word is a candidate everywhere.

The only shuffle that grows with the pages carries ids and addresses, and equal
rows are put together before it, so no host or address is too frequent.

Defined results: a null address, or one without ``://``, has an empty host and
path; repeated rows each get a verdict; rules of equal length are settled by the
longer host, then for ``block``. Other columns of the pages are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.decontaminate import UPPER
from treeline.llm.sizes import BROADCAST_ROWS
from treeline.session import checkpoint_root

# (verdict, host, start of the path)
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# (verdict, pattern): adverts, spam, gambling, adult content, and pages without prose
PATTERNS = [("block", p) for p in (
    "^ads^", "^adserver^", "^doubleclick^", "^spam^", "^casino^", "^poker^", "^viagra^", "^porn^", "^xxx^",
    "^login^", "^signup^", "^checkout^", "/cgi-bin/", "/wp-admin/",
)]

ANYTHING = r"(?s:.*)"
BORDER = r"(?:^|\z|[^A-Za-z0-9])"


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty if it has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([^A-Za-z0-9*^])", r"\\$1")


def _whole_words(text: Column) -> Column:
    """The words of a rule that stand between borders; a word beside ``*`` may go on in the address."""
    return F.array_distinct(F.regexp_extract_all(_lower(text), F.lit(r"(?<![a-z0-9*])([a-z0-9]+)(?![a-z0-9*])"), 1))


def compile_rules(sites: DataFrame, patterns: DataFrame) -> DataFrame:
    """Rules as (``rank``, ``verdict``, ``rule``, ``pattern``, ``regex``, ``words``); the fitting rule of highest rank decides.

    ``sites`` has ``verdict``, ``host`` and ``path``; ``patterns`` has ``verdict`` and ``pattern``.
    """
    checkpoint_root(sites.sparkSession)
    name = F.concat("host", "path")
    literal = F.replace(F.replace(_escaped(name), F.lit("*"), F.lit(r"\*")), F.lit("^"), F.lit(r"\^"))
    # A rule without a path fits the whole host only, not one that goes on.
    end = F.when(F.col("path") == "", r"(?:/|\z)").otherwise("")
    site_rules = sites.select(
        "verdict", name.alias("rule"), F.lit(None).cast("string").alias("pattern"), F.length("host").alias("host_length"),
        F.concat(F.lit(r"^(?:[^/]*\.)?"), literal, end).alias("regex"),
        _whole_words(F.concat(F.lit("^"), name, F.when(F.col("path") == "", "^").otherwise("*"))).alias("words"))
    wild = F.replace(F.replace(_escaped(F.col("pattern")), F.lit("^"), F.lit(BORDER)), F.lit("*"), F.lit(ANYTHING))
    pattern_rules = patterns.select(
        "verdict", F.lit(None).cast("string").alias("rule"), "pattern", F.lit(0).alias("host_length"),
        F.concat(F.lit("(?i)"), wild).alias("regex"),
        _whole_words(F.concat(F.lit("*"), F.col("pattern"), F.lit("*"))).alias("words"))
    order = [F.col("rule").isNotNull(), F.length(F.coalesce("rule", "pattern")), F.col("host_length"), F.col("verdict")]
    # Ids grow along the sort order; the checkpoint keeps them as they are.
    return site_rules.union(pattern_rules).orderBy(*order) \
        .select(F.monotonically_increasing_id().alias("rank"), "verdict", "rule", "pattern", "regex", "words").checkpoint()


def judge_addresses(pages: DataFrame, sites: DataFrame, patterns: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` of every page.

    ``rule`` is the site rule that decided, ``pattern`` the pattern, if one did.
    """
    rules = compile_rules(sites, patterns)
    few = rules.count() <= BROADCAST_ROWS

    def bounded(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    host, path = address_parts(F.col("url"))
    address = F.concat(host, path)
    addresses = pages.select("page_id", "url", address.alias("address"), F.split(_lower(address), "[^a-z0-9]+").alias("words"))
    # The empty word stands once in every list: for rules without a word, and to count repeated rows.
    addresses = addresses.withColumn("words", F.array_append(F.array_remove(F.array_distinct("words"), ""), ""))

    needed = rules.select("rank", F.explode_outer("words").alias("word"))
    frequency = addresses.select(F.explode("words").alias("word")) \
        .join(bounded(needed.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("held_by"))
    held_by = F.coalesce("held_by", F.lit(0).cast("long"))
    rarest = needed.join(bounded(frequency), "word", "left").groupBy("rank") \
        .agg(F.min(F.struct(held_by, F.coalesce("word", F.lit("")).alias("word")))["word"].alias("word"))
    index = rarest.join(bounded(rules.select("rank", "regex")), "rank") \
        .groupBy("word").agg(F.collect_list(F.struct("rank", "regex")).alias("candidates"))

    fitting = F.filter("candidates", lambda c: F.rlike(F.col("address"), c["regex"]))
    best = addresses.select("page_id", "url", "address", F.explode("words").alias("word")).join(bounded(index), "word", "left") \
        .select("page_id", "url", "word", F.array_max(F.transform(fitting, lambda c: c["rank"])).alias("rank")) \
        .groupBy("page_id", "url").agg(F.max("rank").alias("rank"), F.count_if(F.col("word") == "").alias("rows"))
    host, path = address_parts(F.col("url"))
    return best.join(bounded(rules.select("rank", "verdict", "rule", "pattern")), "rank", "left") \
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))) \
        .select("page_id", "url", host.alias("host"), path.alias("path"), "rule", "pattern",
                F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every page of a table folder by the rules and patterns of this module."""
    found = judge_addresses(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"),
                            spark.createDataFrame(SITE_RULES, "verdict string, host string, path string"),
                            spark.createDataFrame(PATTERNS, "verdict string, pattern string"))
    return found.select("page_id", "host", "path", "rule", "verdict", "pattern")
