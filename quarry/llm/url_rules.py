"""Web addresses allowed or blocked by a curated list, and else by mined association rules.

Curated rules name a host and the start of a path.  They hold for the host and
its subdomains, and the longest fitting rule wins.

For other addresses, rules are mined from labelled ones:

1. An address becomes a set of tokens: every label of its host, every folder,
   every query key and its value, the file ending and the fragment.
2. Tokens that the same labelled addresses have are one item, as no label could
   tell them apart.  So a long beginning that many addresses share is one item too,
   and doesn't multiply the combinations.
3. FP-growth finds combinations of items that are frequent among bad addresses.
   Those whose confidence over all labelled addresses is high enough are rules.
4. Each rule is posted under its rarest item, so an address meets only the rules
   that share that item with it.

Addresses are judged by their text alone: page ids may repeat or be null, and an
address that is labelled more than once is bad if one of its labels says so.  A null
address, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.workspace import read_table, scratch_dir

#: Least share of the bad addresses that have a combination, and least share of bad ones among those that have it.
SUPPORT, CONFIDENCE = 0.01, 0.7

#: Bad addresses that a rule has to rest on, however few there are in all.
LEAST_ADDRESSES = 5


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return f"{self.host}{self.path}"


CURATED = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def split_address(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_tokens(url: Column) -> Column:
    """The distinct tokens of an address, such as ``host=example``, ``folder=en``, ``key=page`` and ``query=page=2``."""
    host, path = split_address(url)
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    kinds = {
        "host": F.split(host, r"\."),
        "folder": F.split(F.regexp_extract(path, r"(?s)^(.*)/", 1), "/"),
        "ending": F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        "key": F.transform(query, lambda x: F.substring_index(x, "=", 1)),
        "query": F.filter(query, lambda x: F.contains(x, F.lit("="))),
        "fragment": F.array(F.regexp_extract(url, r"(?s)^[^#]*#(.*)$", 1)),
    }
    named = lambda name, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(name + "="), x))
    return F.coalesce(F.array_distinct(F.concat(*(named(n, p) for n, p in kinds.items()))), F.array().cast("array<string>"))


def _with_tokens(addresses: DataFrame) -> DataFrame:
    return addresses.select("*", F.explode(address_tokens(F.col("url"))).alias("token"))


def frequent_items(labelled: DataFrame) -> DataFrame:
    """``token``, ``item`` and ``n`` of tokens that enough bad addresses (``url``, ``bad``) have; ``n`` counts all addresses.

    An address has at most as many tokens as characters, and a frequent token is in a
    share of ``SUPPORT`` of the bad ones.  So there are at most ``1 / SUPPORT`` times
    as many as the average length of an address, however many addresses there are.
    """
    least = F.greatest(F.lit(LEAST_ADDRESSES), F.lit(SUPPORT * labelled.where("bad").count()))
    # Two sums of hashes tell which addresses have a token.
    owners = [F.sum(F.xxhash64(F.lit(seed), "url").cast("decimal(38,0)")).alias(f"owners{seed}") for seed in (1, 2)]
    tokens = _with_tokens(labelled).groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), *owners)
    same = Window.partitionBy("n", "owners1", "owners2")
    return tokens.where(F.col("n_bad") >= least).select("token", F.min("token").over(same).alias("item"), "n")


def with_items(addresses: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct addresses that have an item, with all of theirs as ``items``."""
    found = _with_tokens(addresses).join(F.broadcast(items), "token")
    return found.groupBy(addresses.columns).agg(F.array_sort(F.collect_set("item")).alias("items"))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``addresses`` with each ``rule`` whose items they all have (``items``)."""
    posted = addresses.select("*", F.explode("items").alias("posted")).join(rules.withColumnRenamed("items", "needed"), "posted")
    return posted.where(F.size(F.array_except("needed", "items")) == 0).drop("posted", "needed")


def mine_rules(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frequent items, and the rules (``rule``, ``items``, ``posted``) found in rows of ``url`` and ``bad``."""
    spark = labelled.sparkSession
    folder = scratch_dir(spark, "address-rules")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    labelled = stored(labelled.where("url is not null and bad is not null").groupBy("url").agg(F.max("bad").alias("bad")), "labelled")
    items = stored(frequent_items(labelled), "items")
    known = stored(with_items(labelled, items), "known")
    sets = FPGrowth(minSupport=SUPPORT, itemsCol="items").fit(known.where("bad").select("items")).freqItemsets.select(F.array_sort("items").alias("items"))
    common = items.select(F.col("item").alias("posted"), "n").distinct()
    places = sets.select("items", F.explode("items").alias("posted")).join(F.broadcast(common), "posted").groupBy("items").agg(F.min_by("posted", F.struct("n", "posted")).alias("posted"))
    rules = stored(places.withColumn("rule", F.array_join("items", " ")), "combinations")
    hits = match_rules(known, rules).groupBy("rule").agg(F.count_if("bad").alias("n_bad"), F.count("*").alias("n"))
    good_enough = (F.col("n_bad") >= LEAST_ADDRESSES) & (F.col("n_bad") >= CONFIDENCE * F.col("n"))
    return items, stored(rules.join(hits.where(good_enough), "rule", "left_semi"), "rules")


def judge_addresses(pages: DataFrame, labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (``id``, ``url``).

    ``labelled`` has ``url`` and ``bad``.  ``rule`` is the curated rule that
    decided; addresses without one are blocked if a mined rule fits.
    """
    items, mined = mine_rules(labelled.select("url", "bad"))
    host, path = split_address(F.col("url"))
    parts = pages.select("id", "url", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("curated", curated_rule(F.col("host"), F.col("path"), rules))
    open_cases = parts.where("curated is null").select("url").distinct()
    blocked = match_rules(with_items(open_cases, items), mined).groupBy("url").agg(F.min("rule").alias("mined_rule"))
    verdict = F.coalesce("curated.verdict", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    return parts.join(blocked, "url", "left").select("id", "host", "path", F.col("curated.rule").alias("rule"), verdict.alias("verdict"), "mined_rule")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page.

    The last number in an address is that of the document on the page; pages of
    documents that are labelled toxic or of low quality are the bad examples.
    """
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    document = F.regexp_extract(split_address(F.col("url"))[1], r"/([0-9]{1,18})(?:\.[a-z]+|/)?$", 1).try_cast("long")
    labelled = pages.withColumn("doc_id", document).join(labels, "doc_id").select("url", "bad")
    return judge_addresses(pages, labelled, CURATED).withColumnRenamed("id", "page_id")
