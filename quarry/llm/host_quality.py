"""Document quality by rules, judged together with the record of the document's host.

Each document is measured once, by DataFrame functions only.  Documents that
break a rule are counted by host, and each host's rate of such documents is
shrunk towards the usual one with a beta prior fitted to all hosts, so that a
host with few documents isn't condemned for one bad page.  The host's verdict
then decides how many broken rules a document may have: a document without any
always stays, whatever its host.

Null text counts as empty, and empty text fails for having too few words.
Documents without a host count as one host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import read_table, scratch_dir

#: Words in the windows that are searched for repeats.
WINDOW = 8

#: Hosts whose shrunk rate of rule-breaking documents is higher are held to the stricter limit.
HOST_RATE = 0.5

#: Broken rules at which a document goes, for ordinary and for condemned hosts.
BROKEN, BROKEN_ON_BAD_HOST = 2, 1

_BLANKS = " \t\n\x0b\f\r"


def _repeated_words(hashes: Column, ordered: Column) -> Column:
    """Words in windows that occur twice or more, from the windows' hashes sorted with their positions."""
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
    starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    add = lambda a, x: F.struct((a["words"] + F.least(F.lit(WINDOW), x - a["last"])).alias("words"), x.alias("last"))
    return F.when(hashes, F.aggregate(starts, nothing, add, lambda a: a["words"])).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures``: counts of words, their characters, symbols and repeats."""
    body = F.coalesce(docs[text], F.lit(""))
    trimmed = F.btrim(body, F.lit(_BLANKS))
    frame = docs.drop("measures").withColumn("__words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
    frame = frame.withColumn("__lines", F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != ""))
    windows = F.transform(F.sequence(F.lit(1), F.size("__words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("__words", i, WINDOW)))
    frame = frame.withColumn("__hashes", F.when(F.size("__words") > WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    frame = frame.withColumn("__repeats", F.size(F.array_distinct("__hashes")) < F.size("__hashes"))
    pairs = F.transform("__hashes", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    frame = frame.withColumn("__ordered", F.when(F.col("__repeats"), F.array_sort(pairs)))
    symbols = F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": symbols,
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": _repeated_words(F.col("__repeats"), F.col("__ordered")),
    }
    measures = F.struct(*(c.cast("long").alias(name) for name, c in counts.items()))
    return frame.withColumn("measures", measures).drop("__words", "__lines", "__hashes", "__repeats", "__ordered")


#: Size up to which the rates of all hosts are sent to every task.
BROADCAST_BYTES = 64 << 20


def base_failed(m: Column) -> Column:
    """Fewer than 20 words, or over 30 percent of the words in repeated windows."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def broken_rules(m: Column) -> Column:
    """How many rules a document breaks: many symbols, very many symbols, many repeated lines."""
    rules = [10 * m["n_symbols"] > m["n_words"], 10 * m["n_symbols"] > 3 * m["n_words"], 10 * m["n_dup_lines"] > 3 * m["n_lines"]]
    return sum((r.cast("int") for r in rules[1:]), rules[0].cast("int"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """``host`` and ``host_rate``, the shrunk share of its documents that break a rule."""
    bad = base_failed(F.col("measures")) | (broken_rules(F.col("measures")) > 0)
    hosts = measured.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host")).agg(F.count("*").alias("n"), F.count_if(bad).alias("n_bad"))
    rate = F.col("n_bad") / F.col("n")
    found = hosts.agg(F.sum("n_bad") / F.sum("n"), F.var_samp(rate)).first()
    mean, variance = min(max(found[0] or 0.0, 1e-6), 1 - 1e-6), found[1] or 0.0
    # A beta distribution with this mean and variance, worth between 2 and 1,000 documents.
    weight = min(max(mean * (1 - mean) / variance - 1, 2.0), 1000.0) if variance else 1000.0
    return hosts.select("host", ((F.col("n_bad") + weight * mean) / (F.col("n") + weight)).alias("host_rate"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", columns: list[str] | None = None) -> DataFrame:
    """The given columns of ``docs`` (all by default) with ``measures``, ``host_rate`` and ``kept``.

    Measures are stored once and read twice, for the hosts and for the verdicts.
    """
    folder = scratch_dir(docs.sparkSession, "quality")
    measure(docs, text).select(*(columns or [c for c in docs.columns if c not in ("measures", "host_rate", "kept")]), F.col(host).alias("__host"), "measures").write.parquet(f"{folder}/measured")
    measured = docs.sparkSession.read.parquet(f"{folder}/measured")
    limit = F.when(F.col("host_rate") > HOST_RATE, BROKEN_ON_BAD_HOST).otherwise(BROKEN)
    kept = ~base_failed(F.col("measures")) & (broken_rules(F.col("measures")) < limit)
    host_rates(measured, "__host").withColumnRenamed("host", "__rated").write.parquet(f"{folder}/rates")
    rates = docs.sparkSession.read.parquet(f"{folder}/rates")
    # Sent to all tasks, the rates spare a shuffle in which a large host's documents would meet in one task.
    if (rates.agg(F.sum(F.octet_length("__rated") + 16)).first()[0] or 0) <= BROADCAST_BYTES:
        rates = F.broadcast(rates)
    joined = measured.join(rates, F.coalesce("__host", F.lit("")) == F.col("__rated"), "left")
    return joined.withColumn("kept", kept).drop("__rated", "__host")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    m = F.col("measures")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(m[n].alias(n) for n in names), base_failed(m).alias("base_failed"), "kept", "host_rate")
