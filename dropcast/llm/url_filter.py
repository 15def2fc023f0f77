"""URL filtering: a blocked Bloom filter in front of an exact hash join.

A URL is looked up under a few keys (host suffixes with path beginnings, and
its canonical spelling).  The keys of all listed entries are folded into a
blocked Bloom filter: one 64-bit word per block, four bits per key.  Only keys
that the filter lets through are joined with the list itself, which removes the
false positives.  The filter has a word for every eight entries, up to
``MOST_BLOCKS`` words, so it can always be broadcast; a list beyond some 16
million entries only lets more keys through to the join.

Defined results for odd rows: a null URL, or one without ``://``, has an empty
host and path, matches nothing and is allowed; repeated rows are judged alike;
an empty table or list works.  Other columns of the input are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.staging import table

#: (host, path beginning, verdict): a rule covers its host, all subdomains, and every path that begins so.
HOST_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Hosts with one of these words are link farms; every spelling of their pages' addresses is listed.
FARM_WORDS = ("spam", "casino", "pills")

LEAST_BLOCKS, MOST_BLOCKS, BLOCK_KEYS = 1 << 10, 1 << 21, 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for addresses of the same page: no ``www.`` or ``m.``, no page suffix, no closing slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/)$", ""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit word, drawn from a second hash of the key."""
    second, word = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for k in range(4):
        place = F.pmod(F.shiftrightunsigned(second, 6 * k), F.lit(64)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def filter_blocks(n: int) -> int:
    """Words of the filter for a list of ``n`` entries."""
    return min(MOST_BLOCKS, max(LEAST_BLOCKS, n // BLOCK_KEYS))


def bloom_filter(entries: DataFrame, blocks: int) -> DataFrame:
    """The filter's non-empty blocks (block, word) over the column ``key``: at most ``blocks`` rows."""
    return entries.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))


def look_up(keys: DataFrame, entries: DataFrame) -> DataFrame:
    """Rows of ``keys`` (with a column ``key``) that are listed, with the entry's other columns.

    ``entries`` are read several times: pass a stored table.
    """
    size = filter_blocks(entries.count())
    blocks = F.broadcast(bloom_filter(entries, size))
    possible = keys.withColumn("block", _block(F.col("key"), size)).withColumn("bits", _bits(F.col("key")))
    possible = possible.join(blocks, "block").where(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
    return possible.drop("block", "word", "bits").join(entries, "key")


def judge_urls(urls: DataFrame, rules: DataFrame, listed: DataFrame, host_labels: list[int], path_lengths: list[int]) -> DataFrame:
    """Judge each distinct ``url``: (url, host, path, rule, verdict).

    ``rules``: host, path, verdict; the longest that fits wins.  ``host_labels``
    and ``path_lengths`` are the different numbers of labels in the rules' hosts
    and lengths of their paths: a URL is looked up under these only, however long
    it is.  ``listed``: canonical addresses (column ``key``) to block where no
    rule fits.
    """
    url = F.col("url")
    parts = urls.select("url").where(url.isNotNull()).distinct().select(
        "url", host_of(url).alias("host"), path_of(url).alias("path")
    )
    suffixes = F.array(*(F.substring_index("host", ".", -n) for n in sorted(set(host_labels))))
    starts = F.array(*(F.substring("path", 1, n) for n in sorted(set(path_lengths))))
    rule_keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    entries = rules.select(F.concat("host", "path").alias("key"), F.col("verdict").alias("ruled"))
    keys = parts.where("host != ''").select("url", F.explode(F.array_distinct(rule_keys)).alias("key"))
    ruled = look_up(keys, entries).groupBy("url").agg(
        F.max_by(F.struct(F.col("key").alias("rule"), "ruled"), F.struct(F.length("key"), "key")).alias("best")
    )
    own = parts.where("host != ''").select("url", canonical(F.col("host"), F.col("path")).alias("key"))
    blocked = look_up(own, listed.select("key").distinct()).select("url", F.lit(True).alias("listed"))
    verdict = F.coalesce("best.ruled", F.when(F.col("listed"), "block"), F.lit("allow"))
    return (
        parts.join(ruled, "url", "left")
        .join(blocked, "url", "left")
        .select("url", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))
    )


def farm_addresses(urls: DataFrame) -> DataFrame:
    """Canonical addresses (``key``) of the pages that lie on link-farm hosts."""
    host = host_of(F.col("url"))
    return urls.where(host.rlike("|".join(FARM_WORDS))).select(canonical(host, path_of(F.col("url"))).alias("key"))


def url_verdicts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: host, path, the host rule that fits, and whether the page may be used."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    labels = [host.count(".") + 1 for host, _, _ in HOST_RULES]
    judged = judge_urls(pages, rules, farm_addresses(pages), labels, [len(path) for _, path, _ in HOST_RULES])
    nothing = F.lit("")
    return pages.join(judged, "url", "left").select(
        "page_id",
        F.coalesce("host", nothing).alias("host"),
        F.coalesce("path", nothing).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )
