"""Allow and block lists for urls.

The lists hold canonical urls: whole pages (``example.com/a/b``) and areas
(``example.com/a/``), which cover everything below them and all subdomains. A url is looked up
under every area that it lies in. A blocked Bloom filter of the listed entries, in which one
entry sets bits of a single 512-bit block, drops nearly all of these lookups; the rest go to an
exact join with the lists, which removes the false hits.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, settle

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 8
PROBES = 8
ENTRY_BITS = 16
#: The filter is broadcast, so it never exceeds this size. Longer lists raise the share of false hits, which the join removes.
MAX_BLOCKS = 1 << 18

#: Areas with their verdicts; of the areas that hold a url, the longest entry decides.
AREA_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Words in the names of hosts whose pages are listed as blocked.
UNWANTED_HOSTS = r"(^|[.-])(adult|ads|bets|casino|farm|pills|spam)([.-]|$)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_page(host: Column, path: Column) -> Column:
    """Host and path without ``www.``, ``m.`` and closing slashes; query and fragment don't count."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, "/+$", ""))


def _areas(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every host suffix of up to ``labels`` labels joined with every start of the path that ends in one of its first ``depth`` slashes."""
    names, steps = F.split(host, r"\."), F.split(path, "/", depth + 1)
    suffixes = F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels)))
    hosts = F.transform(suffixes, lambda i: F.array_join(F.slice(names, -i, i), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda i: F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/")))
    paths = F.when(F.size(steps) > 1, paths).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _bit(entry: Column, probe: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(entry, F.lit("bits")), 7 * probe), F.lit(64 * BLOCK_WORDS))


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """A filter of the string column ``entry``: one row of 64-bit words for each block."""
    blocks = int(min(MAX_BLOCKS, max(1, -(-entries.count() * ENTRY_BITS // (64 * BLOCK_WORDS)))))
    bits = entries.select(F.pmod(F.xxhash64("entry"), F.lit(blocks)).alias("block"), F.explode(F.array(*(_bit(F.col("entry"), i) for i in range(PROBES)))).alias("bit"))
    words = bits.groupBy("block", F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("ones"))
    table, found = np.zeros((blocks, BLOCK_WORDS), np.int64), words.toPandas()
    table[found["block"].astype(int), found["word"].astype(int)] = found["ones"]
    return table.view(np.uint64)


def judge_urls(pages: DataFrame, areas: Iterable[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, listed_page, verdict`` for each input row.

    ``areas`` are (entry, verdict) pairs, each entry a host and a path that ends in a slash.
    ``listed`` has the string column ``entry`` with canonical pages to block. The longest area
    decides and is returned as ``rule``; without one, a listed page is blocked and any other
    allowed. A null url, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows are each judged; other columns are ignored.
    """
    spark, areas = pages.sparkSession, list(areas)
    if wrong := [a for a, _ in areas if not a.endswith("/")]:
        raise ValueError(f"an area must end in a slash: {wrong}")
    rules = spark.createDataFrame(areas or [], "entry string, verdict string").select("entry", "verdict", F.lit(True).alias("is_area"))
    blocked = listed.select("entry").where("entry is not null").distinct().select("entry", F.lit("block").alias("verdict"), F.lit(False).alias("is_area"))
    entries = settle(rules.union(blocked), "listed_urls")
    table = spark.sparkContext.broadcast(bloom_filter(entries))

    @F.pandas_udf("boolean")
    def may_hold(block_hash: pd.Series, bit_hash: pd.Series) -> pd.Series:
        rows = table.value[block_hash.to_numpy(np.int64) % len(table.value)]
        hit = np.ones(len(rows), bool)
        for probe in range(PROBES):
            bit = (bit_hash.to_numpy(np.int64) >> np.int64(7 * probe)) % (64 * BLOCK_WORDS)
            hit &= rows[np.arange(len(rows)), bit // 64] >> (bit % 64).astype(np.uint64) & np.uint64(1) == 1
        return pd.Series(hit)

    labels = max((a.split("/")[0].count(".") + 1 for a, _ in areas), default=1)
    depth = max((a.count("/") for a, _ in areas), default=1)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = settle(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path")), "page_urls")
    looked_up = F.array_distinct(F.array_append(_areas(F.col("host"), F.col("path"), labels, depth), canonical_page(F.col("host"), F.col("path"))))
    lookups = rows.select("row", F.explode(looked_up).alias("entry"))
    possible = lookups.where(may_hold(F.xxhash64("entry"), F.xxhash64("entry", F.lit("bits"))))
    longest = F.max(F.when(F.col("is_area"), F.struct(F.char_length("entry").alias("length"), "entry", "verdict"))).alias("area")
    hits = possible.join(entries, "entry").groupBy("row").agg(longest, F.bool_or(~F.col("is_area")).alias("listed_page"))
    is_listed = F.coalesce("listed_page", F.lit(False))
    verdict = F.coalesce(F.col("area.verdict"), F.when(is_listed, "block").otherwise("allow"))
    return rows.join(hits, "row", "left").select("page_id", "host", "path", F.col("area.entry").alias("rule"), is_listed.alias("listed_page"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page; what unwanted hosts serve is blocked unless an area rule says otherwise."""
    pages = read_table(spark, folder, "pages")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    unwanted = pages.where(host.rlike(UNWANTED_HOSTS)).select(canonical_page(host, path).alias("entry"))
    return judge_urls(pages, AREA_RULES, unwanted)
