"""Allow or block web addresses by rules and by a list of canonical URLs.

A list may hold hundreds of millions of URLs, a crawl many more, and few of
them meet.  A blocked Bloom filter of the list, of bounded size, rules out
nearly all addresses where they are read.  What passes is joined with the
list itself, which removes the filter's false positives.  (F. Putze,
P. Sanders, J. Singler: Cache-, Hash- and Space-Efficient Bloom Filters.)
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import ascii_lower, saved

# A block is eight 64-bit words, one bit of each set for every entry.
WORDS = 8
BITS_PER_ENTRY = 16
# The filter takes 64 MB at most, enough for 30 million listed URLs; longer lists only let more false
# positives through to the join.
MAX_BLOCKS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url.cast("string"), F.lit(""))
    return ascii_lower(F.regexp_extract(whole, pattern, 1)), F.regexp_extract(whole, pattern, 2)


def _hashes(entry: Column) -> tuple[Column, Column]:
    return F.xxhash64(entry), F.xxhash64(F.lit(1), entry)


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter of column ``entry``, as blocks x words; aggregated by Spark, at most 64 MB."""
    blocks = int(np.clip(-(-entries.count() * BITS_PER_ENTRY // (64 * WORDS)), 1, MAX_BLOCKS))
    where, bits = _hashes(F.col("entry"))
    marks = F.array(*[F.struct(F.lit(i).alias("word"),
                               F.expr(f"shiftleft(1L, cast(shiftrightunsigned(bits, {6 * i}) & 63 as int))").alias("mark"))
                      for i in range(WORDS)])
    words = (entries.select(F.pmod(where, F.lit(blocks)).cast("int").alias("block"), bits.alias("bits"))
             .select("block", F.inline(marks)).groupBy("block", "word").agg(F.bit_or("mark").alias("marks"))).toArrow()
    table = np.zeros((blocks, WORDS), np.uint64)
    table[words.column("block").to_numpy(), words.column("word").to_numpy()] = \
        words.column("marks").to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, where: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """False only for entries that the filter was not built from."""
    block = table[np.mod(where, len(table))]
    at = (bits.view(np.uint64)[:, None] >> (6 * np.arange(WORDS, dtype=np.uint64))) & np.uint64(63)
    return ((block >> at) & np.uint64(1)).all(axis=1)


def url_verdicts(pages: DataFrame, rules: dict[str, str], listed: DataFrame, url: str = "url",
                 listed_url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, listed``.

    ``rules`` maps rules such as ``example.com/en/`` to ``allow`` or
    ``block``.  A rule fits its host and all subdomains where the path starts
    with the rule's; the longest fitting rule decides, among equally long ones
    the first in order of text.  Without one, a URL whose host and path are on
    the list is blocked, and any other allowed.

    NULL and malformed addresses have an empty host and path, fit no rule and
    are never listed.  Columns of ``pages`` with the result's names are
    replaced.
    """
    list_host, list_path = host_and_path(F.col(f"`{listed_url}`"))
    entries = saved(listed.select(F.concat(list_host, list_path).alias("entry")).where("entry <> ''").distinct(), "url-list")
    table = bloom_filter(entries)

    @F.pandas_udf("boolean")
    def possible(where: pd.Series, bits: pd.Series) -> pd.Series:
        return pd.Series(may_hold(table, where.to_numpy(np.int64), bits.to_numpy(np.int64)))

    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith("/" + start)

    # Rules come with the call and are few: the longest one that fits is an expression, not a join.
    ranked = sorted(rules, key=lambda rule: (-len(rule), rule))
    best = F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("decision")))
                        for rule in ranked], F.lit(None).cast("struct<rule: string, decision: string>"))
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(f"`{url}`").alias("url")).where("url IS NOT NULL").distinct().select(
        "url", host.alias("host"), path.alias("path")).where("host <> '' OR path <> ''")
    asked = urls.select("url", F.concat("host", "path").alias("entry"))
    found = saved(asked.where(possible(*_hashes(F.col("entry")))).join(entries, "entry", "left_semi").select("url"), "url-list")
    own_host, own_path = host_and_path(F.col("__url"))
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "listed")]
    on_list = F.coalesce("__listed", F.lit(False))
    return (pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{url}`").alias("__url"))
            .join(found.select(F.col("url").alias("__url"), F.lit(True).alias("__listed")), "__url", "left")
            .select("*", own_host.alias("host"), own_path.alias("path")).select("*", best.alias("__best"))
            .select(*[F.col(f"`{c}`") for c in others], "host", "path", F.col("__best.rule").alias("rule"),
                    F.coalesce("__best.decision", F.when(on_list, "block").otherwise("allow")).alias("verdict"),
                    on_list.alias("listed")))
