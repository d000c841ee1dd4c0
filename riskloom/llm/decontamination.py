"""Find benchmark text in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW`` words, and a window into
shingles of ``SHINGLE`` words.  A document that contains a window contains
all its shingles, so one of them is enough to look it up: the one that the
corpus holds least often.  Every occurrence of that shingle proposes one
place for the window, which must lie inside the document and is then
compared word by word.

Everything runs as DataFrame expressions.  A fixed-size table of marks
built from the benchmark's shingles drops nearly all positions of clean
documents while they are scanned, so only positions that may matter are
ever rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.common import ascii_lower, saved, text_key

WINDOW, SHINGLE = 10, 4
# The size of the table of marks; more benchmark shingles only let more positions through to the exact steps.
MARK_BYTES = 1 << 17
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, a-z and non-ASCII characters; none for NULL."""
    return F.coalesce(F.filter(F.split(ascii_lower(text.cast("string")), SEPARATORS), lambda w: w != ""),
                      F.array().cast("array<string>"))


def shingle_code(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from the 0-based position ``at``."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def benchmark_windows(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item, window, n, size, codes``: windows as text, their length, and their shingles' codes in order.

    An item of fewer than ``WINDOW`` words is one window; an item without words has none.
    """
    windows = (items.select(F.col(f"`{key}`").cast("string").alias("item"), words_of(F.col(f"`{text}`")).alias("words"))
               .where(F.size("words") > 0)
               .withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - WINDOW))))
               .select("item", F.slice("words", F.col("at") + 1, WINDOW).alias("words")))
    n = F.size("words")
    codes = F.transform(F.sequence(F.lit(0), n - SHINGLE), lambda i: shingle_code(F.col("words"), i, SHINGLE))
    for short in range(1, SHINGLE):
        codes = F.when(n == short, F.array(shingle_code(F.col("words"), F.lit(0), short))).otherwise(codes)
    return windows.select("item", F.array_join("words", " ").alias("window"), n.alias("n"),
                          F.least(n, F.lit(SHINGLE)).alias("size"), codes.alias("codes"))


def _marks(codes: DataFrame) -> Column:
    """Seven slots to a byte, so that each byte is an ASCII character; the slots of all codes are set."""
    table = bytearray(MARK_BYTES)
    for row in codes.select(F.pmod("code", F.lit(7 * MARK_BYTES)).cast("int").alias("slot")).distinct().collect():
        table[row.slot // 7] |= 1 << row.slot % 7
    return F.lit(bytes(table))


def _marked(marks: Column, code: Column) -> Column:
    slot = F.pmod(code, F.lit(7 * MARK_BYTES)).cast("int")
    held = F.ascii(F.substring(marks, F.floor(slot / 7).cast("int") + 1, F.lit(1)).cast("string"))
    return F.getbit(held.cast("long"), slot % 7) == 1


def _possible(words: Column, size: int, marks: Column) -> Column:
    """Positions whose next ``size`` words may be a benchmark shingle, with the window of words from there."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
        F.array().cast("array<int>"))
    coded = F.transform(places, lambda i: F.struct(i.alias("at"), shingle_code(words, i, size).alias("code")))
    return F.transform(F.filter(coded, lambda x: _marked(marks, x["code"])), lambda x: F.struct(
        F.lit(size).alias("size"), x["at"].alias("at"), x["code"].alias("code"),
        F.array_join(F.slice(words, x["at"] + 1, WINDOW), " ").alias("following")))


TEXTS = ["text_key1", "text_key2"]


def _found_in_texts(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str,
                    item_text: str) -> tuple[DataFrame, DataFrame]:
    """All rows with their text's key and length in words; and for texts with hits ``n_hit, items``."""
    windows = saved(benchmark_windows(items.where(F.col(f"`{item_key}`").isNotNull()), item_key, item_text)
                    .groupBy("window", "n", "size", "codes").agg(F.collect_set("item").alias("items")), "benchmark")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # SHINGLE values at most
    possible = F.array().cast("array<struct<size:int,at:int,code:bigint,following:string>>")
    for size in sizes:
        marks = _marks(windows.where(F.col("size") == size).select(F.explode("codes").alias("code")))
        possible = F.concat(possible, _possible(F.col("words"), size, marks))
    judged = saved(docs.select(F.col(f"`{key}`").alias(key), *text_key(F.col(f"`{text}`")),
                               words_of(F.col(f"`{text}`")).alias("words"))
                   .select(key, *TEXTS, F.size("words").cast("long").alias("n_words"), possible.alias("possible")),
                   "benchmark")
    places = saved(judged.where(F.size("possible") > 0).dropDuplicates(TEXTS)
                   .select(*TEXTS, "n_words", F.inline("possible")), "benchmark")

    # Each window's rarest shingle; one that the corpus lacks rules the window out.
    counts = places.groupBy("size", "code").agg(F.count(F.lit(1)).alias("in_corpus"))
    rarest = (windows.select("window", "n", "size", "items", F.posexplode("codes").alias("offset", "code"))
              .join(counts, ["size", "code"], "left")
              .groupBy("window", "n", "size", "items")
              .agg(F.min(F.struct(F.coalesce("in_corpus", F.lit(0)).alias("in_corpus"), "code", "offset")).alias("x"))
              .where("x.in_corpus > 0").select("window", "n", "size", "items", "x.code", "x.offset"))
    proposed = (places.select(*TEXTS, "n_words", "size", "code", "at").join(rarest, ["size", "code"])
                .withColumn("start", F.col("at") - F.col("offset"))
                .where((F.col("start") >= 0) & (F.col("start") + F.col("n") <= F.col("n_words"))))
    held = places.select(*TEXTS, "size", F.col("at").alias("start"), "following")
    occurring = proposed.join(held, [*TEXTS, "size", "start"]).where(
        F.startswith(F.concat("following", F.lit(" ")), F.concat("window", F.lit(" "))))

    end = F.col("start") + F.col("n")
    before = Window.partitionBy(*TEXTS).orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    hits = (occurring.withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
            .groupBy(*TEXTS).agg(
                F.sum(F.greatest(F.lit(0), end - F.greatest("start", "covered"))).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return judged.select(key, *TEXTS, "n_words"), hits


def benchmark_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``key, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the items with occurring windows, sorted as strings.  NULL and
    empty texts have no words and are clean.  Items without a key count for
    nothing.  Equal texts are judged once and listed as often as they occur.
    """
    rows, hits = _found_in_texts(docs, items, key, text, item_key, item_text)
    return rows.join(hits, TEXTS, "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def without_benchmark_text(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of any benchmark item."""
    _, hits = _found_in_texts(docs, items, key, text, item_key, item_text)
    names = [c.alias(f"__{i}") for i, c in enumerate(text_key(F.col(f"`{text}`")))]
    leaked = hits.where("n_hit > 0").select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(TEXTS)])
    return docs.select("*", *names).join(leaked, ["__0", "__1"], "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
