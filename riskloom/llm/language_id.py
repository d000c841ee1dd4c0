"""The language of web pages, from several kinds of evidence at once.

Bayes' rule combines four sources for each language:

* how likely the page's text is, by character trigrams;
* the language that the markup declares, which is often a template's;
* the suffix of the address;
* a prior of the host, smoothed towards its domain and that towards all
  pages, so that a host of two pages says little and one of a million much.

The last three are learned from the pages themselves by grouped
aggregation.  A page never counts towards its own host's prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.common import in_batches, saved
from riskloom.llm.url_filter import host_and_path

SLOTS = 1 << 16
# Labelled texts for each language, and the longest among them, that the trigram model is fitted on.
SAMPLE, SAMPLE_BYTES = 300, 32_768
# Neighbouring trigrams repeat each other, so a text counts as so many independent ones at most.
INDEPENDENT = 40
# Pages' worth of belief that a level takes from the level above.
SMOOTHING = 5.0

_HIDDEN = re.compile(rb"(?s)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def trigrams(raw: bytes) -> np.ndarray:
    """Slots of the text's lower-cased byte trigrams, white space counting as one sign."""
    raw = b" ".join(raw.lower().split())
    if len(raw) < 3:
        return np.empty(0, np.int64)
    c = np.frombuffer(raw, np.uint8).astype(np.uint32)
    return ((c[:-2] * 65_599 + c[1:-1]) * 65_599 + c[2:]) * np.uint32(2_654_435_769) >> np.uint32(16)


def trigram_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each slot in each, from a bounded sample of labelled texts.

    The sample is chosen by hashes of the texts; only the chosen texts, each
    once, come to the driver.
    """
    usable = docs.where(F.col(lang).isNotNull() & (F.octet_length(text) <= SAMPLE_BYTES)).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = usable.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= SAMPLE).drop("n")
    # A few hundred hashes for each language, so the texts needn't be shuffled to meet them.
    sample = usable.join(F.broadcast(chosen), ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"]).select(
        "lang", "text").collect()
    languages = sorted({row.lang for row in sample})
    table = np.full((SLOTS, len(languages)), 0.1)
    for row in sample:
        table[:, languages.index(row.lang)] += np.bincount(trigrams(row.text.encode()), minlength=SLOTS)
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def visible_text(html: bytes) -> bytes:
    return _HIDDEN.sub(b" ", html)


def page_languages(pages: DataFrame, labelled: DataFrame, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """``key, language, probability, text_language, declared`` for every row of ``pages``.

    ``labelled`` holds ``text`` and ``lang``.  A page without text, markup or
    address is judged by the evidence it has, at worst by the overall prior.
    Ties go to the language that sorts first.  Without labelled texts every
    language is NULL.  Pages are read whole, repeated rows are pages of their
    own, and other columns of ``pages`` play no part.
    """
    languages, table = trigram_model(labelled)
    if not languages:
        return pages.select(F.col(f"`{key}`").alias(key), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"))])

    host, _ = host_and_path(F.col(f"`{url}`"))
    rows = pages.select(
        F.col(f"`{key}`").alias(key), host.alias("host"), F.col(f"`{html}`").cast("string").alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")),
                                 r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page in batch.column("html"):
                slots = trigrams(visible_text(page.as_buffer().to_pybytes())) if page.is_valid else np.empty(0, int)
                fit = table[slots].sum(axis=0, dtype=np.float64) * min(1, INDEPENDENT / max(1, len(slots)))
                odds = np.exp(fit - fit.max())
                found.append(odds / odds.sum())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (key, "host", "declared")),
                                              pa.array(found, pa.list_(pa.float64()))], [key, "host", "declared", "text"])

    kind = rows.schema[key].dataType.simpleString()
    parts = F.split("host", r"\.")
    read_pages = saved(in_batches(rows, read, f"`{key}` {kind}, host string, declared string, text array<double>").select(
        key, "host", "declared", "text", F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), ".")
        .alias("domain"), F.element_at(parts, -1).alias("suffix")), "page-languages")

    every = range(len(languages))

    def totals(by: str) -> DataFrame:
        """Pages of each language under each value, as the texts have it."""
        return saved(read_pages.groupBy(by).agg(F.array(*[F.sum(F.col("text")[i]) for i in every]).alias(f"{by}_n")),
                     "page-languages")

    overall = read_pages.agg(*[F.coalesce(F.sum(F.col("text")[i]), F.lit(0.0)) for i in every]).first()
    share = [(n + 1) / (sum(overall) + len(languages)) for n in overall]

    def smoothed(counts: Column, own: Column, above: list[Column]) -> list[Column]:
        left = [F.greatest(counts[i] - own[i], F.lit(0.0)) for i in every]
        return [(left[i] + SMOOTHING * above[i]) / (sum(left[1:], left[0]) + SMOOTHING) for i in every]

    joined = read_pages
    for by in ("declared", "suffix", "domain", "host"):
        joined = joined.join(totals(by), by, "left")
    text = F.col("text")
    domain = smoothed(F.col("domain_n"), text, [F.lit(x) for x in share])
    scored = joined.withColumn("domain_prior", F.array(*domain))
    prior = smoothed(F.col("host_n"), text, [F.col("domain_prior")[i] for i in every])

    def likelihood(counts: Column, i: int) -> Column:
        """Of this value among the pages of a language, up to a factor that all languages share."""
        n = [F.greatest(counts[j] - text[j], F.lit(0.0)) for j in every]
        return (n[i] + SMOOTHING * share[i]) / (sum(n[1:], n[0]) + SMOOTHING) / share[i]

    belief = F.array(*[F.log(text[i] + 1e-12) + F.log(prior[i]) + F.log(likelihood(F.col("declared_n"), i))
                       + F.log(likelihood(F.col("suffix_n"), i)) for i in every])
    names = F.array(*[F.lit(x) for x in languages])
    best = F.array_max("belief")
    return scored.withColumn("belief", belief).select(
        key, names[F.array_position("belief", best).cast("int") - 1].alias("language"),
        (1 / F.aggregate("belief", F.lit(0.0), lambda s, x: s + F.exp(x - best))).alias("probability"),
        names[F.array_position("text", F.array_max("text")).cast("int") - 1].alias("text_language"),
        F.when(F.col("declared") != "", F.col("declared")).alias("declared"))
