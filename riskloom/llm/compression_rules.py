"""Quality rules from compressibility.

Prose of one length compresses to a narrow range of sizes.  Repetitive text
falls below that range, random or encoded text above it.  Every document is
compressed whole and, from half a kilobyte, in chunks that cover all of it.
Each ratio (compressed bytes over bytes) is held against the limits for its
length: short texts carry the compressor's fixed costs, so their limits are
wider.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import in_batches

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
LEVEL = 3

# (texts of at least so many bytes, least ratio, greatest ratio), for zstandard level 3.
# The least ratios lie below what manuals and program messages in some forty languages reach.  Scripts of
# three bytes a letter compress furthest: Georgian, Thai and Tamil to 0.25 at four kilobytes, English to 0.4.
BANDS = (
    (0, 0.0, 9.0),
    (128, 0.45, 1.05),
    (256, 0.36, 0.92),
    (512, 0.28, 0.83),
    (1024, 0.21, 0.77),
    (2048, 0.21, 0.72),
    (4096, 0.20, 0.70),
    (16384, 0.17, 0.68),
    (131072, 0.13, 0.66),
)
# (texts of at least so many bytes, bytes of a chunk, least ratio, greatest ratio); chunks of short texts
# vary more.  Then the share of a document's bytes that may lie in chunks beyond these limits.
CHUNKS = ((512, 512, 0.26, 0.83), (1024, 1024, 0.20, 0.77), (16384, 4096, 0.20, 0.70))
BAD_CHUNK_SHARE = 0.25

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double, bad_chunk_share double, base_failed boolean, kept boolean")


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    codes = ids[:n]
    for i in range(1, width):  # exact: each step numbers the distinct sequences so far
        codes = codes * len(index) + ids[i:n + i]
        if i < width - 1 and int(codes.max()) > 2**62 // len(index):
            codes = np.unique(codes, return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def band_of(n_bytes: int) -> tuple[float, float]:
    return next((low, high) for least, low, high in reversed(BANDS) if n_bytes >= least)


def bad_chunk_share(raw: bytes, compress) -> float:
    """Share of bytes in chunks beyond the limits; the last chunk ends with the text and counts for what it adds."""
    fits = [x for x in CHUNKS if len(raw) >= x[0]]
    if not fits:
        return 0.0
    _, size, low, high = fits[-1]
    bad = 0
    for end in [*range(size, len(raw), size), len(raw)]:
        if not low <= len(compress(raw[end - size:end])) / size <= high:
            bad += (end - 1) % size + 1
    return bad / len(raw)


def _measures(text: str | None, compress) -> tuple:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n_repeat = repeated_window_words(words)
    ratio = len(compress(raw)) / len(raw) if raw else 0.0
    low, high = band_of(len(raw))
    bad = bad_chunk_share(raw, compress)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return (len(words), len(text or "") - (len(raw) - len(raw.translate(None, SPACES))),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), n_repeat,
            ratio, bad, failed, not failed and low <= ratio <= high and bad <= BAD_CHUNK_SHARE)


def compression_verdicts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text column, with measures of the whole text and a verdict.

    NULL and empty texts have no words and fail the base rules.  Columns of
    ``docs`` named like a measure are replaced by it.  Every row, repeated
    ones included, gets one row.
    """
    names = [x.split()[0] for x in MEASURES.split(", ")]
    others = [c for c in docs.columns if c != text and c not in names]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text}`").cast("string").alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__text"),
                        MEASURES])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        for batch in batches:
            found = list(zip(*(_measures(x.as_py(), compress) for x in batch.column("__text"))))
            arrays = [pa.array(v, k) for v, k in zip(found or [()] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *arrays], [*others, *names])

    return in_batches(rows, measure, schema)


def passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that the rules reject, all columns as they were."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            yield batch.filter(pa.array([_measures(x.as_py(), compress)[-1] for x in batch.column(text)], pa.bool_()))

    return in_batches(docs, keep, docs.schema)
