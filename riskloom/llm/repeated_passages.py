"""Remove passages that occur more than once in a corpus, by bytes or by words.

Every string of ``length`` bytes that starts in two or more places is found
by suffix sorting.  One suffix array over a corpus would not fit anywhere, so
the work is divided so that equal strings always meet:

* Each string has an anchor, the place inside it whose ``GRAM`` bytes hash
  lowest.  It depends on the string alone, so equal strings have equal
  anchors.  Neighbouring strings mostly share their anchor; such a run and
  the bytes that it covers are a context.
* Contexts whose anchor occurs once in the corpus hold no repeats and end
  there.  Equal contexts are sorted once, with their number as a weight.
* Contexts of one anchor go to one block.  If there are more than a block
  takes, their strings are dealt over several blocks by a hash of each
  string, so equal ones still meet.

Fifty short words take fewer bytes than fifty long ones.  To find passages by
their number of words, a text is followed by a code of ``WORD`` bytes for each
of its words, and strings of codes are looked for like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import in_batches, runs_of, saved
from riskloom.llm.suffixes import repeated_starts

LENGTH, GRAM = 400, 64
BLOCK_CONTEXTS = 1500
WORD = 8

_PLACE_BITS = np.uint64(30)  # texts of up to a gigabyte
_BYTES = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio

RUNS = "who long, text_key1 long, first int, starts int, anchor long, context1 long, context2 long"


def anchored_runs(raw: bytes, length: int,
                  judged: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and anchor code of each run of strings with one anchor.

    With ``judged``, a mark for each start, runs are of marked starts only.
    """
    count = len(raw) - length + 1
    gram = min(GRAM, 1 << ((length // 2).bit_length() - 1))
    code = _BYTES[np.frombuffer(raw, np.uint8)]
    width = 1
    while width < gram:  # codes of 2, 4, 8, ... bytes
        code = (code[:-width] ^ (code[:-width] >> np.uint64(31))) * _ODD + code[width:]
        width *= 2
    code = (code ^ (code >> np.uint64(32))) * _ODD
    # The lowest code wins, then the first place.
    least = (code >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(code), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[span - width:span - width + count])
    place = (least & np.uint64((1 << 30) - 1)).astype(np.int64)
    edge = place[1:] != place[:-1]
    if judged is not None:
        edge |= judged[1:] != judged[:-1]
    first = np.flatnonzero(np.append(True, edge))
    starts = np.diff(np.append(first, count))
    if judged is not None:
        first, starts = first[judged[first]], starts[judged[first]]
    return first, starts, code[place[first]].view(np.int64)


def word_edges(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; ASCII white space parts words."""
    chars = np.frombuffer(raw, np.uint8)
    inside = (chars != 32) & ((chars < 9) | (chars > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def word_codes(raw: bytes) -> bytes:
    """``WORD`` bytes for each word, the same for equal words."""
    import xxhash

    return b"".join(map(xxhash.xxh3_64_digest, raw.split()))


def runs_by_words(raw: bytes, codes: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchored_runs`` of ``raw`` followed by its words' ``codes``; no string lies in both.

    Strings of bytes are left out where they hold a passage of whole words
    that is long enough to be found by its codes.
    """
    parts = []
    if len(raw) >= length:
        begun = np.zeros(len(raw) + 1, np.int64)
        begun[word_edges(raw)[0] + 1] = 1
        begun = np.cumsum(begun)
        # The last word that begins in a string may end outside.
        few = begun[length:] - begun[1:len(raw) - length + 2] <= -(-length // WORD)
        if few.any():
            parts.append(anchored_runs(raw, length, few))
    if len(codes) >= length:
        first, starts, anchor = anchored_runs(codes, length)
        parts.append((first + len(raw), starts, anchor))
    none = np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip((none, none, none), *parts))


def _runs(length: int, by_words: bool):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        names = [x.split()[0] for x in RUNS.split(", ")]
        for batch in batches:
            rows, parts, digests = [], [], []
            for i, text in enumerate(batch.column("text")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                if by_words:
                    codes = word_codes(raw)
                    first, starts, anchor = runs_by_words(raw, codes, length)
                    raw += codes
                elif len(raw) >= length:
                    first, starts, anchor = anchored_runs(raw, length)
                else:
                    continue
                rows.append(np.full(len(first), i))
                parts.append((first, starts, anchor))
                digests += [xxhash.xxh3_128_digest(raw[a:b]) for a, b in
                            zip(first.tolist(), (first + starts + (length - 1)).tolist())]
            if rows:
                at = pa.array(np.concatenate(rows))
                first, starts, anchor = (np.concatenate(x) for x in zip(*parts))
                context = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("who").take(at), batch.column("text_key1").take(at),
                     pa.array(first.astype(np.int32)), pa.array(starts.astype(np.int32)), pa.array(anchor),
                     pa.array(np.ascontiguousarray(context[:, 0])), pa.array(np.ascontiguousarray(context[:, 1]))],
                    names)
    return find


CONTEXTS = "block long, context1 long, context2 long, weight long, content binary, starts binary"


def _contexts(length: int, by_words: bool, blocks: int):
    """The bytes of each context, with marks of the starts that its block is to judge."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                raw = text.as_buffer().to_pybytes()
                if by_words:
                    raw += word_codes(raw)
                for x in wanted:
                    first, starts = x["first"], x["starts"]
                    content = raw[first:first + starts + length - 1]
                    own = (x["context1"], x["context2"], x["weight"], content)
                    if x["shares"] <= 1:
                        rows.append((x["anchor"] % blocks, *own, b"\1" * starts))
                        continue
                    share = np.fromiter((xxhash.xxh3_64_intdigest(content[i:i + length]) % x["shares"]
                                         for i in range(starts)), np.int64, starts)
                    for s in np.unique(share).tolist():
                        # Blocks of shared anchors have numbers of their own.
                        rows.append((blocks + xxhash.xxh3_64_intdigest(b"%d %d" % (x["anchor"], s)) % 2**62, *own,
                                     (share == s).astype(np.uint8).tobytes()))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.binary()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [x.split()[0] for x in CONTEXTS.split(", ")])
    return cut


REPEATS = "context1 long, context2 long, repeats array<int>"


def _repeats(length: int):
    """For each context the runs of repeated starts, as first, end, first, end, ..."""
    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs_of(batches, "block"):
            contents = run.column("content").to_pylist()
            text = b"".join(contents)
            begins = np.cumsum([0, *map(len, contents)])
            weights = np.zeros(len(text), np.int64)
            for begin, weight, starts in zip(begins.tolist(), run.column("weight").to_pylist(),
                                             run.column("starts").to_pylist()):
                weights[begin:begin + len(starts)] = np.frombuffer(starts, np.uint8).astype(np.int64) * weight
            found = repeated_starts(text, weights, length)
            # A context ends with bytes that no string starts at, so runs never touch.
            edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
            if not len(edges):
                continue
            context = np.searchsorted(begins, edges[::2], "right") - 1
            own, counts = np.unique(context, return_counts=True)
            offsets = np.concatenate([[0], np.cumsum(2 * counts)]).astype(np.int32)
            local = (edges - np.repeat(begins[context], 2)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(run.column(c).combine_chunks().take(pa.array(own)) for c in ("context1", "context2")),
                 pa.ListArray.from_arrays(offsets, pa.array(local))], [x.split()[0] for x in REPEATS.split(", ")])
    return sort


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   by_words: bool = False) -> DataFrame:
    """``docs`` with ``repeated``: (first, starts) runs of repeated strings, by byte position.

    ``repeated`` is an array of ``first, end`` of starts: each byte from
    ``first`` up to ``end + length - 1`` lies in a string of ``length`` bytes
    that also starts elsewhere, in the same text or another.  It is NULL for
    texts without repeats, NULL and short texts among them.  A column of that
    name is replaced.  ``key`` may repeat or be NULL; with the text it says
    where a string is.  With ``by_words`` the positions are those in the text
    and its ``word_codes`` after it, for ``passage_spans``.
    """
    if length < 16:
        raise ValueError("strings of under 16 bytes are not passages")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = F.col(f"`{text}`").cast("string")
    place: list[Column] = [F.xxhash64(F.col(f"`{key}`")).alias("who"), F.xxhash64(whole).alias("text_key1")]
    shortest = 2 * -(-length // WORD) - 1 if by_words else length  # words of one byte, with spaces between them
    texts = docs.where(F.octet_length(whole) >= min(shortest, length)).select(*place, whole.alias("text"))
    runs = saved(in_batches(texts, _runs(length, by_words), RUNS), "repeated-passages")
    # Written out, so that adaptive execution can split the join where one anchor holds many runs.
    shared = saved(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                   "repeated-passages")
    maybe = saved(runs.join(shared, "anchor", "left_semi"), "repeated-passages")
    contexts = saved(maybe.groupBy("context1", "context2").agg(
        F.count(F.lit(1)).alias("weight"), F.min(F.struct("who", "text_key1", "first", "starts", "anchor")).alias("at"))
        .select("context1", "context2", "weight", "at.*"), "repeated-passages")
    of_anchor = contexts.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CONTEXTS).alias("shares"))
    blocks = max(1, contexts.count() // BLOCK_CONTEXTS)
    wanted = contexts.join(of_anchor, "anchor").groupBy("who", "text_key1").agg(
        F.collect_list(F.struct("first", "starts", "anchor", "context1", "context2", "weight", "shares")).alias("wanted"))
    asked = in_batches(texts.join(wanted, ["who", "text_key1"]).select("text", "wanted"),
                       _contexts(length, by_words, blocks), CONTEXTS)
    found = saved(in_batches(asked.repartition(parts, "block").sortWithinPartitions("block"), _repeats(length), REPEATS),
                  "repeated-passages")
    of_text = (maybe.join(found, ["context1", "context2"])
               .select("who", "text_key1", F.transform("repeats", lambda x: x + F.col("first")).alias("starts"))
               .groupBy("who", "text_key1").agg(F.flatten(F.collect_set("starts")).alias("repeated")))
    others = [c for c in docs.columns if c != "repeated"]
    return (docs.select(*[F.col(f"`{c}`") for c in others], *[c.alias(f"__{i}") for i, c in enumerate(place)])
            .join(of_text.select(F.col("who").alias("__0"), F.col("text_key1").alias("__1"), "repeated"),
                  ["__0", "__1"], "left").select(*[F.col(f"`{c}`") for c in others], "repeated"))


def byte_spans(repeated: list[int] | None, length: int = LENGTH) -> list[tuple[int, int]]:
    """Maximal byte spans covered by repeated strings."""
    pairs = repeated or []
    return merged([(a, b + length - 1) for a, b in zip(pairs[::2], pairs[1::2])])


def passage_spans(raw: bytes, repeated: list[int], length: int = LENGTH) -> list[tuple[int, int]]:
    """Maximal byte spans of ``raw`` covered by what ``repeated_spans`` found ``by_words``."""
    pairs = np.array(repeated, np.int64).reshape(-1, 2)
    spans = byte_spans(pairs[pairs[:, 0] < len(raw)].ravel().tolist(), length)
    begins, ends = word_edges(raw)
    words = -(-length // WORD)
    for a, b in (pairs[pairs[:, 0] >= len(raw)] - len(raw)).tolist():
        first, last = -(-a // WORD), (b - 1) // WORD
        if first <= last:
            spans.append((int(begins[first]), int(ends[last + words - 1])))
    return merged(spans)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                    by_words: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from the texts.

    A passage is a string of ``length`` bytes.  With ``by_words`` it is one of
    ``length / 8`` whole words (50), however short and whatever white space
    parts them, or a string of ``length`` bytes that holds fewer.  A character
    that a span cuts through goes with it.  Texts without repeats stay as they
    are.
    """
    names = docs.columns

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for whole, pairs in zip(batch.column(text).to_pylist(), batch.column("repeated").to_pylist()):
                if whole is not None and pairs is not None:
                    raw, kept, at = whole.encode(), [], 0
                    for begin, end in passage_spans(raw, pairs, length) if by_words else byte_spans(pairs, length):
                        kept.append(raw[at:begin])
                        at = end
                    whole = b"\n".join(x for x in [*kept, raw[at:]] if x).decode(errors="ignore")
                out.append(whole)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out, batch.column(c).type) if c == text else batch.column(c) for c in names], names)

    return in_batches(repeated_spans(docs, key, text, length, by_words), cut, docs.schema)


DIGEST = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def digest(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``key`` and what the removal does to each text: its size, bytes and spans removed, hash of the rest."""
    found = repeated_spans(docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("string").alias("text")),
                           key, "text", length)
    names = [x.split()[0] for x in DIGEST.split(", ")]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for whole, pairs in zip(batch.column("text"), batch.column("repeated").to_pylist()):
                raw = whole.as_buffer().to_pybytes() if whole.is_valid else b""
                spans, sha, at = byte_spans(pairs, length), hashlib.sha256(), 0
                for begin, end in spans:
                    sha.update(raw[at:begin])
                    at = end
                sha.update(raw[at:])
                rows.append((len(raw), sum(b - a for a, b in spans), len(spans), sha.hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(
                columns, [pa.int64()] * 3 + [pa.string()]))], [key, *names])

    return in_batches(found, measure, f"`{key}` {found.schema[key].dataType.simpleString()}, {DIGEST}")
