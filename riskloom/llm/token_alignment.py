"""How the tokens of two vocabularies line up, in every document and over the corpus.

Two tokens of a document are linked if they share a byte of its text.  How
many documents hold a pair of token ids linked says which tokens of the two
vocabularies stand for each other.

There are about as many links as tokens, so pairs are counted outside memory:

* every task turns its documents into runs: records of (pair, document),
  sorted by the ids of the first vocabulary and then of the second, dealt into
  parts by the first id, and compressed;
* the runs of each part are merged through a heap, block by block, which adds
  up how many documents hold each pair.  Very many runs are merged in layers;
* pairs with the same first id lie together in the merged order, so the
  highest count of each first id is known as soon as its last pair is;
* the counts then meet the runs of their part again, one run at a time, and
  each run returns what its documents gain.

A part's counts are bounded by the two vocabularies, however large the corpus.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import in_batches, saved

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Parts that pairs are dealt into by their first id.
PARTS = 64
# Bytes of text whose tokens are compared at once, and that go into one run.
CHUNK, RUN = 1_000_000, 8_000_000
# Pairs in a compressed block, and runs that are merged at once.
BLOCK, FAN_IN = 1 << 14, 256
# Tokens whose words a worker remembers at most before it starts afresh.
REMEMBERED = 3_000_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.blob = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.append(0, np.cumsum(self.lengths))[:-1]

    def spelled(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[ids] - (ends - lengths), lengths)
        return self.blob[at].tobytes()


class ByteTokenizer(Vocabulary):
    """Byte-level tokens; strings of special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        ids, special = vocabulary["model"]["vocab"], {t["id"] for t in vocabulary["added_tokens"]}
        # The file shows printable bytes as themselves and the others as the characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in shown)
        sign = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        spelled = {i: bytes(map(sign.get, token)) for token, i in ids.items() if set(token) <= sign.keys()}
        super().__init__([spelled.get(i, b"") for i in range(max(ids.values()) + 1)])
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            token: i for i, token in spelled.items() if i not in special})

    def encode(self, words: list[str]) -> np.ndarray:
        """Token ids of all words, each after a space.

        Tokens never reach from one word into the next, unless white space of
        both meets.  So words that start with white space begin a new text.
        """
        starts = [0, *(i for i, word in enumerate(words) if i and word[0].isspace()), len(words)]
        return np.concatenate([self.encoding.encode_to_numpy(" " + " ".join(words[begin:end]), disallowed_special=())
                               for begin, end in zip(starts, starts[1:])]).astype(np.int64)


class PieceTokenizer(Vocabulary):
    """Pieces that hold spaces only at their start."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, and how many each has; the model puts a space before it."""
        found = self.model.encode(words, num_threads=1)
        n = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, n.sum()), n


def token_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ends with each link, the linked tokens' places, and the group of every token of ``a`` and of ``b``.

    Between two neighbouring ends of either side lies one token of each, and
    no two tokens share more than one such stretch.  Groups end where tokens
    of both sides do.  The first array holds 1 where a token of ``a`` ends, 2
    where one of ``b`` does, and 3 for both.
    """
    marks = np.zeros(a_ends[-1] + 1, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] |= 2
    marks = marks[marks > 0]
    in_a, in_b, in_both = marks & 1, marks >> 1, marks == 3
    before = [np.cumsum(x, dtype=np.int64) - x for x in (in_a, in_b, in_both)]
    return marks, before[0], before[1], before[2][in_a > 0], before[2][in_b > 0]


def groups_text(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` as bytes, and where each group's text ends.

    ``a_group`` and ``b_group`` number the groups that the ids belong to.
    """
    n_a, n_b = np.bincount(a_group), np.bincount(b_group)
    ids, sign = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    a_at = np.arange(len(a)) + np.append(0, np.cumsum(n_b))[a_group]
    b_at = np.arange(len(b)) + np.cumsum(n_a)[b_group]
    ids[a_at], ids[b_at] = a, b
    last = np.cumsum(n_a + n_b) - 1
    sign[last], sign[last - n_b] = ord(";"), ord("|")
    digits = np.empty((len(ids), 6), np.uint8)
    digits[:, 5] = sign
    shown = np.ones((len(ids), 6), bool)
    for place in range(4, -1, -1):
        digits[:, place] = ids % 10 + 48
        shown[:, place] = (ids > 0) | (place == 4)
        ids = ids // 10
    return digits[shown], np.cumsum(shown.sum(axis=1))[last]


class AlignedWords:
    """How the tokens of two vocabularies line up in words, worked out once for each word.

    Both vocabularies part a text before every single space that other signs
    surround.  So a text's tokens, links and groups are those of its words,
    each read after a space.
    """

    BOUNDARY = re.compile(r" (?=\S)(?<=\S )")

    def __init__(self, a_tokens: ByteTokenizer, b_tokens: PieceTokenizer):
        self.a_tokens, self.b_tokens = a_tokens, b_tokens
        self.size = 0
        # Groups as text, and links as 64-bit integers: both ids and what ends there.  Both are empty
        # for words that the pieces can't spell.
        self.groups: dict[str, bytes] = {}
        self.links: dict[str, bytes] = {}

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The words of every text, all of which are known afterwards."""
        if self.size > REMEMBERED:
            self.groups.clear()
            self.links.clear()
            self.size = 0
        split = [self.BOUNDARY.split(text) if text else [] for text in texts]
        new = list({word for words in split for word in words if word not in self.links})
        if new:
            self._learn(new)
        return split

    def _learn(self, words: list[str]) -> None:
        raw = [b" " + word.encode() for word in words]
        a, (b, n_b) = self.a_tokens.encode(words), self.b_tokens.encode(words)
        self.size += len(a) + len(b)
        a_ends, ends = np.cumsum(self.a_tokens.lengths[a]), np.cumsum([len(word) for word in raw])
        n_a = np.diff(np.searchsorted(a_ends, ends, "right"), prepend=0)

        edges = np.append(0, np.cumsum(self.b_tokens.lengths[b]))[np.append(0, np.cumsum(n_b))].tolist()
        spelled = self.b_tokens.spelled(b)
        right = np.array([spelled[begin:end] == word for begin, end, word in zip(edges, edges[1:], raw)])
        if not right.all():
            wrong = dict.fromkeys(compress(words, ~right), b"")
            self.groups.update(wrong)
            self.links.update(wrong)
            if not right.any():
                return
            words = list(compress(words, right))
            a, b, n_a, n_b = a[np.repeat(right, n_a)], b[np.repeat(right, n_b)], n_a[right], n_b[right]

        marks, a_at, b_at, a_group, b_group = token_links(np.cumsum(self.a_tokens.lengths[a]),
                                                          np.cumsum(self.b_tokens.lengths[b]))
        last = np.cumsum(n_a) - 1
        text, ends = groups_text(a, b, a_group, b_group)
        self.groups.update(zip(words, _cut(text, ends[a_group[last]])))
        links = (a[a_at] << 16 | b[b_at]) << 2 | marks
        self.links.update(zip(words, _cut(links, 8 * np.searchsorted(a_at, last, "right"))))


def _cut(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of ``values`` up to each end."""
    held, edges = values.tobytes(), [0, *ends.tolist()]
    return [held[begin:end] for begin, end in zip(edges, edges[1:])]


def _packed(*columns: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(b"".join(c.tobytes() for c in columns))


def _unpacked(block: bytes, *kinds: str) -> list[np.ndarray]:
    """Columns of equal length."""
    import zstandard

    raw = zstandard.ZstdDecompressor().decompress(block)
    sizes = [np.dtype(k).itemsize for k in kinds]
    rows = len(raw) // sum(sizes)
    return [np.frombuffer(raw, k, rows, at * rows) for k, at in zip(kinds, accumulate(sizes, initial=0))]


def _blocks(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [_packed(pairs[i:i + BLOCK], counts[i:i + BLOCK]) for i in range(0, len(pairs), BLOCK)]


DOCUMENTS = "run long, slot int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
# ``counts``: blocks of pairs with their documents; ``records``: pair, document and how often it is linked there.
RUNS = "run long, part int, counts array<binary>, records binary"


class _Run:
    """The links of some documents, until they are written out."""

    def __init__(self, number: int):
        self.number, self.slots, self.size = number, 0, 0
        self.links: list[np.ndarray] = []

    def add(self, pairs: np.ndarray, slot: np.ndarray) -> None:
        """Keep a pair of ids and a document in 64 bits; their order is that of the runs."""
        if len(pairs):
            self.links.append(pairs << 31 | slot)

    def parts(self) -> Iterator[tuple[int, int, list[bytes], bytes]]:
        codes, times = np.unique(np.concatenate(self.links), return_counts=True)
        part = ((codes >> 47) % PARTS).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(PARTS + 1))
        for i in np.flatnonzero(np.diff(edges)):
            mine = order[edges[i]:edges[i + 1]]
            pair, slot = codes[mine] >> 31, codes[mine] & 0x7FFFFFFF
            pairs, first = np.unique(pair, return_index=True)
            yield (self.number, int(i), _blocks(pairs, np.diff(np.append(first, len(pair)))),
                   _packed(pair, slot.astype(np.uint32), times[mine].astype(np.uint32)))


def _tokenized(byte_path: str, piece_path: str, kind: pa.DataType):
    """Rows of two sorts: one for each document, and one for each part of each run."""
    def compare(texts: list[str | None], aligned: AlignedWords, run: _Run) -> list[tuple]:
        hashes, held = [], []
        for words in aligned.split(texts):
            links = [aligned.links[word] for word in words]
            spelled = bool(links) and all(links)
            held.append(b"".join(links) if spelled else b"")
            groups = b"".join([aligned.groups[word] for word in words]) if spelled else b""
            hashes.append(hashlib.sha256(groups[:-1]).hexdigest() if spelled else "")
        n_links = np.array([len(links) // 8 for links in held])
        links, owner = np.frombuffer(b"".join(held), np.int64), np.repeat(np.arange(len(texts)), n_links)
        slots = np.arange(run.slots, run.slots + len(texts))
        run.slots += len(texts)
        run.add(links >> 2, slots[owner])
        ended = np.bincount(owner << 2 | links & 3, minlength=4 * len(texts)).reshape(-1, 4)
        return list(zip([run.number] * len(texts), slots.tolist(), (ended[:, 1] + ended[:, 3]).tolist(),
                        (ended[:, 2] + ended[:, 3]).tolist(), ended[:, 3].tolist(), n_links.tolist(), hashes))

    names = ["key", *(x.split()[0] for x in (DOCUMENTS + ", " + RUNS.partition(", ")[2]).split(", "))]
    kinds = [kind, pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int32(), pa.list_(pa.binary()), pa.binary()]

    def rows(keys: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found))
        return pa.RecordBatch.from_arrays([keys, *(pa.array(c, k) for c, k in zip(columns, kinds[1:-3])),
                                           *(pa.nulls(len(keys), k) for k in kinds[-3:])], names)

    def written(run: _Run) -> Iterator[pa.RecordBatch]:
        if run.links:
            for number, *part in run.parts():
                columns = [None, number, *[None] * 6, *part]
                yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], names)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = AlignedWords(ByteTokenizer(byte_path), PieceTokenizer(piece_path))
        run = _Run(TaskContext.get().partitionId() << 32)
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy()
            begin = 0
            while begin < batch.num_rows:
                # As many texts as fit a chunk, one at least.
                end = begin + max(1, int(np.searchsorted(np.cumsum(sizes[begin:]), CHUNK, "right")))
                part = batch.slice(begin, end - begin)
                yield rows(part.column("key"), compare(part.column("text").to_pylist(), aligned, run))
                run.size += int(sizes[begin:end].sum())
                if run.size >= RUN:
                    yield from written(run)
                    run = _Run(run.number + 1)
                begin = end
        yield from written(run)
    return tokenize


def merged(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs in order with the sum of their counts, from sorted runs of compressed blocks.

    The heap holds the last pair of each run's open block.  Everything up to
    the smallest of them is complete.
    """
    rest = [iter(blocks) for blocks in runs]
    open_blocks: dict[int, list[np.ndarray]] = {}
    heap: list[tuple[int, int]] = []

    def refill(i: int) -> None:
        block = next(rest[i], None)
        if block is None:
            open_blocks.pop(i, None)
        else:
            open_blocks[i] = _unpacked(block, "<i8", "<i8")
            heapq.heappush(heap, (int(open_blocks[i][0][-1]), i))

    for i in range(len(runs)):
        refill(i)
    while heap:
        edge = heap[0][0]
        taken = []
        for i, (pairs, counts) in open_blocks.items():
            cut = int(np.searchsorted(pairs, edge, "right"))
            taken.append((pairs[:cut], counts[:cut]))
            open_blocks[i] = [pairs[cut:], counts[cut:]]
        while heap and heap[0][0] == edge:
            refill(heapq.heappop(heap)[1])
        pairs, counts = map(np.concatenate, zip(*taken))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        yield pairs[first], np.add.reduceat(counts[order], first)


def _layer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run in place of all runs with the same part and group."""
    def joined(key: tuple[int, int], runs: list[list[bytes]]) -> pa.RecordBatch:
        blocks = [b for pairs, counts in merged(runs) for b in _blocks(pairs, counts)]
        return pa.RecordBatch.from_arrays([pa.array([key[1]]), pa.array([key[0]], pa.int32()),
                                           pa.array([blocks], pa.list_(pa.binary()))], ["run", "part", "counts"])

    last, runs = None, []
    for batch in batches:
        for part, group, blocks in zip(*(batch.column(c).to_pylist() for c in ("part", "group", "counts"))):
            if runs and (part, group) != last:
                yield joined(last, runs)
                runs = []
            last = part, group
            runs.append(blocks)
    if runs:
        yield joined(last, runs)


def _gained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the documents of each run gain from a part; the part's counts come before its runs."""
    pairs = counts = best = None
    for batch in batches:
        for run, blocks, records in zip(*(batch.column(c).to_pylist() for c in ("run", "counts", "records"))):
            if records is None:
                pairs, counts = map(np.concatenate, zip(*(_unpacked(b, "<i8", "<i8") for b in blocks)))
                first = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
                highest = np.maximum.reduceat(counts, first)
                best = counts == np.repeat(highest, np.diff(np.append(first, len(pairs))))
                continue
            pair, slot, times = _unpacked(records, "<i8", "<u4", "<u4")
            at = np.searchsorted(pairs, pair)
            slots = np.flatnonzero(np.bincount(slot))
            n_best, total = np.zeros(slots[-1] + 1, np.int64), np.zeros(slots[-1] + 1, np.int64)
            np.add.at(n_best, slot, times * best[at])
            np.add.at(total, slot, times * counts[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slots), run)), pa.array(slots, pa.int32()), pa.array(n_best[slots]),
                 pa.array(total[slots])], ["run", "slot", "n_best", "count_sum"])


def alignment_digest(docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row.

    ``a`` are tokens of the byte-level vocabulary, ``b`` pieces of the other;
    both read the text after a space.  ``n_best`` counts the links whose pair
    of ids no pair with the same first id exceeds in documents, and
    ``count_sum`` adds up the documents of all links' pairs.  Groups are the
    shortest stretches where tokens of both sides end together; their hash is
    that of all ids in order, as ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and texts that either vocabulary can't spell byte for
    byte, have no tokens: their numbers are 0 and the hash is empty.  Every row
    is a document of its own.  Paths default to files in the folder that
    TOKENIZER_DIR names.
    """
    paths = [path or os.path.join(os.environ["TOKENIZER_DIR"], name) for path, name in
             ((byte_vocabulary, BYTE_VOCABULARY), (piece_vocabulary, PIECE_VOCABULARY))]
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    written = saved(in_batches(rows, _tokenized(*paths, pa.int64()),
                               f"key long, {DOCUMENTS}, {RUNS.partition(', ')[2]}"), "token-alignment")
    documents = written.where("part IS NULL")
    runs = written.where("part IS NOT NULL")

    counts = runs.select("part", "run", "counts")
    n_runs = runs.select("run").distinct().count()
    while True:
        n_runs = -(-n_runs // FAN_IN)
        grouped = counts.withColumn("group", F.pmod(F.xxhash64("run"), F.lit(max(1, n_runs)))).drop("run")
        counts = saved(in_batches(grouped.repartition("part", "group").sortWithinPartitions("part", "group"), _layer,
                                  "run long, part int, counts array<binary>"), "token-alignment")
        if n_runs <= 1:
            break
    # Runs of a part are spread over places, and its counts go to each of them.
    places = max(1, runs.select("run").distinct().count() // 1000)
    place = F.pmod(F.xxhash64("run"), F.lit(places)).cast("int")
    met = (counts.select("part", F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place"),
                         F.lit(None).cast("long").alias("run"), "counts", F.lit(None).cast("binary").alias("records"))
           .unionByName(runs.select("part", place.alias("place"), "run", F.lit(None).cast("array<binary>").alias("counts"),
                                    "records")))
    gained = in_batches(met.repartition("part", "place").sortWithinPartitions("part", "place", F.asc_nulls_first("run")),
                        _gained, "run long, slot int, n_best long, count_sum long")
    sums = gained.groupBy("run", "slot").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return documents.join(sums, ["run", "slot"], "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
