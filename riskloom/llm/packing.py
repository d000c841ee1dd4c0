"""Pack tokenized documents into fixed-length training sequences.

Bin completion: take the longest piece left, enumerate the fillings of the
room beside it that no other filling dominates, and prefer the one that
wastes least.  (R. Korf: A New Algorithm for Optimal Bin Packing.)

Pieces of equal length are interchangeable, so the search works on the
number of pieces of each length, a table of at most ``capacity`` rows, and
its plan says how often each combination of lengths is used.  Pieces then
find their sequence by their place among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import in_batches, tagged, with_places

VOCABULARY = "word_bpe_49k.json"
# Words whose token ids a worker remembers at most before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# Lengths that the search for a plan looks at before it settles for the best plan found, and the
# levels of the search that keep their tables in memory.
SEARCH_WORK, OPEN_LEVELS = 5_000_000, 50

PIECES = "piece int, start long, length long, ids_crc32 long"


PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def ends_in_letter(word: bytes) -> bool:
    """Whether the last character is a letter from the first Latin blocks."""
    last = word[-2:].decode(errors="ignore")[-1:]
    return last.isalpha() and last < "\u0180"


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    The vocabulary's tokens never span white space, so each word is encoded
    once and remembered.  A-Z are lower-cased first, as the vocabulary does
    itself, unless a text holds combining marks or special tokens, where
    the order of the two steps would matter.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update(zip(part, (np.array(x.ids, "<u4").tobytes() for x in found)))

    def _learn_letters(self, words: Iterable[bytes]) -> list[bytes]:
        """Learn words of plain lower-case letters, which are one token run each; return the others."""
        merge, others = self.tokenizer.model.tokenize, []
        for word in words:
            if not (word.isalpha() and word.islower()):
                text = word.decode()
                # Letters from the first Latin blocks, lower-case and in composed form.
                if not (text.isalpha() and text.islower() and max(text) < "\u0180"):
                    others.append(word)
                    continue
            signs = word.decode("latin1").translate(BYTE_SIGNS)
            self.known[word] = b"".join([x.id.to_bytes(4, "little") for x in merge(signs)])
        return others

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = []
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass")
            split.append((raw if b"\xcc" in raw or b"<|" in raw else raw.lower()).split())
        new = self._learn_letters({w for words in split for w in words}.difference(self.known))
        # Punctuation after a letter is a token run of its own.
        ends = [(w, w.rstrip(PUNCTUATION)) for w in new]
        parts = {x for w, core in ends if core and core != w for x in (core, w[len(core):])}
        plain = set(self._learn_letters(parts.difference(self.known)))
        self._learn([x for x in plain if not x.strip(PUNCTUATION)])
        whole = []
        for w, core in ends:
            if core != w and core in self.known and ends_in_letter(core):
                self.known[w] = self.known[core] + self.known[w[len(core):]]
            else:
                whole.append(w)
        self._learn(whole)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def fewest_possible(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing goes below; ``counts`` by length.

    Pieces over half the capacity need a sequence each.  Those of at least
    some length fit only beside big pieces that leave so much room.
    (S. Martello, P. Toth: bound L2, over all such lengths.)
    """
    half = capacity // 2
    sizes = counts * np.arange(capacity + 1)
    big = int(counts[half + 1:].sum())
    n, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(sizes))
    least = np.arange(half + 1)
    room = (n[capacity - least + 1] - n[half + 1]) * capacity - (total[capacity - least + 1] - total[half + 1])
    beyond = total[half + 1] - total[least] - room
    return big + max(0, -int(-beyond.max() // capacity))


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated fillings of ``room``, least waste first, then longest pieces first.

    A filling is dominated if an unused piece fits beside it, or fits in
    place of a shorter one; None stands for it, so that callers can stop.
    """
    lengths = np.flatnonzero(counts[:room + 1])[::-1].tolist()
    held = counts[lengths].tolist()
    # Bit t of reach[i] tells whether the lengths from the i-th on can fill exactly t.
    reach = [1] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        sums, left, step = reach[i + 1], min(held[i], room // lengths[i]), 1
        while left:
            step = min(step, left)
            sums |= sums << lengths[i] * step
            left, step = left - step, 2 * step
        reach[i] = sums & (2 << room) - 1
    there = int.from_bytes(np.packbits(counts > 0, bitorder="little").tobytes(), "little")

    def fill(at: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for i in range(at, len(lengths)):
            if not reach[i] >> total & 1:
                return
            for n in range(min(held[i], total // lengths[i]), 0, -1):
                if reach[i + 1] >> total - n * lengths[i] & 1:
                    for others in fill(i + 1, total - n * lengths[i]):
                        yield (lengths[i],) * n + others

    for total in range(reach[0].bit_length() - 1, -1, -1):
        if reach[0] >> total & 1:
            waste = room - total
            for filling in fill(0, total):
                unused = there
                for x, n in Counter(filling).items():
                    if counts[x] == n:
                        unused ^= 1 << x
                dominated = any(unused >> y + 1 & (1 << waste) - 1 for y in {0, *filling})
                yield None if dominated else filling


def _choices(counts: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int] | None]:
    """Sequences that hold the longest piece: as often as the pieces allow, then once; None if dominated."""
    first = int(np.flatnonzero(counts)[-1])
    others = counts.copy()
    others[first] -= 1
    for filling in fillings(others, capacity - first):
        if filling is None:
            yield None
            continue
        lengths = (first, *filling)
        times = min(int(counts[x]) // n for x, n in Counter(lengths).items())
        yield lengths, times
        if times > 1:
            yield lengths, 1


def packing_plan(histogram: dict[int, int], capacity: int, work: int = SEARCH_WORK) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence, how many such sequences), for pieces counted by length.

    Branch and bound over all pieces.  The first descent always takes the
    filling with least waste; the search ends when a plan meets the lower
    bound, all others are ruled out, or ``work`` is spent.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    if not counts.any():
        return []
    least, best, fewest = fewest_possible(counts, capacity), [], int(counts.sum()) + 1
    done: list[tuple[tuple[int, ...], int]] = []
    # Pieces left at each level, choices tried there, and the choices; only the last levels keep theirs open.
    levels: list[list] = [[counts, 0, None]]
    used = 0
    while levels and fewest > least and (work > 0 or not best):
        level = levels[-1]
        if level[2] is None:
            level[2] = islice(_choices(level[0], capacity), level[1], None)
            work -= int(np.count_nonzero(level[0]))
        choice = next(level[2], ())
        level[1] += 1
        work -= 20
        if choice is None:
            continue
        if not choice:
            levels.pop()
            if done:
                used -= done.pop()[1]
            continue
        work -= 100
        lengths, times = choice
        left = level[0].copy()
        for x, n in Counter(lengths).items():
            left[x] -= n * times
        if used + times + fewest_possible(left, capacity) >= fewest:
            continue
        if not left.any():
            best, fewest = [*done, choice], used + times
            continue
        done.append(choice)
        used += times
        levels.append([left, 0, None])
        if len(levels) > OPEN_LEVELS:
            levels[-OPEN_LEVELS - 1][2] = None
    return best


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 capacity: int = 2048) -> DataFrame:
    """``key, piece, start, length, ids_crc32``: token ids with a closing 0, cut at ``capacity``."""
    rows = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("string").alias("__text"))
    kind = rows.schema[key].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            for at in range(0, max(1, batch.num_rows), 1000):
                part = batch.slice(at, 1000)
                owner, pieces = [], []
                for i, ids in enumerate(encoder.encode(part.column("__text").to_pylist())):
                    ids += b"\0\0\0\0"
                    for n, begin in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[begin:begin + 4 * capacity]
                        owner.append(i)
                        pieces.append((n, begin // 4, len(held) // 4, zlib.crc32(held)))
                columns = list(zip(*pieces)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(owner, pa.int64())), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[1:])],
                    [key, *(x.split()[0] for x in PIECES.split(", "))])

    return in_batches(rows, cut, f"`{key}` {kind}, {PIECES}")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
                   capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names.  An empty or NULL text is its closing
    token alone.  Only documents longer than ``capacity`` are cut.  Repeated
    rows are packed as often as they occur.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = tagged(token_pieces(docs, tokenizer, key, text, capacity), "packing")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = []  # (length, first place, first sequence, offset): at most a few for each length
    taken, sequences = dict.fromkeys(histogram, 0), 0
    for lengths, times in packing_plan(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            place = batch.column("__place_of_length").to_numpy()
            row = table[np.searchsorted(codes, (batch.column("length").to_numpy() << 48) + place, "right") - 1]
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + place - row[:, 1]), pa.array(row[:, 3])],
                [*names, "sequence_id", "offset"])

    ranked = with_places(pieces, "length", "__place_of_length").select(
        key, *(x.split()[0] for x in PIECES.split(", ")), "__place_of_length")
    kind = ranked.schema[key].dataType.simpleString()
    return in_batches(ranked, placed, f"`{key}` {kind}, {PIECES}, sequence_id long, offset long")
