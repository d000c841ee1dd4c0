"""Score documents by masked pseudo-likelihood.

A small network predicts every unit of a text from the two units on either
side of it; a document's score is the sum of these conditional
log-probabilities.  (J. Salazar et al.: Masked Language Model Scoring.)

A unit is a frequent word, or a piece of another word: ``PIECE`` bytes where
these are frequent, else single bytes.  So every word is predicted, however
rare.  The number of units grows with the cube root of the corpus.

The network adds one embedding for each neighbour, squashes the sum, and
predicts the unit in two steps: its class among units of similar frequency,
then the unit in the class.

Training covers the whole corpus.  Every partition trains a copy from the
same start, with each of its units as a target once, and Spark averages the
copies by the units they saw.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import in_batches, saved

PIECE = 3
SIDES = np.array([-2, -1, 1, 2])
WIDTH = 16  # hidden units
RATE = 0.1
ROWS, BLOCK = 32768, 2048  # positions scored, and compared with all classes, at once
TEXTS = 500  # texts learnt from at once
CHUNK = 1 << 14


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words parted by white space.  Some are empty where a text is NULL, or starts or ends with white space."""
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(split_words(batch.column(0)).flatten())
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    counts = in_batches(docs.select(F.col(f"`{text}`").cast("string")), count, "word string, n long")
    return counts.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, name: str, size: int) -> DataFrame:
    """The ``size`` rows of the greatest ``n``, ties by ``name``.

    The count that they reach down to is found first, so that partitions send
    few other rows to be sorted.  N words have at most about sqrt(2 N)
    different counts.
    """
    least, held = 1, 0
    for r in sorted(counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).collect(), reverse=True):
        least, held = r.n, held + r.rows
        if held >= size:
            break
    return counts.where(F.col("n") >= least).orderBy(F.desc("n"), name).limit(size)


def vocabulary(docs: DataFrame, text: str = "text") -> list[tuple[bytes, bool, int]]:
    """Units by falling frequency: bytes, whether they are a whole word, and how often they occur."""
    counts = word_counts(docs, text).persist()
    try:
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        half = 256 + round(8 * total ** (1 / 3))
        words = most_frequent(counts, "word", half).collect()
        known = docs.sparkSession.createDataFrame([(r.word,) for r in words], "word string")
        parts = F.expr(f"transform(sequence(1, octet_length(word), {PIECE}), "
                       f"i -> substring(cast(word AS binary), i, {PIECE}))")
        pieces = counts.join(F.broadcast(known), "word", "left_anti").select(F.explode(parts).alias("piece"), "n")
        pieces = pieces.groupBy("piece").agg(F.sum("n").alias("n")).persist()
        try:
            found = {bytes(r.piece): r.n for r in most_frequent(pieces, "piece", half).collect()}
        finally:
            pieces.unpersist()
    finally:
        counts.unpersist()
    found = {bytes([i]): 0 for i in range(256)} | found
    units = [(r.word.encode(), True, r.n) for r in words] + [(piece, False, n) for piece, n in found.items()]
    return sorted(units, key=lambda unit: (-unit[2], unit))


class Speller:
    """Numbers of the units of words; a piece that is no unit is spelled in bytes."""

    def __init__(self, units: list[tuple[bytes, bool, int]]):
        whole = np.array([whole for _, whole, _ in units], bool)
        self.words = pa.array([unit for unit, whole, _ in units if whole], pa.binary())
        self.word_units = np.flatnonzero(whole)
        pieces = pa.array([unit for unit, whole, _ in units if not whole], pa.binary())
        keys = self._keys(*_bytes_of(pieces))
        order = np.argsort(keys)
        self.keys, self.piece_units = keys[order], np.flatnonzero(~whole)[order]
        self.byte_units = self.piece_units[np.searchsorted(self.keys, np.arange(1, 257) << 9 * (PIECE - 1))]

    @staticmethod
    def _keys(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces as integers, nine bits for each byte or its absence."""
        keys = np.zeros(len(begins), np.int64)
        for at in range(PIECE):
            place = begins + at
            keys = keys << 9 | np.where(place < ends, data[np.minimum(place, ends - 1)] + np.int64(1), 0)
        return keys

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The units of all words in turn, and how many each word has."""
        data, begins, ends = _bytes_of(words)
        known = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        n_parts = np.where(known >= 0, 1, -(-(ends - begins) // PIECE))
        word, place = _spread(n_parts)
        begins, ends = begins[word] + PIECE * place, ends[word]
        keys = self._keys(data, begins, ends)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        units = np.where(self.keys[at] == keys, self.piece_units[at], -1)
        is_word = known[word] >= 0
        units[is_word] = self.word_units[known[word[is_word]]]

        n_units = np.where(units >= 0, 1, np.minimum(PIECE, ends - begins))
        part, place = _spread(n_units)
        found = np.where(units[part] >= 0, units[part], self.byte_units[data[begins[part] + place]])
        return found.astype(np.int32), np.bincount(word[part], minlength=len(words))

    def __getitem__(self, word: bytes) -> bytes:
        """The numbers of one word's units as 32-bit integers."""
        return self.spell(pa.array([word], pa.binary()))[0].tobytes()


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that hold all words, and where each begins and ends."""
    _, offsets, data = words.buffers()
    edges = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), edges[:-1], edges[1:]


def _spread(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``n`` members of every group: the group of each, and its place there."""
    group = np.repeat(np.arange(len(n)), n)
    return group, np.arange(len(group)) - (np.cumsum(n) - n)[group]


def spelled(docs: DataFrame, units: list[tuple[bytes, bool, int]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, codes``: the unit numbers of every text."""
    rows = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("string").alias("__text"))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(units)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                keys, texts = batch.slice(i, TEXTS).columns
                yield pa.RecordBatch.from_arrays([keys, *spelled_texts(texts, speller)], [key, "n_words", "codes"])

    return in_batches(rows, spell, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_words long, codes binary")


def spelled_texts(texts: pa.Array, speller: Speller) -> tuple[pa.Array, pa.Array]:
    """How many words each text has, and its unit numbers as 32-bit integers.  Each distinct word is spelled once."""
    split = split_words(texts)
    words = split.flatten().dictionary_encode()
    units, n_units = speller.spell(words.dictionary.cast(pa.binary()))
    word = words.indices.to_numpy()
    at, place = _spread(n_units[word])
    codes = units[(np.cumsum(n_units) - n_units)[word][at] + place]
    upto = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
    n_words = np.diff(np.append(0, np.cumsum(n_units[word] > 0))[upto])
    edges = 4 * np.append(0, np.cumsum(n_units[word]))[upto]
    return pa.array(n_words), pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(codes)])


def joined(codes: pa.Array, edge: int) -> np.ndarray:
    """The unit numbers of all texts with two edges around each."""
    return np.frombuffer((np.int32(edge).tobytes() * 2).join([b"", *codes.to_pylist(), b""]), np.int32)


class Network:
    """Predicts units from their neighbours.

    ``near`` holds an embedding of every unit for each side, ``to_class`` and
    ``to_unit`` the weights of each class and each unit, ending in a bias.
    Units are numbered by falling frequency, and the first classes are the
    smallest, so most predictions compare few units.
    """

    NAMES = ("near", "to_class", "to_unit")

    def __init__(self, counts: list[int], seed: int = 1):
        """Untrained: predicts each unit by its frequency."""
        self.edge = len(counts)
        size = int(np.ceil(np.sqrt(self.edge) / 1.5))
        self.starts = np.unique(np.ceil(self.edge * (np.arange(size + 1) / size)**2).astype(np.int64))
        sizes = np.diff(self.starts)
        rng = np.random.RandomState(seed)
        n = np.array(counts) + 0.5
        by_class = np.add.reduceat(n, self.starts[:-1])
        self.near = rng.normal(0, 0.1, (len(SIDES) * (self.edge + 1), WIDTH)).astype(np.float32)
        self.to_class = rng.normal(0, 0.1, (len(sizes), WIDTH + 1)).astype(np.float32)
        self.to_unit = rng.normal(0, 0.1, (self.edge, WIDTH + 1)).astype(np.float32)
        self.to_class[:, -1] = np.log(by_class / n.sum())
        self.to_unit[:, -1] = np.log(n / np.repeat(by_class, sizes))

    def _hidden(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``near`` for all neighbours, and the hidden units with a constant one."""
        rows = ids[at + SIDES[:, None]] + (np.arange(len(SIDES)) * (self.edge + 1))[:, None]
        hidden = np.ones((len(at), WIDTH + 1), np.float32)
        np.tanh(sum(np.take(self.near, side, axis=0, mode="clip") for side in rows), out=hidden[:, :WIDTH])
        return rows, hidden

    def _parts(self, units: np.ndarray) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Slices of the sorted units: first of all units with their classes, then of each class with its units.

        Each comes with the rows of its weights and the place of the right answer among them.
        """
        edges = np.searchsorted(units, self.starts)
        group = np.repeat(np.arange(len(self.starts) - 1), np.diff(edges))
        for i in range(0, len(units), BLOCK):
            yield "to_class", slice(i, i + BLOCK), slice(None), group[i:i + BLOCK]
        bounds, edges = self.starts.tolist(), edges.tolist()
        for low, high, begin, end in zip(bounds, bounds[1:], edges, edges[1:]):
            if begin < end:
                yield "to_unit", slice(begin, end), slice(low, high), units[begin:end] - low

    def log_probabilities(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the units at the given positions, each from its neighbours on both sides."""
        out = np.empty(len(at))
        for i in range(0, len(at), ROWS):
            part = at[i:i + ROWS]
            order = _sorted_order(ids[part])
            part = part[order]
            hidden, found = self._hidden(ids, part)[1], np.zeros(len(part), np.float32)
            for name, where, rows, right in self._parts(ids[part]):
                scores = hidden[where] @ getattr(self, name)[rows].T
                found[where] += scores[np.arange(len(right)), right]
                found[where] -= np.log(_sums(np.exp(scores, out=scores)))
            out[i + order] = found
        return out

    def train(self, ids: np.ndarray, seed: int, squares: dict[str, np.ndarray]) -> int:
        """Take every unit as a target once, in shuffled steps; ``squares`` keeps the sums that Adagrad needs."""
        targets = np.random.RandomState(seed).permutation(np.flatnonzero(ids != self.edge))
        step = 4 * self.edge  # so that updating all weights costs the same for each position
        for i in range(0, len(targets), step):
            at = targets[i:i + step]
            for name, slope in self.slopes(ids, at[_sorted_order(ids[at])]).items():
                squares[name] += slope * slope
                slope /= np.sqrt(squares[name])
                slope *= RATE
                weights = getattr(self, name)
                weights -= slope
        return len(targets)

    def slopes(self, ids: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the negative summed log-probability at positions sorted by their unit."""
        neighbours, hidden = self._hidden(ids, at)
        found = {name: np.zeros_like(getattr(self, name)) for name in self.NAMES}
        back = np.zeros((len(at), WIDTH), np.float32)
        for name, where, rows, right in self._parts(ids[at]):
            weights, inputs = getattr(self, name)[rows], hidden[where]
            odds = inputs @ weights.T
            total = _sums(np.exp(odds, out=odds))[:, None]
            odds[np.arange(len(right)), right] -= total[:, 0]
            back[where] += (odds @ weights)[:, :WIDTH] / total
            found[name][rows] += odds.T @ (inputs / total)
        back *= 1 - hidden[:, :WIDTH]**2
        # Two neighbouring numbers are added at once, as one complex number.
        near, pairs = found["near"].view(np.complex64).reshape(-1), back.view(np.complex64).reshape(-1)
        for side in neighbours:
            np.add.at(near, (side[:, None] * (WIDTH // 2) + np.arange(WIDTH // 2)).reshape(-1), pairs)
        return found


def _sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[1], np.float32)


def _sorted_order(units: np.ndarray) -> np.ndarray:
    """NumPy sorts 16-bit numbers several times as fast."""
    return np.argsort(units.astype(np.uint16) if len(units) and units.max() < 1 << 16 else units, kind="stable")


def train_network(texts: DataFrame, units: list[tuple[bytes, bool, int]]) -> Network:
    """Train on the ``codes`` of all texts."""
    network = Network([n for *_, n in units])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, turn = 0, 0
        squares = {k: np.ones_like(getattr(network, k)) for k in Network.NAMES}
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                turn += 1
                seen += network.train(joined(batch.column(0).slice(i, TEXTS), network.edge), turn, squares)
        if seen:
            flat = np.concatenate([getattr(network, k).reshape(-1) for k in Network.NAMES])
            held = [flat[i:i + CHUNK].tobytes() for i in range(0, len(flat), CHUNK)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(np.full(len(held), seen)),
                                              pa.array(held, pa.binary())], ["chunk", "seen", "numbers"])

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, last = None, 0, None
        for batch in batches:  # sorted by chunk; one running sum at a time
            for chunk, n, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                if chunk != last and last is not None:
                    yield _averaged(last, total, seen)
                    total, seen = None, 0
                added = np.frombuffer(numbers, np.float32).astype(np.float64) * n
                total, seen, last = added if total is None else total + added, seen + n, chunk
        if last is not None:
            yield _averaged(last, total, seen)

    schema = "chunk long, seen long, numbers binary"
    copies = in_batches(texts.select("codes"), learn, schema)
    chunks = sorted(copies.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(average, schema).collect())
    if chunks:
        flat, at = np.frombuffer(b"".join(r.numbers for r in chunks), np.float32), 0
        for name in Network.NAMES:
            old = getattr(network, name)
            setattr(network, name, flat[at:at + old.size].reshape(old.shape))
            at += old.size
    return network


def _averaged(chunk: int, total: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([seen]),
                                       pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())],
                                      ["chunk", "seen", "numbers"])


def pseudo_likelihoods(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, log_likelihood, per_word`` for every row of ``docs``, from its whole text.

    ``per_word`` is the mean, higher for more predictable text.  A text
    without words, or NULL, has a likelihood of one (0.0) and no mean.
    """
    units = vocabulary(docs, text)
    texts = saved(spelled(docs, units, key, text), "spelled_texts")
    network = train_network(texts, units)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                keys, n_words, codes = batch.slice(i, TEXTS).columns
                ids, n_units = joined(codes, network.edge), pc.binary_length(codes).to_numpy(zero_copy_only=False) // 4
                found = network.log_probabilities(ids, np.flatnonzero(ids != network.edge))
                total = np.bincount(np.repeat(np.arange(len(n_units)), n_units), found, len(n_units)).astype(np.float64)
                words = n_words.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [keys, n_words, pa.array(total), pa.array(total / np.maximum(1, words), mask=words == 0)],
                    [key, "n_words", "log_likelihood", "per_word"])

    return in_batches(texts, score, f"`{key}` {texts.schema[key].dataType.simpleString()}, n_words long, "
                                    "log_likelihood double, per_word double")
