"""Toxicity scores from subword embeddings.

A word is the mean of the embeddings of its character n-grams, a text the
mean of its words, and a linear softmax on top gives the probability.  All
are trained jointly.  A misspelt insult shares most n-grams with the known
one and so most of its vector.  (A. Joulin et al.: Bag of Tricks for
Efficient Text Classification.)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import in_batches

BUCKETS, DIMENSIONS = 1 << 17, 8
GRAMS = (3, 4, 5)
# Labelled texts that training takes at most for each label, and the longest text among them.
SAMPLE, SAMPLE_BYTES = 2000, 32_768
# Words of fewer training texts are chance.
LEAST_TEXTS = 10
STEPS, RATE, SCALE, DECAY = 40, 0.05, 30.0, 1e-4
REMEMBERED_WORDS = 1_000_000

# Letters of any script, digits and signs that stand for letters keep their place; other ASCII parts words.
_PARTS = bytes(c if c >= 128 or chr(c).isalnum() or chr(c) in "@$" else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_PARTS).split()


def grams_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words in word order, and how many each word has."""
    marked = b"<" + b"><".join(words) + b">"
    lengths = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(lengths)
    chars = np.frombuffer(marked, np.uint8).astype(np.uint64) + np.uint64(1)
    room = np.repeat(ends, lengths) - np.arange(len(chars))
    code, starts, buckets = np.zeros(len(chars), np.uint64), [], []
    for n in range(1, max(GRAMS) + 1):
        code[:len(chars) - n + 1] = code[:len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:]
        if n in GRAMS:
            at = np.flatnonzero(room >= n)
            mixed = code[at] * np.uint64(0x9E3779B97F4A7C15)
            starts.append(at)
            buckets.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
    starts, buckets = np.concatenate(starts), np.concatenate(buckets)
    order = np.argsort(starts, kind="stable")
    return buckets[order], np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(words))


def _sums(values: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """Sums of rows by owner; ``owners`` is sorted."""
    out = np.zeros((size, values.shape[1]), np.float32)
    if len(owners):
        first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        out[owners[first]] = np.add.reduceat(values, first, axis=0)
    return out


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax together.

    Returns what scoring needs: for each n-gram bucket its embedding's pull
    towards label 1, and the bias.  Words of few texts are left out.
    """
    index: dict[bytes, int] = {}
    docs, words, counts = [], [], []
    for text in texts:
        held, times = np.unique(np.array([index.setdefault(w, len(index)) for w in words_of(text)], np.int64),
                                return_counts=True)
        docs.append(np.full(len(held), len(docs)))
        words.append(held)
        counts.append(times / max(1, times.sum()))
    doc, word, share = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (docs, words, counts))
    several = np.bincount(word, minlength=len(index)) >= LEAST_TEXTS
    if not several.any() or len(set(labels)) < 2:
        rate = (sum(labels) + 0.5) / (len(labels) + 1)
        return np.zeros(BUCKETS, np.float32), float(np.log(rate / (1 - rate)))
    number = np.cumsum(several) - 1
    keep = several[word]
    doc, word, share = doc[keep], number[word[keep]], share[keep].astype(np.float32)[:, None]
    gram, per_word = grams_of([w for w, s in zip(index, several) if s])
    gram_word = np.repeat(np.arange(len(per_word)), per_word)
    used, gram = np.unique(gram, return_inverse=True)
    by_word, by_gram = np.argsort(word, kind="stable"), np.argsort(gram, kind="stable")
    length = np.maximum(1, per_word).astype(np.float32)[:, None]

    rng = np.random.RandomState(seed)
    target = np.eye(2, dtype=np.float32)[np.array(labels)]
    weight = (len(labels) / 2 / target.sum(axis=0))[np.array(labels)][:, None].astype(np.float32)
    state = [rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32),
             rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros((1, 2), np.float32)]
    first = [np.zeros_like(x) for x in state]
    second = [np.zeros_like(x) for x in state]
    for step in range(1, STEPS + 1):
        vectors = _sums(state[0][gram], gram_word, len(per_word)) / length
        means = SCALE * _sums(vectors[word] * share, doc, len(labels))
        logits = means @ state[1] + state[2]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) * weight / len(labels)
        to_means = SCALE * error @ state[1].T
        to_words = _sums(to_means[doc[by_word]] * share[by_word], word[by_word], len(per_word)) / length
        slopes = [_sums(to_words[gram_word[by_gram]], gram[by_gram], len(used)), means.T @ error,
                  error.sum(axis=0, keepdims=True)]
        for i, slope in enumerate(slopes):  # Adam
            slope = slope + DECAY * state[i] if i < 2 else slope
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.01 * (slope**2 - second[i])
            state[i] -= RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    pull = np.zeros(BUCKETS, np.float32)
    pull[used] = SCALE * state[0] @ (state[1][:, 1] - state[1][:, 0])
    return pull, float(state[2][0, 1] - state[2][0, 0])


class Scorer:
    """Probabilities of texts; remembers the pull of words it has met."""

    def __init__(self, pull: np.ndarray, bias: float):
        self.pull, self.bias, self.known = pull, bias, {}

    def score(self, texts: list[str | None]) -> np.ndarray:
        split = [words_of(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words}.difference(self.known))
        if new:
            gram, per_word = grams_of(new)
            total = np.bincount(np.repeat(np.arange(len(new)), per_word), self.pull[gram], len(new))
            self.known.update(zip(new, (total / np.maximum(1, per_word)).tolist()))
        out = np.full(len(texts), self.bias)
        for i, words in enumerate(split):
            if words:
                out[i] += sum(map(self.known.__getitem__, words)) / len(words)
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, trains: Column, key: str, text: str,
                    label: str) -> tuple[list[str], list[int]]:
    """At most ``SAMPLE`` texts for each label, spread evenly over the keys."""
    texts, marks = [], []
    by_key = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("__label"))
    for mark in (0, 1):
        ids = by_key.where((F.col("__label") == mark) & trains).orderBy(F.xxhash64(F.lit(5), F.col(key)), key).limit(
            SAMPLE).select(F.col(key).alias("__key"))
        rows = docs.where(F.octet_length(text) <= SAMPLE_BYTES).join(
            F.broadcast(ids), F.col(key) == F.col("__key")).orderBy(F.xxhash64(F.lit(5), F.col(key)), text).limit(
            SAMPLE).select(text).collect()
        texts += [r[0] for r in rows]
        marks += [mark] * len(rows)
    return texts, marks


def toxicity_scores(docs: DataFrame, labels: DataFrame, trains: Column | None = None, key: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> DataFrame:
    """``key, score, predicted`` for every row of ``docs``, from its whole text alone.

    Training takes a bounded sample of the labelled rows where ``trains``, a
    condition on the key, holds.  NULL and empty texts get the score of a
    text without evidence.  Without labels of both kinds all texts get the
    rate of the labels there are.
    """
    pull, bias = train(*labelled_sample(docs, labels, F.lit(True) if trains is None else trains, key, text, label))
    rows = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("string").alias("__text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(pull, bias)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = scorer.score(part.column("__text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                                 [key, "score", "predicted"])

    return in_batches(rows, score, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double, predicted int")
