"""Scores, languages and URL verdicts: held-out accuracy, plain computations, and odd rows."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import language_id, language_model, queries, toxicity, url_filter
from tests.conftest import data_dir

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block", "d.example.com/en/x": "allow"}


def verdict(url, listed):
    """(host, path, rule, verdict) of one address."""
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (("." + host).endswith("." + r.split("/")[0]) and host
                                 and path.startswith("/" + r.split("/", 1)[1]))]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else "block" if host + path and (host, path) in listed else "allow"


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "built"])
def test_url_verdicts(spark, scale):
    if scale == "built":
        urls = [None, "", "no scheme", "://", "http://", "http://COM/", "http://com", "HTTP://www.Example.COM/en/a?b#c",
                "https://x.example.com/en/", "https://xexample.com/en/", "ftp://a.net/es/1", "http://a.net/e",
                "http://a.org/1?u=http://b.com/", "http://a.org#x", "http://ü.org/\U0001f600", "http://d.example.com/en/xy"]
        pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    else:
        pages = spark.read.parquet(f"{data_dir(scale)}/pages.parquet").select("page_id", "url")
    listed = pages.where("page_id % 3 = 0").select("url")
    known = {verdict(r.url, ())[:2] for r in listed.collect()}
    found = url_filter.url_verdicts(pages, RULES, listed)
    got = sorted(((r.page_id, r.url, r.host, r.path, r.rule, r.verdict) for r in found.collect()), key=str)
    assert got == sorted(((r.page_id, r.url, *verdict(r.url, known)) for r in pages.collect()), key=str)
    assert url_filter.url_verdicts(pages.limit(0), RULES, listed.limit(0)).count() == 0


def test_bloom_filter_misses_nothing(spark):
    entries = spark.range(5000).select(F.concat(F.lit("e"), "id").alias("entry"))
    table = url_filter.bloom_filter(entries)
    hashes = spark.range(20000).select(F.concat(F.lit("e"), "id").alias("entry")).select(
        *url_filter._hashes(F.col("entry"))).toPandas().to_numpy(np.int64)
    held = url_filter.may_hold(table, hashes[:, 0].copy(), hashes[:, 1].copy())
    assert held[:5000].all() and held[5000:].mean() < 0.02


def ranked_right(labels, scores):
    """Share of (1, 0) pairs in the right order."""
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    ones = labels == 1
    return (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    found = queries.toxic_documents(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    assert len(found) == 10000 and found.score.between(0, 1).all()
    assert (found.held_out == [zlib.crc32(str(x).encode()) % 5 == 0 for x in found.doc_id]).all()
    held = found[found.held_out].merge(labels[labels.toxic.notna()], on="doc_id")
    assert ranked_right(held.toxic.to_numpy(), held.score.to_numpy()) > 0.88


def test_toxicity_knows_misspellings():
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijkl") for _ in range(6)) for _ in range(60)]
    texts, labels = [], []
    for i in range(300):  # made up for the test: half of the texts hold an insult
        held = [rng.choice(words) for _ in range(40)]
        if i % 2:
            held[rng.randrange(40)] = "worthless"
        texts.append(" ".join(held))
        labels.append(i % 2)
    scorer = toxicity.Scorer(*toxicity.train(texts, labels))
    clean = " ".join(words[:40])
    plain, misspelt = scorer.score([clean, clean + " worthles w0rthless"])
    assert misspelt > plain
    assert np.isfinite(scorer.score([None, "", "\U0001f600", "x" * 10**6])).all()


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 0.5), (None, None, 0.1), (1, "", 0.2)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(docs, labels).collect()] == [0.5] * 3
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def spelled(word, units):
    """Numbers of a word's units, looked up one by one."""
    if (word, True) in units:
        return [units[word, True]]
    parts = [word[i:i + language_model.PIECE] for i in range(0, len(word), language_model.PIECE)]
    return [n for part in parts for n in ([units[part, False]] if (part, False) in units
                                          else [units[bytes([c]), False] for c in part])]


def plain_likelihood(text, units, network):
    """Sum over all units of log P(class) + log P(unit in class), one at a time."""
    held = {(unit, whole): i for i, (unit, whole, _) in enumerate(units)}
    ids = [n for word in text.encode().lower().split() for n in spelled(word, held)]
    padded = [len(units)] * 2 + ids + [len(units)] * 2
    near, total = network.near.astype(float).reshape(4, len(units) + 1, -1), 0.0
    for i, unit in enumerate(ids):
        sides = padded[i], padded[i + 1], padded[i + 3], padded[i + 4]
        hidden = np.append(np.tanh(sum(near[k, n] for k, n in enumerate(sides))), 1)
        group = int(np.searchsorted(network.starts, unit, "right")) - 1
        low, high = network.starts[group:group + 2]
        classes, inner = np.exp(network.to_class @ hidden), np.exp(network.to_unit[low:high] @ hidden)
        total += np.log(classes[group] / classes.sum()) + np.log(inner[unit - low] / inner.sum())
    return total


def test_pseudo_likelihood_of_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    units = language_model.vocabulary(docs)
    network = language_model.train_network(language_model.spelled(docs, units), units)
    first = language_model.Network([n for *_, n in units])
    texts = {r.doc_id: r.text for r in docs.where("length(text) < 2000").limit(30).collect()}
    found = {r.doc_id: r for r in language_model.pseudo_likelihoods(docs).where(F.col("doc_id").isin(*texts)).collect()}
    for key, text in texts.items():
        assert found[key].n_words == len(text.encode().split())
        assert found[key].log_likelihood == pytest.approx(plain_likelihood(text, units, network), rel=1e-2)
    untrained = sum(plain_likelihood(text, units, first) for text in texts.values())
    assert sum(r.log_likelihood for r in found.values()) > 0.8 * untrained


def test_every_word_has_units_of_its_own(spark):
    docs = spark.createDataFrame([("ab ab Ab xyzw \u4e16\u754c",), ("q" * 50,), (None,)], "text string")
    units = language_model.vocabulary(docs)
    speller = language_model.Speller(units)
    held = {(unit, whole): i for i, (unit, whole, _) in enumerate(units)}
    words = [b"ab", b"xyzw", b"never", "\u4e16\u754c\u4eba".encode(), bytes(range(128, 140)), b"abab"]
    codes = [np.frombuffer(speller[w], np.int32).tolist() for w in words]
    assert codes == [spelled(w, held) for w in words]
    assert len({tuple(c) for c in codes}) == len(words)


def test_network_slopes():
    """Slopes against small differences; probabilities of all units add up to one; every unit is a target."""
    network = language_model.Network(list(range(300, 0, -1)))
    edge = network.edge
    ids = np.array([edge, edge, *np.random.RandomState(2).randint(0, 300, 400), edge, edge], np.int32)
    at = np.flatnonzero(ids != edge)
    slopes = network.slopes(ids, at[np.argsort(ids[at], kind="stable")])
    for name in network.NAMES:
        weights = getattr(network, name)
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[place] += 0.05
        above = network.log_probabilities(ids, at).sum()
        weights[place] -= 0.1
        below = network.log_probabilities(ids, at).sum()
        weights[place] += 0.05
        assert (below - above) / 0.1 == pytest.approx(slopes[name][place], rel=0.02, abs=0.002)
    probe = np.tile(ids[3:8], edge)
    probe[2::5] = np.arange(edge)
    assert np.exp(network.log_probabilities(probe, np.arange(edge) * 5 + 2)).sum() == pytest.approx(1, abs=1e-3)
    squares = {name: np.ones_like(getattr(network, name)) for name in network.NAMES}
    before = network.log_probabilities(ids, at).sum()
    assert network.train(ids, 1, squares) == len(at)
    assert network.log_probabilities(ids, at).sum() > before


def test_pseudo_likelihood_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b a", 1), (2, "a " * 9000, 1)],
                                 "doc_id long, text string, n_words int")
    found = sorted(language_model.pseudo_likelihoods(docs).collect(), key=lambda r: r.n_words)
    assert [r.n_words for r in found] == [0, 0, 3, 9000]
    assert [r.per_word is None for r in found] == [True, True, False, False]
    assert found[0].log_likelihood == 0 and found[3].log_likelihood < 0
    assert language_model.pseudo_likelihoods(docs.limit(0)).count() == 0


def test_page_languages(spark):
    """Pages built from labelled documents: half declare their language, some the wrong one."""
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("n_chars > 60")
    held = docs.orderBy(F.xxhash64(F.lit(9), "doc_id")).limit(600).toPandas()
    rng = random.Random(6)
    pages = []
    for i, (text, lang) in enumerate(zip(held.text, held.lang)):
        said = rng.choice([f" lang='{lang}-XX'", "", "", ' lang="en"'])
        pages.append((i, f"http://{lang}{i % 7}.example.org/", f"<html{said}><script>var x</script><p>{text[:200]}</p></html>"))
    pages += [(1000, None, None), (1001, "x", ""), (None, "http://en1.example.org", "<html lang=en>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in language_id.page_languages(table, docs).collect()}
    assert len(found) == len(pages)
    assert np.mean([found[i].language == lang for i, lang in enumerate(held.lang)]) > 0.97
    assert found[None].language == "en" and all(0 < r.probability <= 1 for r in found.values())
    assert language_id.page_languages(table.limit(0), docs).count() == 0
    assert language_id.page_languages(table, docs.limit(0)).where("language IS NULL").count() == len(pages)


def test_each_distinct_word_is_spelled_once():
    units = [(b"ab", True, 9), (b"xyz", False, 5), *((bytes([i]), False, 0) for i in range(256))]
    speller, given = language_model.Speller(units), []
    spell = speller.spell
    speller.spell = lambda words: given.extend(words.to_pylist()) or spell(words)
    texts = [None, "", " \t", "AB ab\x0bxyzq", "\u00e9\x00 ab  XYZq\r\n", "\u00a0ab"]
    n_words, codes = language_model.spelled_texts(pa.array(texts), speller)
    words = [(text or "").encode().lower().split() for text in texts]
    held = {(unit, whole): i for i, (unit, whole, _) in enumerate(units)}
    assert n_words.to_pylist() == [len(w) for w in words]
    assert [np.frombuffer(c, np.int32).tolist() for c in codes.to_pylist()] == [
        [n for word in w for n in spelled(word, held)] for w in words]
    assert sorted(filter(None, given)) == sorted({word for w in words for word in w})
