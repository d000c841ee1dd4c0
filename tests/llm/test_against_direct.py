"""Every corpus operator against a plain computation, on real tables and on rows built here."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm import (compression_rules, decontamination, near_duplicates, packing, queries,
                          repeated_passages, sharding, suffixes)
from tests.conftest import data_dir
from tests.llm import direct

SCHEMA = "doc_id long, text string, n_words string, band string"


def odd_texts():
    """Made-up texts: none, empty, short, long, repeated, with odd characters."""
    rng = random.Random(3)
    prose = [" ".join(rng.choice("amber birch cedar dune ember fjord grove heron inlet jetty kelp".split())
                      + str(rng.randrange(40)) for _ in range(n)) for n in (3, 9, 12, 80, 300, 5000)]
    edited = prose[4].split()
    edited[7] = "changed"
    return [None, "", " \n\t ", "one", "One", *prose, prose[3], prose[3].upper(), " ".join(edited), "ab" * 900,
            "x" * 1000, prose[5][:3000] + " new ending " + prose[4], "Ünïcode’s   wörds here \U0001f600 " * 40,
            "J̌ é <|endoftext|> I'LL don't 123", "\x00\x1f control \x7f"]


@pytest.fixture(scope="module", params=["sf0.01", "odd", "built"])
def docs(request, spark):
    if request.param == "built":
        rows = [(i if i != 6 else None, t, "clash", "x") for i, t in enumerate(odd_texts())]
        return spark.createDataFrame(rows + rows[4:9], SCHEMA).repartition(3).cache()
    return spark.read.parquet(f"{data_dir(request.param)}/documents.parquet")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_text_measures(docs, empty):
    found = rows_of(compression_rules.compression_verdicts(docs), "doc_id", "n_words", "word_chars", "n_symbols",
                    "n_dup_lines", "n_repeat_words")
    assert found == sorted(((k, *direct.text_measures(t)) for k, t in pairs(docs)), key=str)
    assert compression_rules.compression_verdicts(empty).count() == 0


def test_near_duplicates(docs, empty):
    held = [(k, t) for k, t in pairs(docs) if k is not None]
    want = direct.near_duplicate_components(held)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id is None or r.component_id == r.doc_id) for r in found)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Buckets and clusters beyond their limits give the same groups."""
    monkeypatch.setattr(near_duplicates, "LARGE_BUCKET", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(150)] = f"e{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == \
        direct.near_duplicate_components(rows)


def test_signature_estimates_similarity():
    rng = np.random.RandomState(1)
    for share in (0.5, 0.8, 0.95):
        sets = rng.randint(0, 2**62, (40, 2000)).astype(np.uint64)
        errors = []
        for s in sets:
            cut = int(2000 * (1 - share) / (1 + share))
            one, two = np.unique(s[cut:]), np.unique(s[:len(s) - cut])
            packs = [np.frombuffer(near_duplicates.packed(near_duplicates.minima(x)), np.uint8) for x in (one, two)]
            true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
            errors.append(near_duplicates.estimated_similarity(packs[0], packs[1][None])[0] - true)
        assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.18


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.9])
def test_few_near_duplicates_are_missed(similarity):
    """By the bands, or by an estimate under the threshold less its slack."""
    hashes, by_chance = near_duplicates.HASHES, 0.5**near_duplicates.LOW_BITS
    no_band = (1 - similarity**near_duplicates.ROWS_PER_BAND)**near_duplicates.BANDS
    agree = similarity + (1 - similarity) * by_chance
    least = hashes * (by_chance + (1 - by_chance) * (similarity - near_duplicates.ESTIMATE_SLACK))
    too_low = sum(math.comb(hashes, n) * agree**n * (1 - agree)**(hashes - n) for n in range(math.ceil(least)))
    assert no_band + too_low < 1e-6


def test_repeated_passages(docs, empty):
    found = rows_of(repeated_passages.digest(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found == direct.repeated_digests(pairs(docs))
    assert repeated_passages.digest(empty).count() == 0


def test_repeats_of_one_anchor_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_CONTEXTS", 5)
    rng = random.Random(4)
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(90))
    rows = [(i, f"{rng.random()} {'ab'[i % 2]}{passage}{'cde'[i % 3]} {rng.random()}") for i in range(60)]
    found = repeated_passages.digest(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(found, *found.columns) == direct.repeated_digests(rows)


def test_passages_by_words(spark):
    """Made-up texts of short words, whose pieces recur in other texts and between other spaces."""
    rng = random.Random(8)
    pieces = [[f"{rng.randrange(1000)}" for _ in range(n)] for n in (20, 30, 49, 50, 51, 70)]
    rows = [(0, None), (1, ""), (2, "one")]
    for i in range(3, 40):
        words = []
        for _ in range(3):
            words += [f"é{rng.random():.5f}" for _ in range(rng.randrange(4))] + rng.choice(pieces)
        rows.append((i, rng.choice(["", " "]) + rng.choice([" ", "\n", " \t"]).join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.without_repeats(docs, by_words=True).collect()
    assert sorted((r.doc_id, (r.text or "").split()) for r in found) == direct.words_outside_passages(rows)


def test_long_strings_of_few_words_are_passages_too(spark):
    """Made-up texts without spaces, and with 30 long words."""
    for shared in ("".join(f"{i}語" for i in range(150)), " ".join(f"{i:020}" for i in range(30))):
        docs = spark.createDataFrame([(1, f"east {shared} one"), (2, f"north {shared} two")],
                                     "doc_id long, text string")
        found = repeated_passages.without_repeats(docs, by_words=True).collect()
        assert {r.doc_id: r.text.split() for r in found} == {1: ["east", "one"], 2: ["north", "two"]}


def test_suffix_order():
    rng = random.Random(2)
    for letters in ("ab", "a", "abcdefgh", "\x00\xff"):
        for n in (1, 2, 7, 60, 400):
            text = "".join(rng.choice(letters) for _ in range(n)).encode("latin1")
            wanted = np.ones(n, bool)
            assert suffixes.sorted_suffixes(text, wanted, n).tolist() == sorted(range(n), key=lambda i: text[i:])
            some = np.array([rng.random() < 0.3 for _ in range(n)])
            order = [i for i in suffixes.sorted_suffixes(text, some, n).tolist() if some[i]]
            assert order == sorted(np.flatnonzero(some).tolist(), key=lambda i: text[i:])


def test_suffix_sorting_copies_few_suffixes_at_once():
    text = np.random.RandomState(3).choice(np.frombuffer(b" etaoinshrdlu", np.uint8), 200_000).tobytes()
    tracemalloc.start()
    suffixes.sorted_suffixes(text, np.ones(len(text), bool), 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * len(text)


def test_cut_texts_stay_valid(docs):
    cut = repeated_passages.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_benchmark_overlap(spark, docs, empty):
    items = [(1, "amber1"), (2, None), (3, ""), (None, "one"), (4, "One two"), (5, "amber1")]
    items += [(100 + i, " ".join((t or "").split()[20:45])) for i, (_, t) in enumerate(pairs(docs)[::9])]
    real = spark.read.parquet(f"{data_dir('sf0.01')}/benchmark.parquet").select("item_id", "text").collect()
    items += [(1000 + r.item_id, r.text) for r in real if r.item_id is not None]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlap(docs, table)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "items") == direct.benchmark_overlap(pairs(docs), items)
    assert decontamination.benchmark_overlap(empty, table).count() == 0
    clean = decontamination.benchmark_overlap(docs, table.limit(0))
    assert clean.where("contaminated OR n_hit > 0").count() == 0 and clean.count() == docs.count()


def test_shards(docs, empty):
    found = sharding.assign_shards(docs).collect()
    texts = defaultdict(list)
    for k, t in pairs(docs):
        texts[k].append(t or "")
    slots = defaultdict(list)
    for r in found:
        assert r.grown_shard in (r.shard, 8)
        assert (r["size"], r.text_crc32) in {(len(t.encode()) + 1, zlib.crc32(t.encode())) for t in texts[r.doc_id]}
        slots[r.shard].append(r.slot)
    assert len(found) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty).count() == 0
    keys = np.random.RandomState(1).randint(-2**63, 2**63 - 1, 500)
    for n in (1, 8, 1000):
        assert sharding.jump_hash(keys, n).tolist() == [direct.jump_hash(int(k), n) for k in keys]


def test_packed_sequences(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    want = Counter()
    for key, text in pairs(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i in range(0, len(ids), 2048):
            held = np.array(ids[i:i + 2048], "<u4")
            want[key, i // 2048, i, len(held), zlib.crc32(held.tobytes())] += 1
    found = packing.pack_documents(docs).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in found)
    assert len(sequences) <= -(-total // 2048) + 1
    assert packing.pack_documents(empty).count() == 0


def fewest_bins(lengths, capacity):
    """Over all ways to divide the pieces."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + lengths[i] <= capacity:
                place(i + 1, [*bins[:j], bins[j] + lengths[i], *bins[j + 1:]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_token_ids_do_not_depend_on_earlier_texts():
    """Made-up texts in several scripts, all encoded by one worker, one after the other."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer, encoder, rng = Tokenizer.from_file(path), packing.WordTokenizer(path), random.Random(7)
    parts = ["dogs", "dogs’", "Ends", "don't", "I'LL", "é", "Öl", "ß", "λόγος", "мир", "漢字", "ไทย", "12", "x1", "J̌", "’",
             "”", "…", "'", "'s", "'.", ".", ",", "!?", "<|", "|>", "(", ")", "-", "$", "\U0001f600", " ", " ", " ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)] + ["dogs’ x", "the dogs’. End", "The end <| x"]
    found = [x for at in range(0, len(texts), 50) for x in encoder.encode(texts[at:at + 50])]
    want = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    wrong = [t for t, ids, x in zip(texts, found, want) if ids != np.array(x.ids, "<u4").tobytes()]
    assert not wrong, wrong[:5]


def test_packing_plan_is_optimal_for_few_pieces():
    rng = random.Random(8)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        plan = packing.packing_plan(Counter(lengths), 20)
        assert sorted(x for held, n in plan for x in held * n) == sorted(lengths)
        assert all(sum(held) <= 20 for held, _ in plan)
        assert sum(n for _, n in plan) == fewest_bins(lengths, 20)


def test_packing_plan_of_large_groups_of_copies():
    for histogram, want in (({500: 1000, 387: 4000}, 1000), ({700: 30_000, 337: 120_000}, 30_000)):
        plan = packing.packing_plan(histogram, 2048)
        held = Counter()
        for lengths, n in plan:
            assert sum(lengths) <= 2048
            held.update({x: n * k for x, k in Counter(lengths).items()})
        assert held == histogram and sum(n for _, n in plan) == want


def test_registered_jobs_have_their_columns(spark):
    folder = data_dir("sf0.001")
    assert queries.benchmark_contamination(spark, folder).columns == [
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert queries.document_shards(spark, folder).columns == [
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
