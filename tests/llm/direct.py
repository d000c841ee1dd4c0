"""The corpus operators' results computed plainly, in one process, for comparison."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_measures(text):
    text = text or ""
    words = SPACED_WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if SPACED_WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def shingle_set(text):
    words = SPACED_WORD.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def near_duplicate_components(rows, percent=85):
    """{id: (set size, smallest id reachable)}, from all pairs that share a shingle."""
    sets = {key: shingle_set(text) for key, text in rows}
    up = {key: key for key in sets}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    holders = defaultdict(list)
    for key in sorted(sets):
        common = Counter(other for s in sets[key] for other in holders[s])
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[key]) + len(sets[other]) - n):
                a, b = sorted((root(key), root(other)))
                up[b] = a
        for s in sets[key]:
            holders[s].append(key)
    return {key: (len(sets[key]), root(key)) for key in sets}


def repeated_digests(rows, length=400):
    counts = Counter()
    raws = [(key, (text or "").encode()) for key, text in rows]
    for _, raw in raws:
        counts.update(hash(raw[i:i + length]) for i in range(len(raw) - length + 1))
    out = []
    for key, raw in raws:
        covered = bytearray(len(raw))
        end = 0
        for i in range(len(raw) - length + 1):
            if counts[hash(raw[i:i + length])] > 1:
                covered[max(end, i):i + length] = b"\1" * (i + length - max(end, i))
                end = i + length
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        spans = len(re.findall(rb"\x01+", bytes(covered)))
        out.append((key, len(raw), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def words_outside_passages(rows, length=400):
    """Words that no repeated passage of ``length / 8`` words covers, where texts hold no other repeats."""
    width, counts = length // 8, Counter()
    texts = [(key, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text in rows]
    for _, words in texts:
        counts.update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    out = []
    for key, words in texts:
        covered = {i + k for i in range(len(words) - width + 1) if counts[tuple(words[i:i + width])] > 1
                   for k in range(width)}
        out.append((key, [w for i, w in enumerate(words) if i not in covered]))
    return sorted(out)


def benchmark_overlap(rows, items, width=10):
    windows = defaultdict(set)
    for item, text in items:
        words = PLAIN_WORD.findall((text or "").translate(LOWER))
        if words and item is not None:
            for i in range(max(1, len(words) - width + 1)):
                windows[tuple(words[i:i + width])].add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for key, text in rows:
        words = PLAIN_WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                held = windows.get(tuple(words[i:i + n]))
                if held:
                    found |= held
                    hit.update(range(i, i + n))
        out.append((key, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def jump_hash(key, shards):
    """The published loop, one key at a time."""
    key &= 2**64 - 1
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) & (2**64 - 1)
        jump = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


SEARCH_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_documents(rows, items, top=10):
    """[(item, rank, key, score)]: every item against every document, one term at a time."""
    texts = [(key, Counter(SEARCH_TERM.findall((text or "").translate(LOWER)))) for key, text in rows]
    n_docs = sum(1 for _, terms in texts if terms)
    all_terms = sum(sum(terms.values()) for _, terms in texts)
    holders = Counter(t for _, terms in texts for t in terms)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(SEARCH_TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, terms in asked.items():
        scores = []
        for key, held in texts:
            if held:
                m = 100 - 90 + 90 * sum(held.values()) * n_docs // all_terms
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                            * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m)) for t in terms if t in held)
                if score > 0:
                    scores.append((-score, key is None, key))
        out += [(item, i, key, -score) for i, (score, _, key) in enumerate(sorted(scores, key=lambda x: (
            x[0], x[1], x[2] or 0))[:top], 1)]
    return sorted(out, key=str)


def aligned_tokens(rows, folder):
    """{key: digest columns}, from every token's byte range and all pairs of overlapping ones."""
    import sentencepiece
    from tokenizers import Tokenizer

    bytes_, pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(
        model_file=f"{folder}/piece_bpe_32k.model")
    bytes_.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    sign = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    documents, holders = [], Counter()
    for key, text in rows:
        a = bytes_.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_raw = [bytes(sign[c] for c in bytes_.id_to_token(i)) for i in a]
        b_raw = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                 else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_raw) != (" " + text).encode() or b"".join(b_raw) != (" " + text).encode():
            documents.append((key, [], [], [], []))
            continue
        links, groups, i, j, a_end, b_end, group = [], [], 0, 0, len(a_raw[0]), len(b_raw[0]), ([a[0]], [b[0]])
        while True:
            links.append((a[i], b[j]))
            if a_end == b_end:
                groups.append(group)
                i, j, group = i + 1, j + 1, ([], [])
                if i == len(a):
                    break
                a_end, b_end, group = a_end + len(a_raw[i]), b_end + len(b_raw[j]), ([a[i]], [b[j]])
            elif a_end < b_end:
                i += 1
                a_end += len(a_raw[i])
                group[0].append(a[i])
            else:
                j += 1
                b_end += len(b_raw[j])
                group[1].append(b[j])
        holders.update(set(links))
        documents.append((key, a, b, links, groups))
    highest = Counter()
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    return sorted(((key, len(a), len(b), len(groups), len(links), sum(holders[x] == highest[x[0]] for x in links),
                    sum(holders[x] for x in links), hashlib.sha256(";".join(
                        ",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups).encode()).hexdigest()
                    if groups else "") for key, a, b, links, groups in documents), key=str)
