import random

import numpy as np
import xxhash

from loanlens.llm import simhash
from loanlens.operators import skew

from .rows import TEXTS, documents


def _plain(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for char in "\t\n\x0b\f\r":
        words = words.replace(char, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius=4):
    """Smallest id reachable, by plain search over all pairs; prints: [(id, fingerprint)]."""
    label = {f: f for _, f in prints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= radius and label[a] < label[b]:
                    label[b], changed = label[a], True
    smallest = {}
    for doc_id, f in prints:
        if doc_id is not None:
            smallest[label[f]] = min(doc_id, smallest.get(label[f], doc_id))
    return [(i, f"{f:016x}", smallest.get(label[f])) for i, f in prints]


def test_documents_equal_a_search_over_all_pairs(spark):
    got = simhash.near_duplicates(documents(spark, extra="fingerprint,component_id,mask"))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    want = _components([(i, _plain(t)) for i, t in TEXTS])
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_no_link_is_lost_in_crowded_cells(spark, monkeypatch):
    """Cells far over their size are cut into parts; chains of near fingerprints still connect."""
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    while len(prints) < 400:
        near = rng.choice(prints)
        for _ in range(rng.randint(1, 5)):
            near ^= 1 << rng.randrange(64)
        prints.append(near)
    signed = [(int(np.uint64(f).astype(np.int64)),) for f in set(prints)]
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long")).collect()
    pairs = [tuple(x % (1 << 64) for x in r) for r in found]
    assert all((a ^ b).bit_count() <= 64 for a, b in pairs)
    root = {f: f for f in prints}

    def top(f):
        while root[f] != f:
            f = root[f]
        return f

    for a, b in pairs:
        root[top(a)] = top(b)
    want = {f: c for f, (_, _, c) in zip(prints, _components(list(enumerate(prints))))}
    for a in prints:
        for b in prints:
            assert (top(a) == top(b)) == (want[a] == want[b])


def test_masks_leave_no_pair_within_the_radius_apart():
    rng = random.Random(2)
    for count in (10, 10**8, 10**12):
        masks = simhash._block_masks(count, 4)
        for _ in range(300):
            flips = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not flips & m for m in masks)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_one_huge_group_gives_the_same_groups_when_split(spark, monkeypatch):
    texts = [(i, "same words in every copy of this text") for i in range(300)] + [(i, f"text number {i} stands alone here") for i in range(300, 330)]
    docs = documents(spark, texts)
    results = []
    for share in (1, 1000):  # nothing is heavy, the copies are
        monkeypatch.setattr(skew, "HEAVY_SHARE", share)
        results.append(sorted(map(tuple, simhash.near_duplicates(docs).collect())))
    assert results[0] == results[1]
    assert sum(r[2] == 0 for r in results[0]) == 300
