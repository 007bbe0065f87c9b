"""Periodic runs against a plain search over every period."""

import random

from loanlens.llm import jobs, repeats

from .rows import documents


def plain_runs(words, shortest, periods):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(
                words[start : start + length - q] == words[start + q : start + length] for q in range(1, period)
            )
            if length >= max(shortest, periods * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return found


def sequences(count, seed=3):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.randint(1, rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(1, 36))]
        if rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 6)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        yield words


def test_trees_find_every_run():
    for words in sequences(1500):
        assert repeats.tree_runs(words) == plain_runs(words, 2, 2)


def test_cutting_at_rare_words_loses_no_run():
    rng = random.Random(5)
    for words in sequences(1500, seed=4):
        words = [rng.randint(7, 9) if rng.random() < 0.1 else w for w in words]
        assert repeats.find_runs(words, 6, 3) == sorted(plain_runs(words, 6, 3))


def test_suffix_tree_extensions():
    rng = random.Random(6)
    words = [rng.randint(1, 3) for _ in range(300)]
    tree = repeats.SuffixTree(words)
    pairs = [(a, b) for a in range(0, 301, 7) for b in range(301) if a != b]
    left, right = (repeats.np.array(side) for side in zip(*pairs))
    for a, b, length in zip(left, right, tree.common(left, right)):
        assert words[a : a + length] == words[b : b + length]
        assert words[a + length : a + length + 1] != words[b + length : b + length + 1]


def test_only_the_first_period_stays(spark):
    menu = "home news sport weather"
    text = f"start {menu} " + f"{menu}\t" * 7 + "end of the page"
    texts = [(1, text), (1, text), (2, None), (3, ""), (4, " \n"), (None, "la " * 40), (5, "word " * 30_000), (6, "é é " * 5)]
    docs = documents(spark, texts, extra="runs,start,n_words")
    got = {r.doc_id: r for r in repeats.collapse_repeats(docs).collect()}
    assert got[1].text == f"start {menu} end of the page"
    assert [tuple(r) for r in got[1].runs] == [(1, 32, 4)]
    assert got[None].text == "la" and got[5].text == "word"
    assert [(got[i].n_words, got[i].runs, got[i].text) for i in (2, 3, 4)] == [(0, [], "")] * 3
    assert got[6].text == " ".join(["é é"] * 5)
    assert repeats.collapse_repeats(docs).count() == len(texts)
    assert repeats.collapse_repeats(docs.limit(0)).count() == 0


def test_the_strongest_run_is_reported(spark):
    text = "a b " * 20 + "x " + "c d e " * 30 + "y " + "f g " * 20
    row = jobs.repeated_passages(documents(spark, [(1, text), (2, "none here")])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 41, 90, 3, 30_000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
