"""Address rules, splitting of run-together names, and the word model."""

import itertools
import math

from loanlens.llm import url_filter
from loanlens.llm.url_filter import Rule

RULES = [Rule("allow", "com"), Rule("block", "shop.com", "/de/"), Rule("allow", "www.shop.com", "/de/"), Rule("block", "net", "/x")]


def judged(spark, urls, texts="free cheap news of the day today"):
    pages = spark.createDataFrame([(i, u, "given", "given") for i, u in enumerate(urls)], "page_id long, url string, host string, word string")
    words = url_filter.word_costs(spark.createDataFrame([(texts,)] if texts else [], "text string"))
    return sorted(url_filter.judge(pages, RULES, *words).collect())


def test_hosts_paths_and_the_longest_rule(spark):
    cases = {
        "HTTP://WWW.Shop.com/de/A?b": ("www.shop.com", "/de/A", "www.shop.com/de/", "allow"),
        "http://m.shop.com/de/#x": ("m.shop.com", "/de/", "shop.com/de/", "block"),
        "http://shop.com/den": ("shop.com", "/den", "com/", "allow"),
        "http://myshop.com/de/": ("myshop.com", "/de/", "com/", "allow"),
        "http://a.net/xyz": ("a.net", "/xyz", "net/x", "block"),
        "http://a.net?q=http://b.com/": ("a.net", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark, [*cases, *cases])
    assert [tuple(r)[1:5] for r in got] == [*cases.values(), *cases.values()]


def test_run_together_names_are_split_and_their_company_is_learned(spark):
    clean = [f"https://{name}.org/news/{i}" for i in range(30) for name in ("today", "dailynews", "theday")]
    bad = [f"https://cheap{topic}.org/{i}" for i in range(8) for topic in ("pills", "casino")]
    got = judged(spark, [*clean, *bad, "https://cheaptoday.org/news", "https://cheap.org"])
    assert {r.verdict for r in got[: len(clean)]} == {"allow"}
    assert {r.verdict for r in got[len(clean) : -2]} == {"block"}
    assert [r.verdict for r in got[-2:]] == ["allow", "block"]


def test_empty_tables(spark):
    assert judged(spark, []) == []
    assert [r.verdict for r in judged(spark, ["http://a.org/", "http://bestcasino.org/"], texts=None)] == ["allow", "block"]


def plain_split(run, costs, size):
    splits = []
    for cuts in itertools.product([0, 1], repeat=len(run) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(run)]
        parts = list(zip(edges, edges[1:]))
        splits.append((sum(costs.get((a, b - a), size + b - a - 1) for a, b in parts), [run[a:b] for a, b in parts]))
    return min(splits)


def test_the_best_split_is_the_cheapest_of_all():
    words = {"the": 1.5, "them": 3.0, "me": 2.5, "men": 3.5, "then": 2.8, "e": 5.0, "n": 5.0, "us": 3.0, "menus": 5.5}
    for run in ("themenus", "thenthem", "usmethe", "qqthe", "e", "menmenu"):
        costs = {(a, len(w)): c for w, c in words.items() for a in range(len(run)) if run.startswith(w, a)}
        found = url_filter.best_split(run, costs, 6.0)
        assert "".join(found) == run
        assert found == plain_split(run, costs, 6.0)[1]


def test_word_weights_are_those_of_naive_bayes(spark):
    rows = [(["a", "b"], 3, True), (["a", "a", "c"], 2, False), (None, 4, False)]
    examples = spark.createDataFrame(rows, "words array<string>, rows long, unwanted boolean")
    weights, prior = url_filter.word_weights(examples)
    got = {r.word: r.weight for r in weights.collect()}
    assert math.isclose(prior, math.log(4 / 7))
    bad, good = {"a": 3, "b": 3, "c": 0}, {"a": 4, "b": 0, "c": 2}
    for word in "abc":
        want = math.log((bad[word] + 1) / (6 + 3 + 1)) - math.log((good[word] + 1) / (6 + 3 + 1))
        assert math.isclose(got[word], want)
