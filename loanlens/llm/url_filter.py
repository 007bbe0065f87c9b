"""Which web addresses to keep: a list of rules first, and a model of the words in an address for the rest.

Host names run words together ("cheappills"), so each run of letters is split into its likeliest
words: a Viterbi search over word frequencies counted in the corpus itself.  A multinomial
naive Bayes model then weighs the words of host and path.  It learns from the addresses
at hand: those naming an unwanted topic stand against all others, which teaches it the words that keep such company.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import ascii_lower, map_lists, materialise
from loanlens.operators.skew import heavy_keys, spread_left_join

#: Letters of the longest word.
LONGEST = 24
#: Words that name unwanted topics: gambling, medicine by mail, adult content, spam and advertising.
TOPIC_WORDS = (
    "casino poker roulette jackpot slots bets betting bingo lottery "
    "pills pharmacy viagra cialis "
    "adult porn sex xxx nude escort webcam "
    "spam malware warez phishing clickbait "
    "ads adserver banner popup tracker"
).split()
#: Share of running text that a topic word has at least, so that it is known even where no text uses it.
TOPIC_SHARE = 1e-6


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, null if none does; of equally long ones that with the longer host."""
    by_length = sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host)), reverse=True)
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in by_length
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def word_costs(texts: DataFrame, text: str = "text", known: Sequence[str] = TOPIC_WORDS) -> tuple[DataFrame, float]:
    """``word, cost`` of all words in the texts (cost: -log10 of the word's share), and the number of words, as log10."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.char_length(w).between(1, LONGEST))
    counts = materialise(texts.select(F.explode(words).alias("word")).groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 1
    given = texts.sparkSession.createDataFrame([(w, max(1.0, TOPIC_SHARE * total)) for w in known], "word string, count double")
    all_words = counts.union(given).groupBy("word").agg(F.max("count").alias("count"))
    return all_words.select("word", (math.log10(total) - F.log10("count")).alias("cost")), math.log10(total)


def best_split(run: str, costs: dict[tuple[int, int], float], size: float) -> list[str]:
    """The split of ``run`` into words of the least total cost.

    ``costs`` holds the known words by (start, length).  An unknown one costs ``size`` (log10 of the corpus's words), and one
    more for each letter after its first.
    """
    best = [(0.0, 0)]
    for end in range(1, len(run) + 1):
        best.append(
            min(
                (best[start][0] + costs.get((start, end - start), size + end - start - 1), start)
                for start in range(max(0, end - LONGEST), end)
            )
        )
    words, end = [], len(run)
    while end:
        start = best[end][1]
        words.append(run[start:end])
        end = start
    return words[::-1]


def split_runs(runs: DataFrame, costs: DataFrame, size: float) -> DataFrame:
    """``run, words`` for each of the distinct ``run`` in ``runs``."""
    starts = F.explode(F.sequence(F.lit(1), F.char_length("run"))).alias("start")
    longest = F.least(F.lit(LONGEST), F.char_length("run") - F.col("start") + 1)
    pieces = runs.select("run", starts).select("run", "start", F.explode(F.sequence(F.lit(1), longest)).alias("length"))
    pieces = materialise(pieces.withColumn("word", F.substring("run", F.col("start"), F.col("length"))), "pieces")
    known = spread_left_join(pieces, costs, "word", "run", heavy_keys(pieces, "word")).where("cost is not null")
    found = known.groupBy("run").agg(F.collect_list(F.struct("start", "length", "cost")).alias("known"))

    def split(names: list[str], known: list) -> tuple[list, list]:
        tables = ({(k["start"] - 1, k["length"]): k["cost"] for k in some or []} for some in known)
        return names, [best_split(run, table, size) for run, table in zip(names, tables)]

    return map_lists(runs.select("run").join(found, "run", "left"), split, "run string, words array<string>")


def word_weights(examples: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes from rows of ``words, rows, unwanted``: ``word, weight`` and the weight of no word at all.

    A weight is the logarithm of how much likelier unwanted addresses are to hold the word; every count starts at one.
    """
    rows = F.struct(F.sum(F.when(F.col("unwanted"), F.col("rows"))).alias("bad"), F.sum(F.when(~F.col("unwanted"), F.col("rows"))).alias("good"))
    counts = materialise(examples.select(F.explode("words").alias("word"), "rows", "unwanted").groupBy("word").agg(rows.alias("n")), "url-words")
    bad, good = (F.coalesce(f"n.{c}", F.lit(0)) for c in ("bad", "good"))
    total = counts.agg(F.sum(bad).alias("bad"), F.sum(good).alias("good"), F.count(F.lit(1)).alias("words")).first()
    of_all = examples.agg(rows.alias("n")).first()["n"]
    shift = math.log(((total["good"] or 0) + total["words"] + 1) / ((total["bad"] or 0) + total["words"] + 1))
    prior = math.log(((of_all["bad"] or 0) + 1) / ((of_all["good"] or 0) + 1))
    return counts.select("word", (F.log(bad + 1) - F.log(good + 1) + shift).alias("weight")), prior


def judge(
    pages: DataFrame,
    rules: Sequence[Rule],
    costs: DataFrame,
    size: float,
    page_id: str = "page_id",
    url: str = "url",
    topics: Sequence[str] = TOPIC_WORDS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``, repeated rows and ids included.

    ``costs`` and ``size`` come from :func:`word_costs`.  The longest fitting rule decides; without one an address is
    blocked if its ``score``, the logarithm of the odds that it is unwanted, is above 0.  A null address, or one without
    ``://``, has an empty host and path and no words: the score of no words decides.  Digits and marks are no words.
    """
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    letters = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit(r"\p{L}+"), F.lit(0))
    parsed = parsed.withColumn("letters", F.array_join(letters, " "))
    # Addresses that differ in numbers only are one.
    kinds = materialise(parsed.groupBy("letters").agg(F.count(F.lit(1)).alias("rows")), "url-kinds")
    runs = kinds.select("letters", F.explode(F.split("letters", " ")).alias("run")).where("run != ''")
    split = materialise(split_runs(runs.select("run").distinct(), costs, size), "split-runs")
    words = spread_left_join(runs, split, "run", "letters", heavy_keys(runs, "run"))
    words = words.groupBy("letters").agg(F.flatten(F.collect_list("words")).alias("words"))
    named = F.arrays_overlap("words", F.array(*map(F.lit, topics)))
    examples = materialise(kinds.join(words, "letters", "left").withColumn("unwanted", F.coalesce(named, F.lit(False))), "url-examples")
    weights, prior = word_weights(examples)
    each = examples.select("letters", F.explode("words").alias("word"))
    scores = spread_left_join(each, weights, "word", "letters", heavy_keys(each, "word")).groupBy("letters").agg(F.sum("weight").alias("weight"))
    judged = spread_left_join(parsed, scores, "letters", "path", heavy_keys(parsed, "letters"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (
        judged.withColumn("score", F.coalesce("weight", F.lit(0.0)) + prior)
        .withColumn("by_rule", rule)
        .select(
            "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
            F.coalesce("by_rule.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score",
        )
    )
