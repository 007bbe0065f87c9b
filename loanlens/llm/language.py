"""Language identification by rank-order profiles of character n-grams.

Every language is described by its most frequent n-grams in order of rank.  A
document's own most frequent n-grams are compared with each profile by the
out-of-place distance: how far each n-gram is from its rank in the profile.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import body, map_lists

#: N-grams in a profile, and the distance of one that is not in it.
PROFILE_SIZE = 400
UNKNOWN = "und"
_CHAR_BITS = 21
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters in lower case, and their counts; a space marks a word's edge."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    chars[~_letters()[chars]] = _SPACE
    edge = chars == _SPACE
    chars = chars[~(edge & np.roll(edge, 1)) | (np.arange(len(chars)) == 0)]
    edge = chars == _SPACE
    pairs = chars[:-1] << _CHAR_BITS | chars[1:]
    triples = pairs[:-1] << _CHAR_BITS | chars[2:]
    return np.unique(np.concatenate([chars[~edge], pairs, triples[~edge[1:-1]]]), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, ties in order of their code."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """Most frequent n-grams of each language over all rows with a text and a language.

    Counts are summed per slice of rows, then by Spark; what reaches the driver
    is ``PROFILE_SIZE`` numbers for each language.
    """

    def count(texts: list[str], langs: list[str]) -> tuple[list, list, list]:
        by_lang = defaultdict(list)
        for one, name in zip(texts, langs):
            by_lang[name].append(ngrams(one))
        names, codes, sums = [], [], []
        for name, parts in by_lang.items():
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            names += [name] * len(grams)
            codes += grams.astype(np.int64).tolist()
            sums += np.bincount(at, np.concatenate([c for _, c in parts])).astype(int).tolist()
        return names, codes, sums

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = map_lists(known, count, "lang string, gram long, n long", rows=2048)
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= PROFILE_SIZE)
    )
    profiles = defaultdict(list)
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles[row["lang"]].append(row["gram"])
    return dict(profiles)


class Profiles:
    """Ranks of every known n-gram in every language, ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]]) -> None:
        self.names = list(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1)
        for i, grams in enumerate(profiles.values()):
            self.ranks[np.searchsorted(self.grams, np.array(grams, np.uint64)), i] = np.arange(len(grams))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language, and how near it is: 1 for equal ranks, 0 if no n-gram is known."""
        grams, counts = ngrams(text)
        if not self.names or not len(grams) or grams[0] >= 1 << _CHAR_BITS:  # single letters have the smallest codes
            return UNKNOWN, 0.0
        top = _ranked(grams, counts)
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        places = self.ranks[at]
        apart = np.where(places < 0, PROFILE_SIZE, np.abs(places - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.names[best], float(1 - apart[best] / (PROFILE_SIZE * len(top)))


def identify(
    docs: DataFrame, profiles: dict[str, list[int]], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; a text that is null or has no letter is ``und`` with score 0."""
    known = Profiles(profiles)

    def of(ids: list, texts: list[str]) -> tuple[list, ...]:
        found = [known.predict(t) for t in texts]
        return ids, [name for name, _ in found], [score for _, score in found]

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("text"))
    return map_lists(rows, of, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """True for the fold of documents kept from learning, by a checksum of the id (a null id counts as empty)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 1
