"""Spelling variants: words that differ by one character, found with
asymmetric q-chunks.

A word is cut into two disjoint chunks. One edit leaves one of them whole, and
the other word holds it at the same place or shifted by one. Half a word is
still shared by thousands, so the half with the edit is cut again: what one
edit leaves whole is a half and a quarter. The shorter word gives its own cuts
only; the longer one gives the grams at all places where such cuts may lie.
Joined words are equal but for a few characters, which are compared exactly.

Only distinct words are joined, so frequent words cost no more than rare ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.sources.scratch import Scratch

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_FACTOR = 10
MAX_COUNTED = 200_000
LETTERS = "A-Za-zÀ-ÿ"


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in the whole
    texts, A-Z in lower case. Shorter and rarer ones are left out; null and
    empty texts have none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A run is found at its first letter, and the pattern takes all of it.
        pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(pattern.findall(text or ""))
                if len(counts) > MAX_COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (
        docs.select("text").mapInPandas(run, "word string, n long")
        .groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _cuts(extra: int) -> Column:
    """Keys of a word for partners that are ``extra`` characters shorter: the
    partner's length, which quarter is left out, the rest, and what was left out."""
    size = F.length("word") - extra
    half = F.floor(size / 2)
    bounds = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    keys = []
    for part, (start, end) in enumerate(zip(bounds, bounds[1:])):
        start, end = start.cast("int"), (end + extra).cast("int")
        word = F.col("word")
        keys.append(F.struct(
            (size * 4 + part).cast("int").alias("cut"),
            F.concat(word.substr(F.lit(1), start), F.lit("|"), word.substr(end + 1, F.length(word))).alias("rest"),
            word.substr(start + 1, end - start).alias("part"),
        ))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words that differ by one inserted, deleted or
    replaced character, once in each direction: ``word``, ``n``, ``near``,
    ``near_n``. Words have at least four characters."""
    keyed = [
        words.select("word", "n", F.explode(_cuts(extra)).alias("key")).select(
            F.col("word").alias(f"word{side}"), F.col("n").alias(f"n{side}"), "key.cut", "key.rest",
            F.col("key.part").alias(f"part{side}"),
        )
        for side, extra in ((1, 0), (2, 0), (2, 1))
    ]
    shorter, same, longer = keyed
    # A pair may agree outside several quarters; it counts at its first difference.
    last = F.col("cut") % 4 == 3
    grams = same.withColumn("longer", F.lit(False)).union(longer.withColumn("longer", F.lit(True)))
    pairs = shorter.join(grams, ["cut", "rest"]).where(
        (F.col("longer") | (F.col("word1") < F.col("word2")))
        & (last | ~F.col("part2").startswith(F.col("part1")))
        & (F.levenshtein("part1", "part2", 1) == 1)
    )
    return pairs.select(F.inline(F.array(
        F.struct(F.col("word1").alias("word"), F.col("n1").alias("n"), F.col("word2").alias("near"), F.col("n2").alias("near_n")),
        F.struct(F.col("word2").alias("word"), F.col("n2").alias("n"), F.col("word1").alias("near"), F.col("n1").alias("near_n")),
    )))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every counted word of ``docs`` with its usual spelling.

    ``form`` is the most frequent near word (ties: first in code-point order)
    if it is at least ``FORM_FACTOR`` times as frequent, else null; ``form_n``
    its count. ``root`` follows forms to the last one and is the word itself
    without a form. ``n`` and ``n_near`` count occurrences and near words.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.save(count_words(docs))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    clear = -F.col("best.n") >= FORM_FACTOR * F.col("n")
    found = scratch.save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.n")).alias("form_n"),
    ))
    # Counts grow by the factor with every step, which bounds the steps; each
    # turn doubles how far a word has followed them.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    steps, reach = found.agg(F.max("n")).first()[0] or 0, 1
    while FORM_FACTOR ** (reach + 1) <= steps:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.save(
            roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        )
        reach *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
