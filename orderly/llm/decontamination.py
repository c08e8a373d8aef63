"""Benchmark passages in training texts, found with suffix arrays.

The texts of a task are the shards: their words become numbers, and a suffix
array sorts every position by the words that follow it. Each suffix of every
benchmark item is then searched in it by bisection, word by word, which ends at
all places that share its first ``WINDOW`` words. Places that follow each other
in both texts join to verbatim matches of full length.

A word that no item has can't be part of a match, so it only ends suffixes.
This keeps the arrays short. A benchmark is held in memory by tasks, ``BLOCK_BYTES``
of text at a time; a larger one is searched in several passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.tables import read_table
from orderly.llm.textbytes import chunks
from orderly.sources.scratch import Scratch

WINDOW = 10
BLOCK_BYTES = 32 << 20
PIECE_WORDS = 100_000
SHARD_BYTES = 4 << 20

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

FOUND = (
    "n_words long, items array<long>, "
    "matches array<struct<start: long, end: long, item_id: long, item_start: long>>"
)


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and other than ASCII characters, with A-Z
    in lower case."""
    return _WORD.findall(text.lower())


class SuffixArray:
    """Positions of ``tokens`` in the order of what follows them. 0 ends every
    suffix; only suffixes of at least ``least`` tokens are kept."""

    def __init__(self, tokens: np.ndarray, least: int):
        ends = np.flatnonzero(tokens == 0)
        left = ends[np.searchsorted(ends, np.arange(len(tokens)))] - np.arange(len(tokens))
        used = np.flatnonzero(left)
        rank = tokens.astype(np.int64)
        known, longest = 1, int(left.max(initial=0))
        while known < longest:
            # Suffixes ordered by their first `known` tokens give twice as many.
            later = np.where(left[used] > known, rank[np.minimum(used + known, len(tokens) - 1)], 0)
            pairs, order = np.unique(rank[used] * (len(tokens) + rank.max() + 1) + later, return_inverse=True)
            rank[used] = order + 1
            known = longest if len(pairs) == len(used) else known * 2
        kept = used[left[used] >= least]
        self.tokens = tokens
        self.places = kept[np.argsort(rank[kept], kind="stable")]

    def _bisect(self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray, after: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            middle = (low[open_] + high[open_]) // 2
            found = self.tokens[self.places[middle] + depth]
            up = found <= wanted[open_] if after else found < wanted[open_]
            low[open_[up]] = middle[up] + 1
            high[open_[~up]] = middle[~up]

    def search(self, other: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the ``lengths`` tokens of ``other`` from ``starts`` on occur:
        the sought ones that do, and their ranges of ``places``."""
        asked = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.places), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            open_ = asked[(lengths[asked] > depth) & (low[asked] < high[asked])]
            wanted = other[starts[open_] + depth]
            first = self._bisect(low[open_], high[open_], depth, wanted, False)
            high[open_] = self._bisect(first, high[open_], depth, wanted, True)
            low[open_] = first
        asked = asked[low < high]
        return asked, low[asked], high[asked]


class Benchmark:
    """Item texts as numbered words, and the windows that tasks search for."""

    def __init__(self, pieces: pd.DataFrame, window: int):
        self.numbers: dict[bytes, int] = {}
        tokens, starts, lengths, items, offsets = [0], [], [], [], []
        for item, start, text in zip(pieces["item_id"], pieces["start"], pieces["text"]):
            words = text.split(b" ")
            size = min(window, len(words))
            for i in range(len(words) - size + 1):
                starts.append(len(tokens) + i)
                lengths.append(size)
                items.append(item)
                offsets.append(start + i)
            tokens.extend(self.numbers.setdefault(word, len(self.numbers) + 1) for word in words)
            tokens.append(0)
        self.tokens = np.array(tokens, np.int32)
        self.starts, self.lengths = np.array(starts, np.int64), np.array(lengths, np.int64)
        self.items, self.offsets = np.array(items, np.int64), np.array(offsets, np.int64)

    def find(self, texts: list[bytes]) -> list[tuple]:
        """Word count, items and matches of every text."""
        numbered, bounds = [], [0]
        for text in texts:
            words = words_of(text)
            numbered.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words)))
            numbered.append(np.zeros(1, np.int32))
            bounds.append(bounds[-1] + len(words) + 1)
        found = [(end - start - 1, [], []) for start, end in zip(bounds, bounds[1:])]
        if not len(self.starts):
            return found
        shard = SuffixArray(np.concatenate(numbered), int(self.lengths.min()))
        asked, low, high = shard.search(self.tokens, self.starts, self.lengths)
        if not len(asked):
            return found
        # Equal windows of several items share one range and are placed once.
        _, first, window = np.unique(
            np.stack([low, high, self.lengths[asked]]), axis=1, return_index=True, return_inverse=True
        )
        window = window.reshape(-1)
        sizes = high[first] - low[first]
        which = np.repeat(np.arange(len(first)), sizes)
        steps = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = shard.places[low[first][which] + steps]
        bounds = np.array(bounds)
        docs = np.searchsorted(bounds, places, side="right") - 1

        owners = self.items[asked][np.argsort(window, kind="stable")]
        owned = np.concatenate(([0], np.cumsum(np.bincount(window, minlength=len(first)))))
        pairs = np.unique(docs * len(first) + which)
        for doc, windows in _groups(pairs // len(first), pairs % len(first)):
            found[doc][1].extend(np.unique(np.concatenate([owners[owned[w] : owned[w + 1]] for w in windows])).tolist())

        rows = asked[first][which]
        sought, size = self.starts[rows], self.lengths[rows]
        order = np.lexsort((places, places - sought))
        places, sought, size, rows, docs = (a[order] for a in (places, sought, size, rows, docs))
        begins = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(sought) != 1) | (np.diff(docs) != 0)])
        ends = np.r_[begins[1:], len(places)] - 1
        for b, e in zip(begins, ends):
            doc = docs[b]
            start = int(places[b] - bounds[doc])
            end = int(places[e] - bounds[doc] + size[e])
            found[doc][2].append((start, end, int(self.items[rows[b]]), int(self.offsets[rows[b]])))
        return found


def _groups(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Values of each key, of sorted keys."""
    begins = np.flatnonzero(np.r_[True, np.diff(keys) != 0])
    return zip(keys[begins].tolist(), np.split(values, begins[1:]))


def _pieces(items: DataFrame, window: int) -> DataFrame:
    """Words of the items, long ones in pieces that share ``window - 1`` words,
    so that every window lies in one of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                for start in range(0, max(len(words) - window + 1, min(len(words), 1)), PIECE_WORDS):
                    rows.append((item, start, b" ".join(words[start : start + PIECE_WORDS + window - 1])))
            yield pd.DataFrame(rows, columns=["item_id", "start", "text"])

    named = items.where("item_id is not null and text is not null")
    return named.select("item_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "item_id long, start long, text binary"
    )


def _search(block: Benchmark):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [row for part in chunks(texts, SHARD_BYTES) for row in block.find(part)]
            yield pd.DataFrame(found, columns=["n_words", "items", "matches"])

    return search


def _covered(matches: Column) -> Column:
    """Number of words in the union of the matches."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        F.array_sort(matches), zero,
        lambda seen, m: F.struct(
            (seen["n"] + F.greatest(m["end"] - F.greatest(m["start"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(m["end"], seen["end"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )


def with_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the column ``overlap``:

    * ``n_words``: words of the text, 0 for a null one,
    * ``n_hit``: words within an occurrence of ``window`` consecutive words of
      an item; an item with fewer words counts as a whole,
    * ``items``: the ``item_id`` of every item with such an occurrence,
    * ``matches``: verbatim matches, as word positions in the document and in
      one item that has them (``start``, ``end`` exclusive, ``item_id``,
      ``item_start``).

    Items without an id or without words are left out; copies of an item count
    once. Every row of ``docs`` is kept, repeated ones too.
    """
    scratch = Scratch(docs.sparkSession, "overlap")
    pieces = Scratch(docs.sparkSession, "benchmark").save(_pieces(items, window))
    size = pieces.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    known = docs.withColumn("overlap", F.lit(None).cast(f"struct<{FOUND}>"))
    for number in range(blocks):
        part = pieces.where(F.pmod(F.xxhash64("item_id", "start"), F.lit(blocks)) == number).toPandas()
        block = Benchmark(part.sort_values(["item_id", "start"]), window)
        found = known.withColumn("_found", _search(block)(F.col("text")))
        before, new = F.col("overlap"), F.col("_found")

        def both(name: str) -> Column:
            return F.concat(F.coalesce(before[name], F.array()), new[name]) if number else new[name]

        known = found.withColumn("overlap", F.struct(
            new["n_words"].alias("n_words"), F.array_distinct(both("items")).alias("items"), both("matches").alias("matches")
        )).drop("_found")
        if number < blocks - 1:
            known = scratch.save(known)
            scratch.drop_before_last()
    overlap = F.col("overlap")
    return known.withColumn("overlap", F.struct(
        overlap["n_words"].alias("n_words"), _covered(overlap["matches"]).alias("n_hit"),
        overlap["items"].alias("items"), overlap["matches"].alias("matches"),
    ))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no passage of an item, with all their columns."""
    return with_overlap(docs, items, window).where("overlap.n_hit = 0").select(*docs.columns)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages
    and a digest of the items they come from."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_overlap(docs, read_table(spark, source_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("overlap.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        F.col("overlap.n_hit").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )
