"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared by their sets of five-word shingles. Table keys are
formed from pairs: one hash from each of two small collections. Eight hashes
per collection give 64 tables from 32 minhashes instead of 128, so hashing
costs about the square root. Two documents share a key with probability 0.9999 at a
similarity of 85% and 0.9994 at 80%; closer ones with more.

Equal sets collapse into one class first, so exact copies cost nothing later.
Candidates are then confirmed on their full shingle sets, in two steps. First
every class is compared with one class that shares a key with it, the hub, in
turns with new hubs. This joins most groups at a cost
that grows with the number of classes. What is left is tested in full: every pair
under a shared key that still lies in two groups and may be similar enough by a
sketch of its sets. Only classes outside a key's largest group are compared with
the others there, so a large group of copies is never paired with itself.

Texts are read where they lie, and only those of candidates are shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.llm.idfilter import possible_rows
from orderly.llm.tables import read_table
from orderly.llm.textbytes import mix64, shingle_sets
from orderly.operators.components import connected_components
from orderly.sources.scratch import Scratch

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
COLLECTION = 8
HASHES_PER_KEY = 2
MINHASHES = 2 * COLLECTION * HASHES_PER_KEY
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
SKETCH_DEVIATIONS = 6.0
COMPARISONS_PER_TASK = 500
HUB_TURNS = 2
TESTS_PER_TURN = 16
BLOCK_CLASSES = 1024

_SEEDS = mix64(np.arange(1, MINHASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

_BINS = np.arange(SKETCH_BITS, dtype=np.uint64) << np.uint64(64 - int(math.log2(SKETCH_BITS)))

SKETCH = "struct<" + ", ".join(f"{side}{i}: long" for side in "vo" for i in range(SKETCH_WORDS)) + ">"
SIGNATURES = f"doc_id long, n_shingles long, digest binary, a array<long>, b array<long>, marks array<int>, sketch {SKETCH}"


def _sketch(shingles: np.ndarray) -> dict[str, int]:
    """One bit of the least hash in each of 256 equal ranges (``v``), and whether
    the number of hashes in each of 256 other classes is odd (``o``). Hashes come
    sorted, so this needs no further ones."""
    first = np.searchsorted(shingles, _BINS)
    present = first < np.append(first[1:], len(shingles))
    bits = (shingles[np.minimum(first, len(shingles) - 1)] & np.uint64(1)).astype(bool)
    counts = np.bincount((shingles >> np.uint64(8) & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    words = [np.packbits(b).view(np.int64).tolist() for b in (bits & present, counts % 2 == 1)]
    return {f"{side}{i}": word for side, found in zip("vo", words) for i, word in enumerate(found)}


def _signature(shingles: np.ndarray) -> tuple:
    """Size, digest, both key collections and sketch of one shingle set."""
    if not len(shingles):
        return 0, b"", [], [], [], None
    # Shingle hashes are mixed already, so an odd factor gives a new order.
    least = mix64(np.array([(shingles * seed).min() for seed in _SEEDS])) >> np.uint64(32)
    keys = (least[0::2] << np.uint64(32) | least[1::2]).view(np.int64)
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
    # Short names of the hashes and their places, to tell which ones two sets share.
    marks = mix64(keys.view(np.uint64) + np.arange(len(keys), dtype=np.uint64)).view(np.int32)[::2].tolist()
    return len(shingles), digest, keys[:COLLECTION].tolist(), keys[COLLECTION:].tolist(), marks, _sketch(shingles)


def signatures(docs: DataFrame) -> DataFrame:
    """Signature of every document's whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_signature(s) for s in shingle_sets(batch["text"], SHINGLE_WORDS)]
            out = pd.DataFrame(found, columns=["n_shingles", "digest", "a", "b", "marks", "sketch"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(run, SIGNATURES)


def confirm(docs: DataFrame, pairs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The ``pairs`` (hub, id) whose shingle sets are similar enough.

    Texts stream through tasks sorted by hub, the hub's own text first. A hub
    with many partners is repeated for several tasks, so none gets them all.
    """
    splits = pairs.groupBy("hub").agg(
        F.ceil(F.count(F.lit(1)) / COMPARISONS_PER_TASK).cast("int").alias("splits")
    )
    texts = docs.select("doc_id", "text")
    hubs = (
        possible_rows(texts, "doc_id", splits.select("hub"))
        .join(splits, F.col("doc_id") == F.col("hub"))
        .select("hub", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"),
                F.lit(None).cast("long").alias("id"), "text")
    )
    partners = (
        possible_rows(texts, "doc_id", pairs.select("id"))
        .join(pairs.join(splits, "hub"), F.col("doc_id") == F.col("id"))
        .select("hub", F.pmod(F.xxhash64("id"), F.col("splits")).cast("int").alias("split"), "id", "text")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, shingles = None, None
        for batch in batches:
            links = []
            rows = zip(batch["hub"], batch["id"].isna(), batch["id"].fillna(0),
                       shingle_sets(batch["text"], SHINGLE_WORDS))
            for key, is_hub, other, found in rows:
                if is_hub:
                    hub, shingles = key, found
                    continue
                shared = len(np.intersect1d(shingles, found, assume_unique=True))
                if 100 * shared >= percent * (len(shingles) + len(found) - shared):
                    links.append((hub, int(other)))
            yield pd.DataFrame(links, columns=["hub", "id"], dtype="int64")

    return (
        hubs.union(partners)
        .repartition("hub", "split")
        .sortWithinPartitions("hub", "split", F.col("id").asc_nulls_first())
        .mapInPandas(run, "hub long, id long")
    )


def _differences(one: Column, other: Column, side: str) -> Column:
    """Number of bits that differ between two sketches."""
    words = [f"{side}{i}" for i in range(SKETCH_WORDS)]
    return reduce(Column.__add__, [F.bit_count(one["sketch"][w].bitwiseXOR(other["sketch"][w])) for w in words])


def _possible(one: Column, other: Column, percent: int) -> Column:
    """Whether two classes lie in different groups and may be similar enough.

    Every shingle that only one of two sets has turns one odd count, so sets never
    differ in fewer shingles than in odd counts. This is sharp for up to some
    hundred shingles. For larger sets the least hashes of the ranges tell more:
    they are equal with the sets' similarity, and half of the others agree in
    their bit. More differences than ``SKETCH_DEVIATIONS`` standard deviations
    above the mean at the threshold rule a pair out.
    """
    sizes_fit = 100 * F.least(one["n"], other["n"]) >= percent * F.greatest(one["n"], other["n"])
    sets_fit = (100 + percent) * _differences(one, other, "o") <= (100 - percent) * (one["n"] + other["n"])
    chance = (1 - percent / 100) / 2
    most = SKETCH_BITS * chance + math.sqrt(SKETCH_BITS * chance * (1 - chance)) * SKETCH_DEVIATIONS + 2
    ranges_fit = _differences(one, other, "v") <= most
    return (one["group"] != other["group"]) & sizes_fit & sets_fit & ranges_fit


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the present group of each class in ``own``."""
    return members.join(groups, F.col("own.id") == F.col("node"), "left").select(
        "key", "earlier", F.col("own").withField("group", F.coalesce("component", "own.id")).alias("own")
    )


def _pair(one: Column, other: Column) -> list[Column]:
    """Columns of a pair to test: ids, groups and differences."""
    return [
        F.least(one["id"], other["id"]).alias("hub"), F.greatest(one["id"], other["id"]).alias("id"),
        F.least(one["group"], other["group"]).alias("g"), F.greatest(one["group"], other["group"]).alias("h"),
        (_differences(one, other, "v") + _differences(one, other, "o")).alias("differences"),
    ]


def _closest(pairs: DataFrame) -> DataFrame:
    """Of the pairs between the same two groups, the most similar ones."""
    closest = Window.partitionBy("g", "h").orderBy("differences", "hub", "id")
    return pairs.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= TESTS_PER_TURN).select("hub", "id")


def _with_hubs(members: DataFrame, groups: DataFrame, tested: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """For every class the most similar of the hubs of its keys, if it lies in
    another group and was not compared before. Each turn draws new hubs."""
    found = _grouped(members, groups)
    drawn = F.lit(0) if turn == 0 else F.xxhash64(F.lit(turn), "own.id")
    hubs = found.groupBy("key").agg(F.min_by("own", F.struct(drawn, "own.id")).alias("other"))
    pairs = found.join(hubs, "key").where(_possible(F.col("own"), F.col("other"), percent)).select(
        F.col("own.id").alias("of"), *_pair(F.col("own"), F.col("other"))
    )
    if tested is not None:
        pairs = pairs.join(tested, ["hub", "id"], "left_anti")
    best = pairs.groupBy("of").agg(F.min(F.struct("differences", "hub", "id")).alias("best"))
    return best.select("best.hub", "best.id").distinct()


def _untested(members: DataFrame, groups: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """Every pair under a shared key that may be similar enough, lies in
    different groups and was not compared before.

    One side of such a pair lies outside the key's largest group. The classes of
    a key are dealt to blocks, and each pair of blocks is compared on its own, so
    a frequent key spreads over many tasks.
    """
    found = _grouped(members, groups)
    sizes = found.groupBy("key", F.col("own.group").alias("group")).agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("key").agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("all"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1").select(
        "key", F.col("main.group").alias("main"),
        F.ceil((F.col("all") - F.col("main.n")) / BLOCK_CLASSES).cast("int").alias("outside"),
        F.ceil(F.col("all") / BLOCK_CLASSES).cast("int").alias("inside"),
    )
    dealt = found.join(mixed, "key")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("own.id"), F.col(count)).cast("int")

    left = dealt.where(F.col("own.group") != F.col("main")).select(
        "key", "earlier", F.col("own").alias("one"), block("outside").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("inside") - 1)).alias("column"),
    )
    right = dealt.select(
        "key", "main", F.col("earlier").alias("marks"), F.col("own").alias("other"), block("inside").alias("column"),
        F.explode(F.sequence(F.lit(0), F.col("outside") - 1)).alias("row"),
    )
    one, other = F.col("one"), F.col("other")
    once = (other["group"] == F.col("main")) | (one["id"] < other["id"])
    same = reduce(Column.__and__, [left[c] == right[c] for c in ("key", "row", "column")])
    return (
        left.join(right, same & once & _possible(one, other, percent) & ~F.arrays_overlap("earlier", "marks"))
        .select(*_pair(one, other))
        .join(tested, ["hub", "id"], "left_anti")
    )


def similar_groups(docs: DataFrame, classes: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Groups of near duplicates among ``classes`` (id, n, a, b, marks, sketch):
    ``node`` and ``component``, its least id, for every class that links."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    keyed = (
        classes.select("id", F.posexplode("a").alias("i", "left"), "b")
        .select("id", "i", "left", F.posexplode("b").alias("j", "right"))
        .select("id", "i", "j", F.xxhash64("i", "left", "j", "right").alias("key"))
    )
    # Most keys belong to one class; they are dropped where they are made.
    shared = scratch.save(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("key"))
    own = classes.select(F.col("id").alias("_id"), "marks", F.struct("id", "n", "sketch").alias("own"))
    # Two classes that share an earlier hash too have met under another key.
    earlier = F.concat(F.slice("marks", 1, F.col("i")), F.slice("marks", 1 + COLLECTION, F.col("j"))).alias("earlier")
    members = scratch.save(
        possible_rows(keyed, "key", shared).join(shared, "key").join(own, F.col("id") == F.col("_id"))
        .select("key", earlier, "own")
    )

    pairs = tested = scratch.save(_with_hubs(members, _no_groups(docs.sparkSession), None, 0, percent))
    links = scratch.save(confirm(docs, pairs, percent))
    groups = connected_components(links, "hub", "id")
    for turn in range(1, HUB_TURNS):
        pairs = scratch.save(_with_hubs(members, groups, tested, turn, percent))
        if pairs.isEmpty():
            break
        tested = tested.union(pairs)
        links = links.union(scratch.save(confirm(docs, pairs, percent)))
        groups = connected_components(links, "hub", "id")

    # The closest pairs first, as a link between two groups settles the others.
    for choose in (_closest, lambda rest: rest.select("hub", "id")):
        pairs = scratch.save(choose(_untested(members, groups, tested, percent)))
        if pairs.isEmpty():
            break
        tested = tested.union(pairs)
        links = links.union(scratch.save(confirm(docs, pairs, percent)))
        groups = connected_components(links, "hub", "id")
    return groups


def _no_groups(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "node long, component long")


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    least id that links reach) and ``kept`` (whether it is that one).

    Two documents are linked when their shingle sets overlap by ``percent`` or more.
    Documents without words (null and empty texts too) link with nothing. Rows
    repeated under one id share their fate; a row without an id forms its own
    group and is kept.
    """
    scratch = Scratch(docs.sparkSession, "signatures")
    signed = scratch.save(signatures(docs))
    classes = scratch.save(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("a").alias("a"),
            F.first("b").alias("b"), F.first("marks").alias("marks"), F.first("sketch").alias("sketch"),
        )
    )
    # A class goes by its least id, so the least class of a group has the group's least id.
    groups = classes.select("digest", "id").join(
        similar_groups(docs, classes, percent), F.col("id") == F.col("node"), "left"
    ).select("digest", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The documents with one of each group of near duplicates."""
    dropped = near_duplicates(docs, percent).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
