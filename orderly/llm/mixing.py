"""Mixing sources to target weights.

Each source is to contribute words in proportion to its weight, but a text
may be repeated only so often. The level of the mix is found by capped water
filling: sources whose share exceeds their cap are clamped to it, and what
they leave over is shared among the others by weight, until no source is
above its cap. A source's texts are then repeated as a whole as often as the
target allows, and a seeded sample of them once more.

Everything runs on built-in functions. Texts are read once to measure them;
all later steps work on sizes aggregated per source. The decision for a text
depends only on its source, id and size, so the mix is applied by a join with
one row per source and long texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.llm.tables import read_table
from orderly.llm.textbytes import WORD_PATTERN
from orderly.operators.ranking import global_row_number
from orderly.sources.scratch import Scratch

CELLS = 1 << 12
# A source is full when it misses its target by no more than this share of its words.
CLOSE = 1e-3
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code-point order with null last, the ``weights``
    in turn. ``sources`` has one row per source."""
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "position")
    values = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.col("position") - 1) % len(weights)
    return ranked.select("source", F.get(values, turn.cast("int")).alias("weight"))


def fill_level(shares: DataFrame, budget: float) -> float:
    """The level L at which the sum of ``min(cap, L * weight)`` equals the
    budget, or infinity if all caps together hold no more than it."""
    level, clamped = 0.0, -1
    while True:
        over = F.col("cap") <= level * F.col("weight")
        row = shares.agg(
            F.coalesce(F.sum(F.when(over, F.col("cap"))), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(over, 1)).alias("clamped"),
        ).first()
        if row["clamped"] == clamped:
            return level
        if row["open"] <= 0:
            return float("inf")
        level, clamped = (budget - row["used"]) / row["open"], row["clamped"]


def _draw(seed: int) -> Column:
    """Seeded pseudo-random cell of a text, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(CELLS)).cast("int")


def _drawn(seed: int) -> Column:
    """Whether one of the source's ``draws`` takes the text: it lies in the
    draw's cells and is no longer than what was missing at that time."""
    return F.exists("draws", lambda d: _draw(seed).between(d["first"], d["last"]) & (F.col("size") <= d["longest"]))


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's only row in ``plan``."""
    return rows.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def _fill(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Draw texts cell by cell into every source's ``gap`` until a cell does
    not fit. Texts longer than the gap are passed over, so that a single long
    one does not end the draw."""
    running = Window.partitionBy("source").orderBy("cell")
    cells = (
        _with_source(sizes.where("size > 0"), plan.where("open").select("source", "gap", "next"))
        .where((F.col("size") <= F.col("gap")) & (_draw(seed) >= F.col("next")))
        .groupBy("source", "gap", _draw(seed).alias("cell")).agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(running))
    )
    fits = F.col("upto") <= F.col("gap")
    filled = cells.groupBy("source").agg(
        F.max(F.when(fits, F.col("cell"))).alias("last"), F.max(F.when(fits, F.col("upto"))).alias("filled"),
        F.min("cell").alias("cell"),
    )
    draw = F.struct(F.col("next").alias("first"), "last", F.col("gap").alias("longest"))
    left = F.col("gap") - F.coalesce("filled", F.lit(0))
    return plan.join(filled.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", "target", "whole", "but",
        F.when(F.col("last").isNull(), F.col("draws")).otherwise(F.array_append("draws", draw)).alias("draws"),
        (F.coalesce("last", "cell", F.col("next") - 1) + 1).alias("next"), left.alias("gap"),
        (F.col("cell").isNotNull() & (left > CLOSE * F.col("source_size"))).alias("open"),
    )


def plan_mix(sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float,
             seed: int = 17) -> DataFrame:
    """One row per source: its size, its target, how often every text is taken
    (``whole``) and which texts are taken once more: those of its ``draws``,
    plus a few single ones (``extra``) that fill the rest; or, with ``but``,
    all except these.

    ``sizes`` has columns source, id, size. The row count is the number of
    sources, whatever the number of texts. Rows repeated under one id are
    taken or left together.
    """
    scratch = Scratch(sizes.sparkSession, "mix")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = scratch.save(
        totals.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select("source", "source_size", "weight", (F.col("source_size") * float(max_epochs)).alias("cap"))
    )
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(shares, total * total_share)
    target = F.least("cap", F.lit(level) * F.col("weight")) if level != float("inf") else F.col("cap")
    targets = shares.withColumn("target", F.when(F.col("source_size") > 0, target).otherwise(0.0)).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        .cast("int").alias("whole"),
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    # Above half of the words it is easier to draw the texts to leave out.
    targets = targets.withColumn("but", F.col("rest") > F.col("source_size") / 2).withColumn(
        "rest", F.when(F.col("but"), F.col("source_size") - F.col("rest")).otherwise(F.col("rest"))
    )

    plan = scratch.save(targets.select(
        "source", "source_size", "target", "whole", "but",
        F.expr("cast(array() AS array<struct<first: int, last: int, longest: double>>)").alias("draws"),
        F.lit(0).alias("next"), F.col("rest").alias("gap"), (F.col("rest") > 0).alias("open"),
    ))
    while not plan.where("open").isEmpty():
        plan = scratch.save(_fill(sizes, plan, seed))

    # One candidate per narrow size class fills the gap, largest first.
    spare = (
        _with_source(sizes.where("size > 0"), plan.select("source", "gap", "draws"))
        .where((F.col("size") <= F.col("gap")) & ~_drawn(seed))
        .groupBy("source", "gap", "id", "size").agg(F.sum("size").alias("all"))
        .where(F.col("all") <= F.col("gap"))
        .groupBy("source", F.floor(F.log2("all") * 8).alias("step"))
        .agg(F.min_by(F.struct(F.col("all").alias("size"), "id"), F.struct(_draw(seed), "id", "size")).alias("text"))
        .groupBy("source").agg(F.sort_array(F.collect_list("text"), asc=False).alias("texts"))
    )
    filled = (
        plan.join(spare.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
        .withColumn("extra", F.expr(
            "aggregate(texts, struct(gap AS gap, cast(array() AS array<bigint>) AS ids),"
            " (s, t) -> IF(t.size <= s.gap,"
            "   struct(s.gap - t.size AS gap, array_append(s.ids, t.id) AS ids), s), s -> s.ids)"
        ))
    )
    return scratch.save(filled.select(
        "source", "source_size", "target", "whole", "but", "draws",
        F.coalesce("extra", F.expr("cast(array() AS array<bigint>)")).alias("extra"),
    ))


def apply_mix(texts: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``epochs`` (how often the mix takes
    the text) to rows that have source, id and size."""
    chosen = _drawn(seed) | F.coalesce(F.array_contains("extra", F.col("id")), F.lit(False))
    columns = [F.col(f"t.{c}") for c in texts.columns]
    return (
        texts.alias("t")
        .join(plan.withColumnRenamed("source", "_source"), F.col("t.source").eqNullSafe(F.col("_source")))
        .select(*columns, "source_size", "target",
                (F.col("whole") + F.when(chosen != F.col("but"), 1).otherwise(0)).alias("epochs"))
    )


def measured(docs: DataFrame) -> DataFrame:
    """Source, id and size of every document, without its text."""
    return docs.select("source", F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"))


def mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the mix takes every document.

    Null texts have size 0. Sources, null included, share 150% of all words
    by the weights 3, 1, 2 in turn, at most two times their own words. An
    empty table gives no rows.
    """
    scratch = Scratch(spark, "sizes")
    sizes = scratch.save(measured(read_table(spark, source_dir, "documents")))
    weights = cyclic_weights(sizes.select("source").distinct())
    mixed = apply_mix(sizes, plan_mix(sizes, weights, TOTAL_SHARE, MAX_EPOCHS))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("epochs")).alias("taken"), "source", "epochs",
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it,
    with the input's columns. Texts of sources with no words are kept once."""
    scratch = Scratch(docs.sparkSession, "sizes")
    sizes = scratch.save(measured(docs))
    weights = cyclic_weights(sizes.select("source").distinct())
    plan = plan_mix(sizes, weights, TOTAL_SHARE, MAX_EPOCHS)
    rows = docs.select("source", F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"),
                       F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    times = F.when(F.col("source_size") > 0, F.col("epochs")).otherwise(1)
    return (
        apply_mix(rows, plan).withColumn("copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
        .select("row.*")
    )
