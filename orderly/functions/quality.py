"""Data-quality expectations and row filters.

A rule is a name, a SQL predicate and an action: ``warn`` keeps every row,
``drop`` removes rows that fail. A row passes a rule only when the predicate
is TRUE, so NULL counts as a violation. Each rule is counted over the input
independently of the others.

Counting never takes an extra pass: batch reports are one aggregate, and
filtered outputs carry the counts as observed metrics of the same job
(``DataFrame.observe``), which also works on streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

WARN = "warn"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = DROP

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


def all_pass(rules: Sequence[Rule]) -> Column:
    """TRUE when every rule's predicate is TRUE."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    return cond


def drop_rules(rules: Sequence[Rule]) -> list[Rule]:
    """The rules whose action drops failing rows."""
    return [r for r in rules if r.action == DROP]


def violation_metrics(rules: Sequence[Rule]) -> list[Column]:
    """Aggregate columns: input rows, one violation count per rule, and the
    rows that pass every drop rule."""
    return (
        [F.count(F.lit(1)).alias("input_rows")]
        + [F.count_if(r.fails()).alias(r.name) for r in rules]
        + [F.count_if(all_pass(drop_rules(rules))).alias("output_rows")]
    )


def expect(
    df: DataFrame, rules: Sequence[Rule], observation: Observation | str | None = None
) -> DataFrame:
    """Apply the rules: count violations as observed metrics of the same
    pass, then drop rows failing any drop rule. Read the counts from the
    ``Observation`` after an action (batch) or from the streaming progress.
    """
    if observation is not None:
        df = df.observe(observation, *violation_metrics(rules))
    drops = drop_rules(rules)
    return df.where(all_pass(drops)) if drops else df


def quality_report(
    df: DataFrame,
    rules: Sequence[Rule],
    input_name: str = "input_rows",
    output_name: str = "output_rows",
) -> DataFrame:
    """One row per rule: rule, action, violations, input rows and the rows
    passing every drop rule -- from a single aggregate over ``df``."""
    summary = df.agg(*violation_metrics(rules))
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.action).alias("action"),
                F.col(r.name).alias("violations"),
            )
            for r in rules
        ]
    )
    return summary.select(
        F.inline(entries),
        F.col("input_rows").alias(input_name),
        F.col("output_rows").alias(output_name),
    )


def row_filter(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where a caller's SQL predicate is TRUE (FALSE/NULL drop)."""
    return df.where(F.expr(predicate))


def business_rules(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Keep rows where every predicate is TRUE; identity for none."""
    if not predicates:
        return df
    return df.where(all_pass([Rule(f"rule_{i}", p) for i, p in enumerate(predicates)]))


def require_foreign_key(df: DataFrame, fk_column: str) -> DataFrame:
    """Drop rows whose foreign key is NULL; the parent is not consulted."""
    return df.where(F.col(fk_column).isNotNull())


def require_parent_key(
    df: DataFrame, parent: DataFrame, fk_column: str, parent_key: str | None = None
) -> DataFrame:
    """Keep rows whose key exists in the parent, each once however many
    parent rows match (a semi join, so the parent never multiplies rows)."""
    parent_key = parent_key or fk_column
    keys = parent.select(F.col(parent_key).alias("__parent_key"))
    return df.join(keys, F.col(fk_column) == F.col("__parent_key"), "left_semi")
