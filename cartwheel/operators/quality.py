"""Declared-rule checks for loaded tables: required columns, maximum text lengths,
unique keys and foreign keys.

Each check is one pass over the table: row-level rules become a stack of
(rule, broken) pairs filtered in the same projection, and key rules are a
grouped count joined back on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_violations(df: DataFrame, id_cols: list[str], not_null: list[str] = (),
                    max_lengths: dict[str, int] | None = None,
                    unique_key: list[str] | None = None) -> DataFrame:
    """One row per (input row, broken rule): ``id_cols`` + ``rule``.

    Rules are named ``not_null:<col>``, ``length:<col>`` and ``duplicate_key``.
    Lengths count Unicode characters; a null breaks no length rule.  A duplicated
    key yields one row for every row that carries it.
    """
    checks: list[tuple[str, Column]] = []
    for c in not_null:
        checks.append((f"not_null:{c}", F.col(c).isNull()))
    for c, n in (max_lengths or {}).items():
        checks.append((f"length:{c}", F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False))))
    out = None
    if checks:
        arr = F.array(*[F.struct(F.lit(name).alias("rule"), cond.alias("broken"))
                        for name, cond in checks])
        out = (df.select(*id_cols, F.explode(F.filter(arr, lambda x: x["broken"])).alias("v"))
                 .select(*id_cols, F.col("v.rule").alias("rule")))
    if unique_key:
        # A key is repeated when two or more rows carry the same non-null value;
        # as in SQL, null keys never equal each other.
        dup_keys = (df.groupBy(*[F.col(k).alias(f"_dk{i}") for i, k in enumerate(unique_key)])
                    .agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).drop("_n"))
        cond = [df[k] == dup_keys[f"_dk{i}"] for i, k in enumerate(unique_key)]
        dups = (df.join(dup_keys, cond, "left_semi")
                .select(*id_cols, F.lit("duplicate_key").alias("rule")))
        out = dups if out is None else out.unionByName(dups)
    return out


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by more than one row, with row and distinct-row counts.

    Exact repeats are collapsed first (distinct full rows, counted), so the
    per-key step sees at most one row per distinct content.
    """
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (full.groupBy(*key)
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            reference: str) -> DataFrame:
    """Distinct non-null child values with no equal parent value, with row counts.

    Child values are counted before the anti join, so only one row per value
    is shuffled against the parent keys.
    """
    counts = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(parent_col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    return (counts.join(keys, "_v", "left_anti")
            .select(F.lit(reference).alias("reference"), F.col("_v").cast("string").alias("value"),
                    "rows"))
