"""Declared key, not-null and reference rules of the stored tables, which Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# table -> (unique keys, not-null columns, references (column, table, column))
RULES = {
    "stations": ([["id"], ["name"]], ["id", "name"], []),
    "routes": (
        [["id"], ["origin", "destination"]],
        ["id", "origin", "destination"],
        [("origin", "stations", "id"), ("destination", "stations", "id")],
    ),
    "journeys": (
        [["id"], ["route", "departure", "arrival"]],
        ["id", "route", "departure", "arrival"],
        [("route", "routes", "id")],
    ),
    "offers": ([["id"], ["journey", "date"]], ["id", "journey", "date"], [("journey", "journeys", "id")]),
}
# Column that names an offending row in a not-null finding.
ROW_ID = {"stations": ["id", "name"], "routes": ["id"], "journeys": ["id"], "offers": ["id"]}


def key_text(cols) -> Column:
    """Key value as text, fields joined by '|', nulls written as NULL."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _finding(df: DataFrame, table: str, rule: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), rule.alias("rule"), "key_value", "n_rows")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, offending key value) with the number of rows involved.

    Rules on tables that are not given are skipped, including references into them.
    """
    found = []
    for table, (uniques, not_null, refs) in RULES.items():
        if table not in tables:
            continue
        df = tables[table]
        for key in uniques:
            rule = f"unique({', '.join(key)})"
            dup = (
                df.where(~reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key]))
                .groupBy(*key)
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .where("n_rows > 1")
                .withColumn("key_value", key_text(key))
            )
            found.append(_finding(dup, table, F.lit(rule)))
        broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null({c})")) for c in not_null]))
        nulls = (
            df.select(*ROW_ID[table], F.explode(broken).alias("broken_rule"))
            .groupBy(*ROW_ID[table], "broken_rule")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("key_value", key_text(ROW_ID[table]))
        )
        found.append(_finding(nulls, table, F.col("broken_rule")))
        for c, target, target_col in refs:
            if target not in tables:
                continue
            parents = tables[target].select(F.col(target_col).alias(c)).where(F.col(c).isNotNull())
            orphans = (
                df.where(F.col(c).isNotNull())
                .join(parents, c, "left_anti")
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .withColumn("key_value", F.col(c).cast("string"))
            )
            found.append(_finding(orphans, table, F.lit(f"references({c} -> {target}.{target_col})")))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
