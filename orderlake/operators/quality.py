"""Constraint checks of raw tables against the source database's declarations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.specs import RawTable


def check_constraints(df: DataFrame, spec: RawTable, max_length: dict[str, int] | None = None,
                      include_zero: bool = True) -> DataFrame:
    """Violations per rule and column: ``(table_name, rule, column_name, violations)``.

    not_null counts NULLs; primary_key counts distinct non-NULL values found in
    more than one row; max_length counts values longer than the limit in Unicode
    characters. Not-null and length rules share one pass over the table; each
    primary key is one partially aggregated group-by.
    """
    lengths = spec.max_length if max_length is None else max_length
    rules = [("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.not_null]
    rules += [("max_length", c, F.count_if(F.char_length(c) > n)) for c, n in lengths.items()]
    parts = []
    if rules:
        counts = df.agg(*[e.alias(f"v{i}") for i, (_, _, e) in enumerate(rules)])
        stack = ", ".join(f"'{r}', '{c}', v{i}" for i, (r, c, _) in enumerate(rules))
        parts.append(
            counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, column_name, violations)")
        )
    if spec.primary_key:
        k = spec.primary_key
        dup = (
            df.where(F.col(k).isNotNull()).groupBy(k).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit("primary_key").alias("rule"), F.lit(k).alias("column_name"), "violations")
        )
        parts.append(dup)
    out = reduce(DataFrame.unionByName, parts).select(
        F.lit(spec.name).alias("table_name"), "rule", "column_name", F.col("violations").cast("bigint")
    )
    return out if include_zero else out.where(F.col("violations") > 0)
