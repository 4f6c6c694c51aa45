"""Keyed merges over immutable tables.

A merge is a pure function `(target, source) -> new target`.  Ordered picks
use grouped `min`/`max` over a struct that starts with the ordering
columns: that aggregate combines map-side, so a key holding a large share
of the rows is reduced before the shuffle instead of landing whole in one
task, and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def dedupe_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    keep: str = "first",
) -> DataFrame:
    """The first (smallest order) or last (largest order) row per key."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))],
        F.struct(*rest).alias("_row"),
    )
    pick = F.min(packed) if keep == "first" else F.max(packed)
    return (
        df.groupBy(*keys)
        .agg(pick.alias("_pick"))
        .select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in rest])
    )


def append_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed difference, then union: existing rows win."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    keep: Sequence[str] = (),
    action: str | None = None,
) -> DataFrame:
    """Type-1 merge by key.

    `update` columns take the source value whenever a source row exists,
    NULL included; `keep` columns keep the target value and take the
    source's only on insert.  Other target columns are carried unchanged.
    With `action`, a column of that name says inserted, updated or unchanged.
    """
    t = target.withColumn("_in_t", F.lit(True))
    s = source.select(*keys, *[c for c in source.columns if c in set(update) | set(keep)]).withColumn(
        "_in_s", F.lit(True)
    )
    t_cols = [c for c in target.columns if c not in keys]
    s_only = [c for c in s.columns if c not in keys and c not in t_cols and c != "_in_s"]
    joined = t.alias("t").join(s.alias("s"), list(keys), "full_outer")
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    out = []
    changed = F.lit(False)
    for c in t_cols:
        if c == "_in_t":
            continue
        if c in update and c in s.columns:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
            changed = changed | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
        elif c in keep and c in s.columns:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    out += [F.col(f"s.{c}").alias(c) for c in s_only]
    if action:
        out.append(
            F.when(~in_t, F.lit("inserted"))
            .when(in_s & changed, F.lit("updated"))
            .otherwise(F.lit("unchanged"))
            .alias(action)
        )
    return joined.select(*keys, *out)
