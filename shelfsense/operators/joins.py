"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the key columns appear once.

    Spark plans ``<=>`` as a hash/sort-merge key (it rewrites nulls internally), so
    this is as fast as a plain equi-join. Which side is broadcast is left to the
    optimizer and to adaptive execution, which decides from measured sizes.
    """
    r = right.select(*[right[c].alias(f"__r_{c}") if c in keys else right[c] for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        from pyspark.sql import functions as F

        fixed = [F.coalesce(left[c], r[f"__r_{c}"]).alias(c) for c in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
        return joined.select(*fixed, *rest)
    return joined.drop(*[f"__r_{c}" for c in keys])
