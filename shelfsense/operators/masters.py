"""Master data: canonical masters and attribute enrichment.

Feeds often lack product and retailer attributes. A left join to the product master
(by UPC) and the customer master (by retailer name) fills those gaps without ever
overwriting a value the feed supplied. Keys are compared as exact cleaned text and
null keys match each other; duplicate master keys multiply rows, as a plain left
join does. Master row order is kept so later tie-breaks are reproducible.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions import clean_text
from shelfsense.operators.harmonize import (
    CUSTOMER_MASTER_ALIASES,
    PRODUCT_MASTER_ALIASES,
    rename_columns,
)
from shelfsense.operators.quality import COPIES, DEDUPE_KEYS

log = logging.getLogger(__name__)

PRODUCT_FILL = ("brand", "segment", "category", "packsize")
CUSTOMER_FILL = ("banner", "region", "channel")
# Masters up to this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000
MASTER_ORDER = "struct<file:string,block:bigint,pos:bigint>"


def master_order(master: DataFrame) -> Column:
    """Storage order of master rows: file, then position in the file."""
    if "__row_order" not in master.columns:
        return F.lit(None).cast(MASTER_ORDER)
    if "file" in master.schema["__row_order"].dataType.fieldNames():
        return F.col("__row_order").cast(MASTER_ORDER)
    file = F.col("__source_file") if "__source_file" in master.columns else F.lit(None).cast("string")
    return F.struct(
        file.alias("file"), F.col("__row_order.block").alias("block"), F.col("__row_order.pos").alias("pos")
    )


def canonical_master(master: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename a master's columns to canonical names and clean every text column."""
    df = rename_columns(master, aliases)
    return df.select(
        *[
            clean_text(c).alias(c)
            if c not in ("__row_order", "__source_file") and dict(df.dtypes)[c] == "string"
            else F.col(c)
            for c in df.columns
        ]
    )


def product_master(master: DataFrame) -> DataFrame:
    return canonical_master(master, PRODUCT_MASTER_ALIASES)


def customer_master(master: DataFrame) -> DataFrame:
    return canonical_master(master, CUSTOMER_MASTER_ALIASES)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def one_per_outcome(master: DataFrame, by: list[str], order: str, last: bool, copies: str) -> DataFrame:
    """The first row (or the ``last``) by ``order`` of those with equal values of ``by``, and how many ``copies`` there are."""
    rest = [c for c in master.columns if c not in by]
    pick = (F.max_by if last else F.min_by)(F.struct(*rest), F.struct(order))
    return master.groupBy(*by).agg(pick.alias("row"), F.count(F.lit(1)).alias(copies)).select(*by, "row.*", copies)


def enrich(
    df: DataFrame,
    master: DataFrame | None,
    key: str,
    fill: tuple[str, ...],
    suffix: str,
    order_col: str,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    outcomes: tuple[str, ...] | None = None,
    last: bool = False,
) -> DataFrame:
    """Left-join ``master`` on ``key`` (null-safe) and fill ``fill`` columns where null.

    Master-only columns are added; other clashing names get ``suffix``. The master's
    ``__row_order`` becomes ``order_col``. A master lacking the key is skipped with a
    warning. The master is broadcast only after checking it has at most
    ``broadcast_max_rows`` rows; beyond that Spark shuffles both sides on the key,
    and adaptive execution splits a skewed key (such as many null UPCs).

    With ``outcomes``, master rows with one key that give these columns equal values count as
    one, the first of them (or the ``last``), and ``__copies<suffix>`` says how many they are.
    If ``key`` is among them, ``order_col`` is only given where a key still has several rows.
    """
    if master is None:
        return df.withColumn(order_col, F.lit(None).cast(MASTER_ORDER))
    if key not in master.columns:
        log.warning("Master lacks key column %r; skipping enrichment", key)
        return df.withColumn(order_col, F.lit(None).cast(MASTER_ORDER))
    if key not in df.columns:
        df = df.withColumn(key, F.lit(None).cast("string"))
    master = master.withColumn("__row_order", master_order(master))
    renames = {}
    for c in master.columns:
        if c == "__row_order":
            renames[c] = order_col
        elif c == key:
            renames[c] = f"__mkey{suffix}"
        elif c in fill or c in df.columns:
            renames[c] = f"{c}{suffix}"
        else:
            renames[c] = c
    m = master.select(*[F.col(c).alias(renames[c]) for c in master.columns])
    if outcomes is not None:
        given = {**{c: c for c in m.columns}, **{f"{c}{suffix}": c for c in fill}}
        by = [f"__mkey{suffix}", *[c for c in m.columns if given[c] in outcomes]]
        m = one_per_outcome(m, by, order_col, last, f"__copies{suffix}")
        if key in outcomes:  # rows that compete have one key, so its only master row decides nothing
            several = F.count(F.lit(1)).over(Window.partitionBy(by[0])) > 1
            m = m.drop(order_col) if len(by) == 1 else m.withColumn(order_col, F.when(several, F.col(order_col)))
    if has_at_most(master, broadcast_max_rows):
        m = F.broadcast(m)
    joined = df.join(m, df[key].eqNullSafe(m[f"__mkey{suffix}"]), "left").drop(f"__mkey{suffix}")
    out = []
    for c in joined.columns:
        if c in fill and f"{c}{suffix}" in joined.columns:
            out.append(F.coalesce(F.col(c), F.col(f"{c}{suffix}")).alias(c))
        elif c.endswith(suffix) and c[: -len(suffix)] in fill:
            continue
        else:
            out.append(F.col(c))
    for c in fill:
        if c not in df.columns and f"{c}{suffix}" in joined.columns:
            out.append(F.col(f"{c}{suffix}").alias(c))
    return joined.select(*out)


def enrich_product(df: DataFrame, pm: DataFrame | None, **kw) -> DataFrame:
    """Fill brand, segment, category and packsize from the canonical product master."""
    return enrich(df, pm, "upc", PRODUCT_FILL, "_pm", "__pm_order", **kw)


def enrich_customer(df: DataFrame, cm: DataFrame | None, **kw) -> DataFrame:
    """Fill banner, region and channel from the canonical customer master."""
    return enrich(df, cm, "retailer", CUSTOMER_FILL, "_cm", "__cm_order", **kw)


def dedupe_candidates(
    df: DataFrame, pm: DataFrame | None, cm: DataFrame | None, keys: tuple[str, ...] = DEDUPE_KEYS, prefer: str | None = "units", **kw,
) -> DataFrame:
    """The enriched rows that a dedupe by ``keys`` may keep, with ``__copies``, how many enriched rows each stands for.

    Repeated master keys multiply the rows they match, and rows without a key match every master
    row without one: their number grows with the product of both. Of the copies of a feed row that
    share a dedupe key, only the first in input order can win (the last without ``prefer``).
    """
    columns = {*df.columns, *(c for m in (pm, cm) if m is not None for c in m.columns)}
    if columns.isdisjoint(keys):  # whole rows are compared
        return enrich_customer(enrich_product(df, pm, **kw), cm, **kw).withColumn(COPIES, F.lit(1).cast("bigint"))
    kw["last"] = prefer not in columns
    out = enrich_product(df, pm, outcomes=(*keys, "retailer", "units"), **kw)
    out = enrich_customer(out, cm, outcomes=(*keys, "units"), **kw)
    counts = [c for c in (f"{COPIES}_pm", f"{COPIES}_cm") if c in out.columns]
    copies = F.lit(1).cast("bigint")
    for c in counts:
        copies = copies * F.coalesce(c, F.lit(1))
    return out.withColumn(COPIES, copies).drop(*counts)
