"""Deduplication and validation.

Feeds repeat lines: within a file a week/UPC/retailer line can appear again with
different numbers, and deliveries can be loaded twice. One row is kept per dedupe
key, the one with most units (first in input order on ties). Rows are then checked
for required fields and non-negative measures; failures carry a rejection reason.

Dedupe uses ``row_number() == 1`` over the key, which Spark plans as a partial
group limit before the shuffle and a final one after it, so even a key holding a
large share of the rows sends at most one row per map task across the network.
Most keys occur only once. Where rows are stored, :func:`dedupe_stored` therefore sorts
and shuffles only those whose key may come again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEDUPE_KEYS = ("fiscal_week", "upc", "retailer", "banner", "region", "channel", "__source_file")
INPUT_ORDER = ("__row_order", "__pm_order", "__cm_order")
REQUIRED_FIELDS = ("retail_week_start", "upc", "retailer", "channel", "units", "net_sales")
NON_NEGATIVE = ("units", "net_sales")
# Rejection reasons, in the order they are joined.
MISSING_REQUIRED = "missing_required"
NEGATIVE_VALUES = "negative_values"
HELPER_COLUMNS = ("__row_order", "__pm_order", "__cm_order")
COPIES = "__copies"  # how many enriched rows a row stands for
# Size of the table of repeated keys, in words of 64 bits.
REPEAT_WORDS = 1 << 21


def _present(df: DataFrame, names) -> list[str]:
    return [c for c in names if c in df.columns]


def best_first(df: DataFrame, keys: tuple[str, ...], prefer: str | None, order: tuple[str, ...]) -> WindowSpec:
    """The rows of each key, the one that a dedupe keeps first."""
    order_cols = _present(df, order)
    if prefer and prefer in df.columns:
        ordering = [F.col(prefer).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in order_cols]]
    else:
        ordering = [F.col(c).desc_nulls_last() for c in order_cols]
    return Window.partitionBy(*_present(df, keys)).orderBy(*ordering or [F.lit(0)])


def dedupe(
    df: DataFrame,
    keys: tuple[str, ...] = DEDUPE_KEYS,
    prefer: str | None = "units",
    order: tuple[str, ...] = INPUT_ORDER,
) -> DataFrame:
    """One row per key (nulls equal): highest ``prefer`` first (nulls last), then input order.

    With ``prefer=None`` (or no such column) the last row in input order wins. Without
    any key column the whole row is the key.
    """
    if not _present(df, keys):
        return distinct_rows(df)
    w = best_first(df, keys, prefer, order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def dedupe_stored(
    rows: DataFrame,
    keys: tuple[str, ...] = DEDUPE_KEYS,
    prefer: str | None = "units",
    order: tuple[str, ...] = INPUT_ORDER,
) -> DataFrame:
    """The result of :func:`dedupe` for ``rows`` that are stored, so that reading them again is cheap.

    Hashes of the keys are counted first. Those that repeat set bits in a table of bounded size,
    which every task gets. A row whose bit is not set is the only one of its key and stays where it
    is; the others are deduplicated. A bit that is set by chance costs time but changes nothing.
    """
    present = _present(rows, keys)
    if not present:
        return distinct_rows(rows)
    repeated = rows.groupBy(F.xxhash64(*present).alias("__key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    word, bit = f"pmod(shiftright(__key, 6), {REPEAT_WORDS}L)", "cast(__key & 63 as int)"
    table = repeated.groupBy(F.expr(word).alias("__word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("__bits"))
    hashed = rows.withColumn("__key", F.xxhash64(*present))
    looked_up = hashed.withColumn("__word", F.expr(word)).join(F.broadcast(table), "__word", "left")
    again = F.expr(f"coalesce(getbit(__bits, {bit}), 0) = 1")
    alone, several = (looked_up.filter(c).select(*rows.columns) for c in (~again, again))
    return alone.unionByName(dedupe(several, keys, prefer, order))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, ignoring ordering helpers (which differ between copies)."""
    cols = [c for c in df.columns if c not in HELPER_COLUMNS]
    return df.dropDuplicates(cols)


def count_copies(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct rows with ``copies``, the number of times each occurs (nulls equal)."""
    cols = cols or [c for c in df.columns if c not in HELPER_COLUMNS]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def evicted(
    validated: DataFrame, keys: tuple[str, ...] = DEDUPE_KEYS, prefer: str | None = "units", order: tuple[str, ...] = INPUT_ORDER,
) -> DataFrame:
    """Rows that lose the dedupe, each as often as ``__copies`` says, with ``winner_valid`` of the row that beat them.

    ``validated`` has the rows before the dedupe, checked by :func:`with_validation`. They are
    shuffled once, and copies are made only after that.
    """
    w = best_first(validated, keys, prefer, order)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lost = F.col(COPIES) - F.when(F.row_number().over(w) == 1, 1).otherwise(0)
    losers = validated.withColumn("winner_valid", F.first("valid").over(so_far)).withColumn("__lost", lost).filter("__lost > 0")
    return losers.withColumn("__lost", F.explode(F.sequence(F.lit(1).cast("bigint"), "__lost"))).drop("__lost", COPIES)


def rejected_winners(
    rows: DataFrame, keys: tuple[str, ...] = DEDUPE_KEYS, required: tuple[str, ...] = REQUIRED_FIELDS,
) -> DataFrame:
    """The rows that win the dedupe but are not valid, with their ``rejection_reason``.

    Valid rows only compete, so nothing else than what decides the dedupe is shuffled of them.
    """
    checked = with_validation(rows, required).drop("required_ok", "non_negative_ok", "valid")
    if _present(rows, keys):
        decides = (*keys, *INPUT_ORDER, "units")
        checked = checked.select(*[
            c if c in decides else F.when(F.col("rejection_reason").isNotNull(), F.col(c)).alias(c) for c in checked.columns])
    return dedupe(checked, keys).filter("rejection_reason is not null")


def required_ok(df: DataFrame, required: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """All required fields present: non-null, non-empty text, non-NaN numbers."""
    cond = F.lit(True)
    for c in required:
        if c not in df.columns:
            return F.lit(False)
        dtype = df.schema[c].dataType
        ok = F.col(c).isNotNull()
        if isinstance(dtype, T.StringType):
            ok = ok & (F.col(c) != "")
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return F.coalesce(cond, F.lit(False))


def non_negative_ok(df: DataFrame, cols: tuple[str, ...] = NON_NEGATIVE) -> Column:
    """Each measure is null or at least zero (infinity passes, minus infinity fails)."""
    cond = F.lit(True)
    for c in _present(df, cols):
        cond = cond & (F.col(c).isNull() | (F.col(c) >= 0))
    return cond


def with_validation(df: DataFrame, required: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """Add ``required_ok``, ``non_negative_ok``, ``valid`` and ``rejection_reason``."""
    out = df.withColumn("required_ok", required_ok(df, required)).withColumn(
        "non_negative_ok", non_negative_ok(df)
    )
    reason = F.concat_ws(
        ",",
        F.when(~F.col("required_ok"), F.lit(MISSING_REQUIRED)),
        F.when(~F.col("non_negative_ok"), F.lit(NEGATIVE_VALUES)),
    )
    return out.withColumn("valid", F.col("required_ok") & F.col("non_negative_ok")).withColumn(
        "rejection_reason", F.nullif(reason, F.lit(""))
    )


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint (good, bad) tables from :func:`with_validation` output."""
    flags = ["required_ok", "non_negative_ok", "valid"]
    good = validated.filter(F.col("valid")).drop(*flags, "rejection_reason")
    bad = validated.filter(~F.col("valid")).drop(*flags)
    return good, bad
