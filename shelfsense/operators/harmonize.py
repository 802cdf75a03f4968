"""Map provider feeds onto one canonical sales schema.

Each provider names the same facts differently. A :class:`Provider` holds the alias
map from its column names to canonical ones; harmonizing renames (exact, case-
sensitive names), tags the provider, then cleans and types every canonical column
with native expressions. Unmapped columns are kept. Feeds are stacked by name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsense.functions import (
    clean_text,
    coerce_date,
    coerce_flag,
    coerce_number,
    fiscal_week_offset,
    nan_to_null,
    strip_space,
)
from shelfsense.sources.files import union_by_name

# Canonical text attributes, cleaned with clean_text.
TEXT_COLUMNS = (
    "upc", "gtin", "retailer", "banner", "region", "channel",
    "category", "segment", "brand", "packsize",
)
# Canonical sales columns in output order.
CANONICAL = (
    "retail_week_start", "upc", "gtin", "retailer", "banner", "region", "channel",
    "category", "segment", "brand", "packsize", "units", "net_sales", "promo_flag",
)
CANONICAL_TYPES = {
    **{c: T.StringType() for c in TEXT_COLUMNS},
    "retail_week_start": T.DateType(),
    "units": T.DoubleType(),
    "net_sales": T.DoubleType(),
    "promo_flag": T.BooleanType(),
    "fiscal_week": T.StringType(),
}
# Lineage and ordering columns that are carried through but never cleaned.
LINEAGE = ("__source", "__source_file", "__row_order", "source_file")

# Column names of the internal ERP extract, mapped to canonical names.
INTERNAL_ALIASES = {
    "week_start_date": "retail_week_start",
    "upc_code": "upc",
    "gtin_code": "gtin",
    "customer_name": "retailer",
    "retailer_banner": "banner",
    "area": "region",
    "sales_channel": "channel",
    "prod_category": "category",
    "prod_segment": "segment",
    "prod_brand": "brand",
    "pack_size": "packsize",
    "quantity_units": "units",
    "net_revenue": "net_sales",
    "on_promo": "promo_flag",
}
# Column names of the first syndicated feed, mapped to canonical names.
CIRCANA_ALIASES = {
    "week_start": "retail_week_start",
    "upc": "upc",
    "retailer": "retailer",
    "banner": "banner",
    "market": "region",
    "channel": "channel",
    "category": "category",
    "segment": "segment",
    "brand": "brand",
    "pack": "packsize",
    "units": "units",
    "dollar_sales": "net_sales",
    "promo": "promo_flag",
}
# Column names of the second syndicated feed, mapped to canonical names.
NIELSEN_ALIASES = {
    "week_beg_dt": "retail_week_start",
    "upc": "upc",
    "retlr": "retailer",
    "bnr": "banner",
    "geo": "region",
    "chnl": "channel",
    "cat": "category",
    "seg": "segment",
    "brd": "brand",
    "pack_sz": "packsize",
    "unit_sls": "units",
    "net_sls": "net_sales",
    "promo_ind": "promo_flag",
}
# Product master columns named like the internal extract.
PRODUCT_MASTER_ALIASES = {
    "upc_code": "upc",
    "prod_brand": "brand",
    "prod_segment": "segment",
    "prod_category": "category",
    "pack_size": "packsize",
}
# Customer master columns named like the internal extract.
CUSTOMER_MASTER_ALIASES = {
    "customer_name": "retailer",
    "retailer_banner": "banner",
    "area": "region",
    "sales_channel": "channel",
}


@dataclass(frozen=True)
class Provider:
    """A sales feed: its label and how its columns map to canonical names."""

    name: str
    aliases: dict[str, str] = field(default_factory=dict)


PROVIDERS = {
    "internal": Provider("internal", INTERNAL_ALIASES),
    "circana": Provider("circana", CIRCANA_ALIASES),
    "nielsen": Provider("nielsen", NIELSEN_ALIASES),
}


def rename_columns(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename present alias columns; if the canonical name also exists, coalesce the two
    (canonical first) instead of producing duplicate columns."""
    cols: list[Column] = []
    taken = set()
    renamed = {a: c for a, c in aliases.items() if a in df.columns}
    for name in df.columns:
        target = renamed.get(name, name)
        if target in taken:
            continue
        sources = [n for n in df.columns if n == target or renamed.get(n) == target]
        if len(sources) > 1:
            ordered = sorted(sources, key=lambda n: n != target)
            cols.append(F.coalesce(*[F.col(n).cast("string") for n in ordered]).alias(target))
        else:
            cols.append(F.col(name).alias(target))
        taken.add(target)
    return df.select(*cols)


def harmonize_columns(df: DataFrame, provider: Provider) -> DataFrame:
    """Rename to canonical names and tag the provider; values are left untouched.

    Canonical columns the feed lacks are added as typed nulls (text for text
    columns, the raw type is kept for present ones).
    """
    out = rename_columns(df, provider.aliases)
    if "__source" not in out.columns:
        out = out.withColumn("__source", F.lit(provider.name))
    missing = [c for c in CANONICAL if c not in out.columns]
    return out.select(
        *out.columns, *[F.lit(None).cast(CANONICAL_TYPES[c]).alias(c) for c in missing]
    )


def _typed(df: DataFrame, name: str) -> Column:
    """Type-aware coercion of one canonical column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if name in TEXT_COLUMNS or name == "fiscal_week":
        return clean_text(c)
    if name == "retail_week_start":
        if isinstance(dtype, T.StringType):
            return coerce_date(c)
        return c.cast("date")
    if name in ("units", "net_sales"):
        if isinstance(dtype, T.StringType):
            return coerce_number(c)
        return nan_to_null(c.cast("double"))
    if name == "promo_flag":
        if isinstance(dtype, T.StringType):
            return coerce_flag(c)
        if isinstance(dtype, T.BooleanType):
            return c
        return F.when(c.isNotNull(), c.cast("double") == 1)
    return c


def coerce_columns(df: DataFrame, clean_extra_text: bool = True) -> DataFrame:
    """Clean and type every canonical column; unmapped text columns are cleaned too.

    Decimal measures are kept as decimals so that sums over them stay exact. Text
    dates, measures and flags are stripped of edge white space in a first projection
    that the parsers then read, so the strip runs once per value rather than once
    per grammar branch.
    """
    parsed_text = [
        n for n in df.columns
        if n in ("retail_week_start", "units", "net_sales", "promo_flag")
        and isinstance(df.schema[n].dataType, T.StringType)
    ]
    staged = df.select(
        *df.columns,
        *[F.when(F.col(n).isNotNull(), strip_space(n)).alias(f"__stripped_{n}") for n in parsed_text],
    )
    parsers = {
        "retail_week_start": coerce_date,
        "units": coerce_number,
        "net_sales": coerce_number,
        "promo_flag": coerce_flag,
    }
    cols = []
    for name in df.columns:
        dtype = df.schema[name].dataType
        if name in ("units", "net_sales") and isinstance(dtype, T.DecimalType):
            cols.append(F.col(name))
        elif name in parsed_text:
            cols.append(parsers[name](F.col(f"__stripped_{name}")).cast(CANONICAL_TYPES[name]).alias(name))
        elif name in CANONICAL or name == "fiscal_week":
            cols.append(_typed(df, name).cast(CANONICAL_TYPES[name]).alias(name))
        elif clean_extra_text and name not in LINEAGE and isinstance(dtype, T.StringType):
            cols.append(clean_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return staged.select(*cols)


def harmonize(df: DataFrame, provider: Provider) -> DataFrame:
    """Rename, tag and coerce one provider's raw feed."""
    return coerce_columns(harmonize_columns(df, provider))


def canonical_order(df: DataFrame) -> DataFrame:
    """Canonical columns first, then unmapped ones, then lineage."""
    lead = [c for c in ("delivery_id", "line_no") if c in df.columns]
    canon = [c for c in ("fiscal_week", *CANONICAL) if c in df.columns]
    tail = [c for c in ("__source", "__source_file", "__row_order") if c in df.columns]
    extra = [c for c in df.columns if c not in (*lead, *canon, *tail)]
    return df.select(*lead, *canon, *extra, *tail)


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Stack harmonized feeds by column name; conflicting unmapped types become text."""
    return canonical_order(union_by_name(frames))


def with_fiscal_week(
    df: DataFrame, offset: int = 0, rollover: str = "label", fill: str = "row"
) -> DataFrame:
    """Add ``fiscal_week`` derived from ``retail_week_start``.

    ``fill="row"`` keeps a supplied label and derives the rest row by row.
    ``fill="all_or_nothing"`` derives labels only if no row supplies one, the
    original job's rule; it costs one small aggregate.
    """
    derived = fiscal_week_offset("retail_week_start", offset, rollover)
    if "fiscal_week" not in df.columns:
        out = df.withColumn("fiscal_week", derived)
    elif fill == "row":
        out = df.withColumn("fiscal_week", F.coalesce(clean_text("fiscal_week"), derived))
    elif fill == "all_or_nothing":
        supplied = df.select(F.max(F.col("fiscal_week").isNotNull()).alias("any")).collect()[0]["any"]
        out = df if supplied else df.withColumn("fiscal_week", derived)
    else:
        raise ValueError("fill must be 'row' or 'all_or_nothing'")
    return canonical_order(out)
