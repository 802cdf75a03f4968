"""What moves sales: price, volume and assortment, from sums that tasks can add up on their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(*columns: str) -> Column:
    """Whether all ``columns`` hold finite numbers; false for null and NaN, which Spark sorts above infinity."""
    limits = [F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)) for c in columns]
    return F.forall(F.array(*limits), lambda x: x)


def price_elasticity(curated: DataFrame) -> DataFrame:
    """Percentage change of units for one percent of price, per brand.

    Logarithms of units are regressed on those of prices within series of the same item,
    retailer and provider, so that dear and cheap items are never compared with each other.
    """
    series = ["brand", "__source", "retailer", "upc"]
    weeks = curated.filter(finite("units", "net_sales") & (F.col("units") > 0) & (F.col("net_sales") > 0)).groupBy(*series, "fiscal_week").agg(
        F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales"))
    points = weeks.select(*series, F.log(F.col("net_sales") / F.col("units")).alias("x"), F.log("units").alias("y"))
    n = F.count(F.lit(1))
    fits = points.groupBy(*series).agg(
        n.alias("n"), (F.covar_pop("x", "y") * n).alias("xy"), (F.var_pop("x") * n).alias("xx"))
    several = F.col("n") > 1
    brands = fits.groupBy("brand").agg(
        F.sum("xy").alias("xy"), F.sum("xx").alias("xx"),
        F.coalesce(F.sum(F.when(several, F.col("n"))), F.lit(0)).alias("observations"), F.count_if(several).alias("series"))
    return brands.select("brand", F.when(F.col("xx") >= 1e-9, F.col("xy") / F.col("xx")).alias("elasticity"), "observations", "series")


def sales_change_drivers(curated: DataFrame) -> DataFrame:
    """Each brand's change in net sales from one ISO year to the next, split into four parts that add up to it.

    Items sold in both years give a price and a volume effect; all others are new or lost.
    """
    year = F.substring("fiscal_week", 1, 4).cast("int")
    items = curated.filter(finite("units", "net_sales")).groupBy("brand", "upc", year.alias("year")).agg(
        F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales"))
    span = curated.filter(finite("units", "net_sales")).agg(F.min(year).alias("first"), F.max(year).alias("last"))
    zero = F.lit(0.0)
    roles = F.array(
        F.struct("year", F.col("units").alias("u1"), F.col("net_sales").alias("s1"), zero.alias("u0"), zero.alias("s0")),
        F.struct((F.col("year") + 1).alias("year"), zero.alias("u1"), zero.alias("s1"), F.col("units").alias("u0"), F.col("net_sales").alias("s0")))
    pairs = items.select("brand", "upc", F.explode(roles).alias("r")).select("brand", "upc", "r.*")
    pairs = pairs.filter((F.col("year") > span.select("first").scalar()) & (F.col("year") <= span.select("last").scalar()))
    pairs = pairs.groupBy("brand", "upc", "year").agg(*[F.sum(c).alias(c) for c in ("u1", "s1", "u0", "s0")])
    both = (F.col("u1") > 0) & (F.col("u0") > 0)
    at_old_price = F.col("u1") * F.col("s0") / F.when(both, F.col("u0"))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), zero).alias(name)

    return pairs.groupBy("brand", "year").agg(
        total(F.col("s0"), "prior_net_sales"), total(F.col("s1"), "net_sales"),
        total(F.when(both, F.col("s1") - at_old_price), "price_effect"),
        total(F.when(both, at_old_price - F.col("s0")), "volume_effect"),
        total(F.when(~both, F.col("s1")), "new_items"), total(F.when(~both, -F.col("s0")), "lost_items"))
