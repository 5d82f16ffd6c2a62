"""Cumulative figures over ranked values, without sorting all rows in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weight_above(rows: DataFrame, value: str, weight: Column) -> DataFrame:
    """(``value``, ``above``, ``total``) per distinct non-NULL ``value``: the
    summed ``weight`` of the rows with a greater value, and of all rows.

    Values fall into ranges of like magnitude.  Only the ranges' totals, a few
    hundred rows, meet in one task; the order inside a range is that range's own.
    """
    number = F.col(value).cast("double")
    ranged = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_range", F.floor(F.signum(number) * F.log1p(F.abs(number)) * 32))
    )
    greater_ranges = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    greater_inside = Window.partitionBy("_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("_range")
        .agg(F.sum("_weight").alias("_in_range"))
        .select("_range", F.sum("_in_range").over(greater_ranges).alias("_before"), F.sum("_in_range").over(Window.partitionBy()).alias("total"))
    )
    inside = ranged.withColumn("_inside", F.sum("_weight").over(greater_inside))
    zero = F.lit(0)
    return inside.join(ranges, "_range").select(
        value, (F.coalesce("_before", zero) + F.coalesce("_inside", zero)).alias("above"), "total"
    )
