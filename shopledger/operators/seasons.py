"""Daily revenue split into trend, weekday, season and the rest.

Each part is a median of many dates, so one exceptional day moves none of them.
All steps work on one row per calendar date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YEAR_DAYS = 364  # whole weeks, so that a date is compared with the same weekday
SEASON_REACH = 7
SLOTS = 366


def seasonal_profile(days: DataFrame) -> DataFrame:
    """Parts of the daily revenue of calendar_daily_sales that add up to it, for
    every date from the first to the last.

    * ``weekday_part``: how far a weekday usually lies above the mean of the seven dates around it.
    * ``trend``: a straight line, as steep as the median change from one year to the next (level with under a year of data).
    * ``yearly_part``: what usually remains within a week of the same day in any year.
    """
    span = days.agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")).filter("first IS NOT NULL")
    revenue = (
        span.select(F.explode(F.sequence("first", "last")).alias("invoice_date"))
        .join(days.select("invoice_date", F.col("total_revenue").alias("revenue")), "invoice_date", "left")
        .fillna(0.0, ["revenue"])
        .withColumn("day", F.unix_date("invoice_date"))
        .withColumn("weekday", F.dayofweek("invoice_date"))
    )
    in_time = Window.orderBy("day")  # one row a date: a few thousand in all
    around = F.avg("revenue").over(in_time.rowsBetween(-3, 3))
    whole_week = F.count("revenue").over(in_time.rowsBetween(-3, 3)) == 7
    usual = (
        revenue.select("weekday", F.when(whole_week, F.col("revenue") - around).alias("above"))
        .groupBy("weekday")
        .agg(F.coalesce(F.median("above"), F.lit(0.0)).alias("above"))
    )
    weekday_part = F.col("above") - F.avg("above").over(Window.partitionBy())
    weekly = revenue.join(usual.select("weekday", weekday_part.alias("weekday_part")), "weekday").withColumn(
        "level", F.col("revenue") - F.col("weekday_part")
    )
    year_ago = weekly.select((F.col("day") + YEAR_DAYS).alias("day"), F.col("level").alias("before"))
    growth = weekly.join(year_ago, "day").agg(F.coalesce(F.median((F.col("level") - F.col("before")) / YEAR_DAYS), F.lit(0.0)).alias("slope"))
    sloped = weekly.join(growth).withColumn("rise", F.col("slope") * F.col("day"))
    base = sloped.agg(F.median(F.col("level") - F.col("rise")).alias("base"))
    trended = sloped.join(base).withColumn("trend", F.col("base") + F.col("rise"))
    slot = F.dayofyear(F.make_date(F.lit(2000), F.month("invoice_date"), F.dayofmonth("invoice_date")))
    trended = trended.withColumn("slot", slot).withColumn("rest", F.col("level") - F.col("trend"))
    near = F.explode(F.sequence(F.col("slot") - SEASON_REACH, F.col("slot") + SEASON_REACH))
    season = (
        trended.select(near.alias("slot"), "rest")
        .groupBy((F.pmod(F.col("slot") - 1, F.lit(SLOTS)) + 1).alias("slot"))
        .agg(F.median("rest").alias("yearly_part"))
    )
    return trended.join(season, "slot").select(
        *("invoice_date", "revenue", "trend", "weekday_part", "yearly_part"), (F.col("rest") - F.col("yearly_part")).alias("remainder")
    )
