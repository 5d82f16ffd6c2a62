"""Products that customers buy one after another."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.05


def purchase_dates(lines: DataFrame) -> DataFrame:
    """(customer_id, stock_code, invoice_date): who bought which product on which date, repeats included."""
    bought = lines.filter(F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull())
    return bought.select("customer_id", "stock_code", "invoice_date")


def purchase_sequences(
    bought: DataFrame, store: Callable[[DataFrame, str], DataFrame], min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Ordered lists of two or more products that at least ``min_support`` of the
    customers of :func:`purchase_dates` bought in that order on later and later dates.

    Sequences grow by one product at a time.  Of each customer who follows a
    sequence only the earliest date by which it is complete is kept: whatever can
    follow a later one can follow that too.  A sequence is only as frequent
    as its parts, so rare products are dropped before their dates are gathered,
    and a sequence grows only by products that also follow it without its first
    one (:func:`next_steps`).  ``store`` writes a DataFrame under a name and
    reads it back; each length is stored once.
    """
    buyers = store(bought.rollup("stock_code").agg(F.count_distinct("customer_id").alias("customer_count")), "product_buyers")
    customers = buyers.filter("stock_code IS NULL").select("customer_count").scalar()
    enough = F.col("customer_count") >= F.lit(Decimal(str(min_support))) * customers
    frequent = buyers.filter("stock_code IS NOT NULL").filter(enough)
    products = store(frequent.select(F.monotonically_increasing_id().alias("product"), "stock_code"), "frequent_products")
    dates = store(
        bought.join(products, "stock_code")
        .groupBy("customer_id", "product")
        .agg(F.array_sort(F.collect_set("invoice_date")).alias("dates"))
        .select("customer_id", "product", "dates", F.array_min("dates").alias("first"), F.array_max("dates").alias("last")),
        "frequent_purchases",
    )
    followers = dates.select("customer_id", F.col("product").alias("start"), F.col("first").alias("done"))
    names = products.select(F.col("product").alias("start"), F.array("stock_code").alias("sequence"))
    later = followers.join(dates, "customer_id").filter("done < last").withColumn("rest", F.col("product"))
    found, length = None, 2
    while True:
        counts = later.groupBy("start", "product", "rest").agg(F.count(F.lit(1)).alias("customer_count")).filter(enough)
        named = counts.join(names, "start").join(products, "product")
        sequence = F.concat("sequence", F.array("stock_code")).alias("sequence")
        longer = named.select(F.monotonically_increasing_id().alias("id"), "start", "product", "rest", sequence, "customer_count")
        longer = store(longer, f"sequences_of_{length}")
        found = longer if found is None else found.union(longer)
        steps = store(next_steps(longer), f"steps_from_{length}")
        if steps.isEmpty():
            break
        growing = longer.join(steps.select(F.col("start").alias("id")), "id", "left_semi").select("id", "start", "product")
        done = F.get(F.filter("dates", lambda d: d > F.col("done")), F.lit(0)).alias("done")
        followers = later_purchases(followers, dates, growing).select("customer_id", F.col("id").alias("start"), done)
        followers = store(followers, f"followers_of_{length}")
        later = later_purchases(followers, dates, steps)
        names = longer.select(F.col("id").alias("start"), "sequence")
        length += 1
    return found.select("sequence", "customer_count", (F.col("customer_count") / customers).alias("support"))


def later_purchases(followers: DataFrame, dates: DataFrame, steps: DataFrame) -> DataFrame:
    """Each follower of a sequence with the products among its ``steps`` that they bought after completing it."""
    starting = followers.join(steps, "start", "left_semi")
    wanted = dates.join(steps, "product", "left_semi")
    return starting.join(wanted, "customer_id").filter("done < last").join(steps, ["start", "product"])


def next_steps(sequences: DataFrame) -> DataFrame:
    """(start, product, rest): the products by which each of the frequent
    ``sequences`` of one length may grow.

    ``start`` and ``rest`` name a sequence without its last and without its first
    product.  A sequence can only be frequent if both are, so ``start``
    grows by the last product of each sequence that overlaps it in all but its first.
    """
    overlapping = sequences.select(F.col("start").alias("overlap"), "product", F.col("id").alias("rest"))
    return sequences.select(F.col("id").alias("start"), F.col("rest").alias("overlap")).join(overlapping, "overlap").drop("overlap")
