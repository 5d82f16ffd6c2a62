"""Products listed twice: different codes whose names are the same or nearly so."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.cleaning import LINES_CTE_SQL

MAX_DISTANCE = 2


def comparable_name(col: str = "description") -> Column:
    """The name in lower case, each run of white space (tabs and no-break spaces too) one space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(col), r"(?U)\s+", " "))


def product_names(lines: DataFrame) -> DataFrame:
    """The distinct (stock_code, name) of clean lines with a code; empty names are left out."""
    return lines.select("stock_code", comparable_name().alias("name")).filter("stock_code IS NOT NULL AND name != ''").distinct()


def near_names(names: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(name, other_name, distance) for distinct ``names`` (name) at most
    ``max_distance`` single-character edits apart, each pair once and without equal names.

    A name is cut into one piece more than there may be edits.  Some piece
    then stands unchanged in the other name, moved by no more than the edits.  So the
    longer name looks up its parts at those few places among the pieces of
    names as long or shorter: names are joined by whole pieces, not compared pairwise.
    """
    pieces = max_distance + 1
    start = lambda i: F.floor(F.col("length") * i / pieces).cast("int")
    piece = F.col("piece")
    held = names.select("name", F.length("name").alias("length")).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
    indexed = held.select("length", "piece", F.substring("name", start(piece) + 1, start(piece + 1) - start(piece)).alias("part"), "name")
    at = start(piece) + F.col("shift")
    size = start(piece + 1) - start(piece)
    looked_up = (
        names.select(F.col("name").alias("longer"), F.length("name").alias("own"))
        .withColumn("length", F.explode(F.sequence(F.greatest(F.col("own") - max_distance, F.lit(1)), F.col("own"))))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("shift", F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance))))
        .filter((at >= 0) & (at + size <= F.col("own")))
        .select("length", "piece", F.substring("longer", at + 1, size).alias("part"), "longer", "own")
        .distinct()
    )
    return (
        looked_up.join(indexed, ["length", "piece", "part"])
        .filter((F.col("length") < F.col("own")) | (F.col("name") < F.col("longer")))
        .select("name", F.col("longer").alias("other_name"))
        .distinct()
        .withColumn("distance", F.levenshtein("name", "other_name", max_distance))
        .filter("distance >= 0")
    )


def similar_product_names(named: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of different codes of :func:`product_names` that have names at most
    ``max_distance`` edits apart, with the closest two names."""
    names = named.select("name").distinct()
    near = near_names(names, max_distance)
    either_way = near.union(near.select("other_name", "name", "distance")).union(names.select("name", "name", F.lit(0)))
    other = named.select(F.col("stock_code").alias("other_code"), F.col("name").alias("other_name"))
    closest = F.min(F.struct("distance", "name", "other_name"))
    return (
        named.join(either_way, "name")
        .join(other, "other_name")
        .filter(F.col("stock_code") < F.col("other_code"))
        .groupBy("stock_code", "other_code")
        .agg(closest.alias("closest"))
        .select("stock_code", "other_code", "closest.name", "closest.other_name", "closest.distance")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``: every pair of names.

SIMILAR_PRODUCT_NAMES_SQL = rf"""WITH {LINES_CTE_SQL},
n AS (SELECT DISTINCT stock_code, trim(regexp_replace(lower(description), '[\s\x{{00A0}}]+', ' ', 'g')) AS name
      FROM clean WHERE stock_code IS NOT NULL),
p AS (SELECT a.stock_code, b.stock_code AS other_code, a.name, b.name AS other_name,
             CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance
      FROM n a JOIN n b ON a.stock_code < b.stock_code AND abs(length(a.name) - length(b.name)) <= 2
      WHERE a.name <> '' AND b.name <> '')
SELECT * FROM p WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY stock_code, other_code ORDER BY distance, name, other_name) = 1"""
