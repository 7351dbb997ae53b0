"""Tuning settings read from the Spark session. They affect performance, never results."""

from pyspark.sql import SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get("spark.corate.hotKeyRows", "10000"))


def tile_rows(spark: SparkSession) -> int:
    """Return the rows per side of the tiles into which a many-to-many join splits a large group."""
    return int(spark.conf.get("spark.corate.tileRows", "1000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table of known size."""
    return int(spark.conf.get("spark.corate.broadcastRows", "500000"))


def pairs_per_row(spark: SparkSession) -> float:
    """Return how many pairs per input row a plan may generate before it must prune or aggregate."""
    return float(spark.conf.get("spark.corate.pairsPerRow", "32"))


def max_hubs(spark: SparkSession) -> int:
    """Return the maximum number of hubs per axis (users or businesses)."""
    return int(spark.conf.get("spark.corate.maxHubs", "32"))


def block_ratings(spark: SparkSession) -> int:
    """Return the approximate limit on ratings, or similarly narrow rows, in a task's array block."""
    return int(spark.conf.get("spark.corate.blockRatings", "4000000"))
