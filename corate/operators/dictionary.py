"""Dictionary encoding of string ids as dense, collision-free integer codes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scalars import aliased_columns
from corate.operators.ratings import AXES, RATING_KEYS, unpivot_axes
from corate.plans.ordering import with_row_index
from corate.plans.skew import HotKeys


def assign_codes(ids: DataFrame) -> DataFrame:
    """Assign codes 0 to n-1 per axis to distinct (axis, id) rows, ordered by id."""
    return with_row_index(ids, ["axis"], ["id"], "code").withColumn(
        "code", F.col("code").cast("int")
    )


def build_id_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (axis, id, code) for every id in ``tables``, with an ``in_<name>`` flag per table."""
    source_ids = [
        _extract_ids(df).withColumn("source", F.lit(name))
        for name, df in tables.items()
    ]
    flags = {f"in_{name}": f"bool_or(source = '{name}')" for name in tables}
    ids = (
        reduce(DataFrame.unionByName, source_ids)
        .groupBy("axis", "id")
        .agg(*aliased_columns(flags))
    )
    return assign_codes(ids).select("axis", "id", "code", *flags)


def assign_new_codes(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Return (axis, id, code) for new ids in ``df``, numbered after each axis's highest code."""
    new_ids = _extract_ids(df).distinct().join(dictionary, ["axis", "id"], "left_anti")
    offsets = dictionary.groupBy("axis").agg(F.expr("max(code) + 1 AS first_free"))
    return (
        assign_codes(new_ids)
        .join(F.broadcast(offsets), "axis", "left")
        .selectExpr("axis", "id", "code + coalesce(first_free, 0) AS code")
    )


def encode_ids(
    df: DataFrame, dictionary: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace ``user_id`` and ``business_id`` with codes. Rows with an unknown id are dropped."""
    return _map_id_columns(df, dictionary, "id", "code", hot_keys).drop(*RATING_KEYS)


def decode_ids(
    df: DataFrame, dictionary: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the original ids alongside ``user_code`` and ``business_code``."""
    return _map_id_columns(df, dictionary, "code", "id", hot_keys)


def _extract_ids(df: DataFrame) -> DataFrame:
    return (
        unpivot_axes(df.select(*RATING_KEYS))
        .where("id IS NOT NULL")
        .select("axis", "id")
    )


def _map_id_columns(
    df: DataFrame,
    dictionary: DataFrame,
    from_suffix: str,
    to_suffix: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    hot_keys = hot_keys or HotKeys.of(df, *[f"{axis}_{from_suffix}" for axis in AXES])
    joined = df
    for axis in AXES:
        lookup = dictionary.where(f"axis = '{axis}'").selectExpr(
            f"id AS {axis}_id", f"code AS {axis}_code"
        )
        joined = hot_keys.join(joined, lookup, f"{axis}_{from_suffix}")
    return joined.select(*[f"{axis}_{to_suffix}" for axis in AXES], *df.columns)
