"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only ASCII whitespace separates words, matching Python's ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit("")).alias(col_name)


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *output_cols: str) -> DataFrame:
    """Expand the ``pack_row`` struct and add ``output_cols``, replacing same-named columns."""
    remaining_cols = dict.fromkeys(output_cols)
    columns = []
    for name in df.schema["row"].dataType.names:
        if name.lower() in remaining_cols:
            del remaining_cols[name.lower()]
            columns.append(F.col(name.lower()))
        else:
            columns.append(F.col("row")[name].alias(name))
    return df.select(*columns, *remaining_cols)
