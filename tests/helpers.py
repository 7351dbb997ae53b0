"""Helpers for building test inputs, computing brute-force expected values and comparing results."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import combinations
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corate.queries import sql_parts
from corate.sources.tables import SCHEMAS, table_path

RATINGS_SCHEMA = "user_id string, business_id string, stars double"


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def random_ratings(n_users: int = 60, n_businesses: int = 40) -> list[tuple]:
    """Generate sparse synthetic ratings, skewed by two active users and three popular businesses."""
    rng = np.random.default_rng(7)
    return [
        (f"u{user:03d}", f"b{business:03d}", float(rng.integers(1, 6)))
        for user in range(n_users)
        for business in range(n_businesses)
        if rng.random() < (0.7 if user < 2 or business < 3 else 0.08)
    ]


def new_session(spark: SparkSession, settings: dict) -> SparkSession:
    """Create a separate session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run_concurrently(calls: dict) -> dict[Any, Future]:
    """Run independent calls concurrently. On small tables, query planning dominates the runtime."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(call) for key, call in calls.items()}


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    """Fail if the plan has a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.findall("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    return df


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def written_columns(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Record the column names of each DataFrame written inside the block."""
    df_class, written = type(spark.range(1)), []
    original_write = df_class.write.fget

    def record_write(df: DataFrame) -> Any:
        written.append(set(df.columns))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(record_write))
        yield written


@contextmanager
def plans_checked(spark: SparkSession) -> Iterator[None]:
    """Run ``assert_scalable_plan`` on every DataFrame written or collected inside the block."""
    df_class = type(spark.range(1))

    def with_plan_check(action: Callable) -> Callable:
        return lambda df: action(assert_scalable_plan(df))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        patch.setattr(df_class, "collect", with_plan_check(df_class.collect))
        patch.setattr(df_class, "toArrow", with_plan_check(df_class.toArrow))
        yield


def collect_concurrently(
    spark: SparkSession, data_dir: str, *queries: Callable
) -> dict[Any, list[Row]]:
    """Run the queries concurrently on the tables in ``data_dir`` and collect each query's rows."""
    futures = run_concurrently(
        {query: lambda q=query: q(spark, data_dir).collect() for query in queries}
    )
    return {query: future.result() for query, future in futures.items()}


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert the rows to plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if Path(path).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(statement))


def read_stored_ratings(data_dir: str) -> dict[tuple[str, str], float]:
    """Return the stars for each (user, business) pair in the training table."""
    rows = to_tuples(
        run_sql(data_dir, f"WITH {sql_parts.RATINGS} SELECT u, b, s FROM ratings")
    )
    return {(user, business): stars for user, business, stars in rows}


def users_by_business(pairs: Iterable[tuple]) -> dict[str, set[str]]:
    """Group users by business, skipping (user, business) pairs with a null id."""
    users = defaultdict(set)
    for user, business in pairs:
        if user is not None and business is not None:
            users[business].add(user)
    return dict(users)


def jaccard_indices(sets: dict[str, set]) -> dict[tuple[str, str], float]:
    """Compute the Jaccard index of each pair of overlapping sets, keyed by their sorted names."""
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    }


def solve_ridge(observations: list[tuple]) -> list[float]:
    """Solve ridge regression on (fixed factor vector, stars) pairs, with a penalty of 0.1 per pair."""
    factors, stars = (np.array(column) for column in zip(*observations))
    penalty = 0.1 * len(observations) * np.eye(factors.shape[1])
    return list(np.linalg.solve(factors.T @ factors + penalty, factors.T @ stars))


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in floats]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
