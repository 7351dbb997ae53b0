"""Test that the shared query plan helpers match plain Spark results while mitigating key skew."""

import random
import time
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from corate.plans.concurrency import parallel_map
from corate.plans.ordering import collect_top_rows, with_preceding_aggregates, top_k
from corate.plans.scratch import (
    checkpoint_root,
    drop_materialized,
    materialize,
    scratch_scope,
)
from corate.plans.skew import (
    HotKeys,
    explode_range,
    size_aware_join,
    build_key_filter,
    tiled_self_join,
    assign_tiles,
)
from tests.helpers import assert_same_rows, make_df, to_tuples, new_session

ROWS = [("hot" if n % 3 == 0 else f"k{n % 50}", n) for n in range(600)]
SCHEMA = "key string, id bigint"


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast and partition coalescing off, to simulate large tables."""
    settings = {
        "spark.corate.hotKeyRows": 12,
        "spark.corate.tileRows": 20,
        "spark.corate.broadcastRows": 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return new_session(spark, settings)


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling, how):
    df = make_df(shuffling, [*ROWS, (None, -1)], SCHEMA)
    lookup_df = make_df(
        shuffling, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, x int"
    )
    salted = HotKeys.of(df, "key").join(df, lookup_df, "key", how)
    assert_same_rows(salted, df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(shuffling):
    df = make_df(shuffling, ROWS, SCHEMA)
    joined = HotKeys.of(df, "key").join(df, df.groupBy("key").count(), "key")
    row_counts = Counter(to_tuples(joined.select("key", F.spark_partition_id())))
    assert max(n for (key, _), n in row_counts.items() if key == "hot") < 80


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_large_key_filter_spreads_hot_key_across_partitions(shuffling, how):
    df = make_df(shuffling, ROWS, SCHEMA)
    keys_df = df.where("key != 'k1'" if how == "semi" else "key LIKE 'k%'")
    filtered = build_key_filter(keys_df, "key")(df, how=how)
    assert_same_rows(filtered, df.join(keys_df, "key", how))
    row_counts = Counter(
        to_tuples(filtered.where("key = 'hot'").select(F.spark_partition_id()))
    )
    assert max(row_counts.values()) < 80


@pytest.mark.parametrize("width, broadcast", [("0", True), ("1", False)])
def test_size_aware_join_broadcasts_only_small_tables(
    shuffling, capsys, width, broadcast
):
    df = make_df(shuffling, ROWS, SCHEMA)
    counts = df.groupBy("key").count()
    joined = size_aware_join(df, counts, "key", width=width, frequency="count")
    joined.explain()
    plan = capsys.readouterr().out
    assert ("Broadcast" in plan, "_salt" in plan) == (broadcast, not broadcast)
    assert_same_rows(joined, df.join(counts, "key"))


def test_collect_top_rows_uses_single_task_in_final_stage(spark):
    df = spark.range(0, 1000, 1, 50).selectExpr("id % 500 AS n")
    spark.sparkContext.setJobGroup("first rows", "first rows")
    assert collect_top_rows(df, [F.desc("n")], 3) == [(499,), (499,), (498,)]
    status = spark.sparkContext.statusTracker()
    last_job = status.getJobInfo(max(status.getJobIdsForGroup("first rows")))
    assert status.getStageInfo(max(last_job.stageIds)).numTasks == 1


def test_tiles_are_bounded_and_small_side_does_not_replicate_large_side(shuffling):
    df = make_df(shuffling, ROWS, SCHEMA)
    for tiled in assign_tiles(df, df, ["key"], 20):
        assert max(Counter(to_tuples(tiled.select("key", "tile"))).values()) < 40
    _, large_side = assign_tiles(df.where("id = 0"), df, ["key"], 20)
    assert large_side.count() == len(ROWS)


@pytest.mark.parametrize("fresh_every", [1, 7])
def test_tiled_self_join_emits_each_eligible_pair_once(shuffling, fresh_every):
    members = make_df(shuffling, ROWS, SCHEMA)
    if fresh_every > 1:
        members = members.withColumn("fresh", F.col("id") % fresh_every == 0)
    expected = [
        (a, b)
        for (key, a), (other_key, b) in combinations(ROWS, 2)
        if key == other_key and 0 in (a % fresh_every, b % fresh_every)
    ]
    assert_same_rows(tiled_self_join(members, ["key"]).select("id_1", "id_2"), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_accumulate_across_range_partitions(shuffling, keys):
    df = make_df(shuffling, random.Random(1).sample(ROWS, len(ROWS)), SCHEMA)
    actual = with_preceding_aggregates(
        df, keys, ["id"], sums={"total": "id"}, minima={"lowest": "id % 17"}
    )
    expected = []
    for key, n in ROWS:
        preceding = [
            m for other_key, m in ROWS if m < n and (other_key == key or not keys)
        ]
        expected.append(
            (key, n, sum(preceding), min((m % 17 for m in preceding), default=None))
        )
    assert_same_rows(actual, expected)


def test_top_k_applies_limit_before_shuffle(shuffling, capsys):
    top_df = top_k(
        make_df(shuffling, ROWS, SCHEMA).repartition(3), ["key"], "id DESC", 2
    )
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert_same_rows(top_df.where("key = 'hot'"), [("hot", 597, 1), ("hot", 594, 2)])


def test_explode_range_handles_ranges_longer_than_one_chunk(shuffling):
    rows = [("a", 1), ("b", 12), ("c", 40)]
    expected = [(key, n, i) for key, n in rows for i in range(n)]
    assert_same_rows(
        explode_range(make_df(shuffling, rows, SCHEMA), "id", "i"), expected
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        tmp_path in file.parents
        for file in get_input_paths(materialize(session.range(3)))
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = parallel_map(materialize, [spark.range(3), spark.range(4)])
        scoped_files = [file for df in scoped_dfs for file in get_input_paths(df)]
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_retained_result_outlives_scope_and_drop_deletes_only_scratch_tables(
    spark, tmp_path
):
    with scratch_scope(spark) as retain:
        result = retain(materialize(spark.range(3)))
    result.write.parquet(str(tmp_path / "mine"))
    external_df = spark.read.parquet(str(tmp_path / "mine"))
    scratch_files = get_input_paths(result)
    drop_materialized(result, external_df)
    assert not any(file.exists() for file in scratch_files)
    assert external_df.count() == 3


def test_materialize_cleans_up_shuffle_files_and_preserves_settings(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    settings = spark.conf.getAll
    df = materialize(spark.range(1000).repartition(4, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (df.count(), spark.conf.getAll) == (1000, settings)
