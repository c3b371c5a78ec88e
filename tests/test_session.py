"""Test helpers that share a SparkSession across threads."""

import threading

import pytest

from paytally.session import new_scratch_path, scratch_tables, setting, run_in_parallel
from tests.support import Stopped


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    contexts = [setting(spark, config_key, "3") for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context, expected in zip(contexts, ["3", original_value]):
        context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == expected


def test_run_in_parallel_is_concurrent_shares_scratch_dir_and_propagates_errors(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_scratch_path(label: str) -> str:
        barrier.wait()
        if label == "stop":
            raise Stopped
        return new_scratch_path(spark, label)

    with scratch_tables(spark):
        first_path, second_path = run_in_parallel(
            spark, get_scratch_path, ["one", "other"]
        )
    assert (
        "/scratch-" in first_path
        and first_path.split("/one-")[0] == second_path.split("/other-")[0]
    )
    with pytest.raises(Stopped):
        run_in_parallel(spark, get_scratch_path, ["one", "stop"])
