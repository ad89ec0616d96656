import threading

import pytest

from keyweave.session import (
    SLICE_ROWS_CONF,
    cached,
    run_concurrently,
    setting,
    get_slice_rows,
)


def test_setting_restores_or_unsets_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with setting(spark, SLICE_ROWS_CONF, 7), setting(
        spark, "spark.sql.shuffle.partitions", 3
    ):
        assert get_slice_rows(spark) == 7
    assert spark.conf.getAll == original_conf


def test_slice_rows_must_be_positive(spark):
    with setting(spark, SLICE_ROWS_CONF, 0), pytest.raises(
        ValueError, match="at least 1"
    ):
        get_slice_rows(spark)


def test_cached_unpersists_on_error(spark):
    original_conf = spark.conf.getAll
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk
    assert spark.conf.getAll == original_conf


def test_actions_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=30)
    results = []

    def fail():
        barrier.wait()
        raise KeyError

    def count():
        barrier.wait()
        results.append(spark.range(3).count())

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, count)
    assert results == [3]
