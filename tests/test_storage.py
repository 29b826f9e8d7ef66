"""Versioned outputs under the shared working folder."""

from tabkit import storage


def test_work_root_comes_from_the_session(spark):
    root = storage.work_root(spark)
    assert root and storage.job_path(spark, "a", "b") == f"{root}/tabkit/a/b"


def test_newest_complete_version_wins(spark):
    home = storage.fresh_folder(spark, "test", "versions")
    assert storage.latest_version(spark, home) is None
    first = storage.new_version(home)
    spark.range(3).write.parquet(first)  # leaves a _SUCCESS marker
    second = storage.new_version(home)
    spark.range(2).write.parquet(f"{second}/data")  # no marker at the version level
    assert second > first
    assert storage.latest_version(spark, home) == first
    storage.mark_committed(spark, second)
    assert storage.latest_version(spark, home) == second
