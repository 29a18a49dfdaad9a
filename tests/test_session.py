"""Session helpers: the shared scratch folder and tables written there."""

from __future__ import annotations

from notaspark.session import materialize, scratch_dir


def test_scratch_dir_is_the_checkpoint_folder(spark):
    folder = scratch_dir(spark)
    assert folder and folder.rstrip("/").endswith("checkpoints")


def test_materialized_tables_are_read_back_from_the_scratch_folder(spark):
    table = materialize(spark.range(10), "numbers")
    assert all(scratch_dir(spark) in f and "numbers-" in f for f in table.inputFiles())
    assert sorted(r.id for r in table.collect()) == list(range(10))
