"""Refreshes from a folder of trip files, and releases that readers see whole."""

from __future__ import annotations

import pytest

from farebox.__main__ import main
from farebox.plans.refresh import refresh_folder, release_warehouse
from farebox.sources import warehouse as W
from farebox.sources.codes import default_payment_types
from farebox.sources.raw import MissingColumnsError, read_raw_exports
from farebox.sources.releases import Releases
from tests.edge_rows import EDGE_ROWS, edge_text_export, edge_typed_export


def write_folder(spark, root):
    """Source a in one file, b in a folder of three, both with the row that c repeats; c has text times."""
    edge_typed_export(spark, EDGE_ROWS[:3]).coalesce(1).write.parquet(f"{root}/a.parquet")
    edge_typed_export(spark, EDGE_ROWS[2:9]).repartition(3).write.parquet(f"{root}/b")
    edge_text_export(spark, EDGE_ROWS[2:4]).write.parquet(f"{root}/c")
    edge_typed_export(spark, EDGE_ROWS).write.parquet(f"{root}/_unfinished")


def test_rows_are_credited_to_the_first_source(spark, scratch_dir):
    write_folder(spark, scratch_dir)
    got = refresh_folder(spark, scratch_dir, default_payment_types(spark), "folder_test").collect()
    assert sorted(map(tuple, got)) == [("a", 3, 0, 1, 2), ("b", 7, 2, 1, 4), ("c", 2, 0, 2, 0)]
    stored = W.table_row_counts(spark, "folder_test").collect()
    assert {r[0]: r[1] for r in stored}["taxi_trips_clean"] == 6


def test_a_folder_without_usable_files_changes_nothing(spark, scratch_dir):
    write_folder(spark, f"{scratch_dir}/good")
    labels = default_payment_types(spark)
    refresh_folder(spark, f"{scratch_dir}/good", labels, "folder_kept")
    before = W.table_row_counts(spark, "folder_kept").collect()
    spark.range(3).write.parquet(f"{scratch_dir}/other/ids")
    for folder, error in (("missing", FileNotFoundError), ("other", MissingColumnsError)):
        with pytest.raises(error):
            refresh_folder(spark, f"{scratch_dir}/{folder}", labels, "folder_kept")
    assert W.table_row_counts(spark, "folder_kept").collect() == before


def test_command_takes_any_folder(spark, scratch_dir, capsys):
    write_folder(spark, scratch_dir)
    main(["refresh", scratch_dir, "--database", "folder_command"])
    assert "added_trips" in capsys.readouterr().out
    assert spark.table("folder_command.taxi_trips_clean").count() == 6


def test_open_tables_outlive_the_next_release(spark, small_dir, scratch_dir):
    exports, labels = read_raw_exports(spark, small_dir), default_payment_types(spark)
    releases = Releases(spark, scratch_dir)
    with pytest.raises(FileNotFoundError):
        releases.tables(W.WAREHOUSE_TABLES)
    first = release_warehouse(exports[1:], labels, releases)
    opened = releases.tables(W.WAREHOUSE_TABLES)
    before = {t: df.count() for t, df in opened.items()}
    second = release_warehouse(exports, labels, releases)
    assert {t: df.count() for t, df in opened.items()} == before
    assert releases.tables((W.FACT_TABLE,))[W.FACT_TABLE].count() > before[W.FACT_TABLE]
    releases.publish(first)
    assert releases.published() == [first, second, first]
    assert releases.tables((W.FACT_TABLE,))[W.FACT_TABLE].count() == before[W.FACT_TABLE]
