"""Tests for Parquet tables, catalog registration and incremental loads."""

import pytest

from claimlake import runtime
from claimlake.sources import catalog
from claimlake.sources.loads import KeyedTable, LoadLog
from claimlake.sources.tables import PartitionLayout, save, write_table
from tests.comparing import assert_same_rows, get_parquet_file_stats

KEY_PARTITION_LAYOUT = PartitionLayout(("key",), regroup=True)


def make_key_value_df(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(key, value)")


def test_partition_columns_preserve_type_and_position(spark, tmp_path):
    df = make_key_value_df(spark, "(true, 1)", "(false, 2)", "(NULL, 3)")
    stored_df = write_table(df, str(tmp_path), KEY_PARTITION_LAYOUT)
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, df)
    assert all(
        name.endswith(".snappy.parquet") for name in get_parquet_file_stats(tmp_path)
    )


def test_overwrite_removes_stale_partitions(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    save(make_key_value_df(spark, "(1, 'old')"), str(tmp_path), KEY_PARTITION_LAYOUT)
    assert write_table(
        make_key_value_df(spark, "(2, 'new')"), str(tmp_path), KEY_PARTITION_LAYOUT
    ).collect() == [(2, "new")]


def test_repair_registers_new_partitions_without_modifying_files(spark, tmp_path):
    database = runtime.unique_name("test")
    path = str(tmp_path / "with space")
    initial_df = make_key_value_df(spark, "(1, 'a')")
    save(initial_df, path, KEY_PARTITION_LAYOUT)
    catalog.create_database(spark, database)
    catalog.register_table(spark, database, "things", path, initial_df.schema, ["key"])
    save(
        make_key_value_df(spark, "(1, 'b')", "(2, 'c')", "(NULL, 'd')"),
        path,
        KEY_PARTITION_LAYOUT,
        mode="append",
    )
    assert spark.table(f"{database}.things").filter("key = 2").isEmpty()

    stats_before = get_parquet_file_stats(path)
    repair_report_df = catalog.repair_tables(spark, database, ["things"]).drop(
        "table_name"
    )
    expected = {("key=1", 2, False), ("key=2", 1, True), ("key=null", 1, True)}
    assert set(repair_report_df.collect()) == expected
    assert (
        catalog.repair_tables(spark, database, ["things"])
        .filter("newly_registered")
        .isEmpty()
    )
    assert get_parquet_file_stats(path) == stats_before
    with pytest.raises(ValueError, match="absent"):
        catalog.repair_tables(spark, database, ["absent"])


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    database = runtime.unique_name("test")
    df = make_key_value_df(spark, "(1, 'a')")
    catalog.create_database(spark, database)
    df.write.saveAsTable(f"{database}.owned")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(spark, database, "owned", str(tmp_path), df.schema)
    assert spark.table(f"{database}.owned").count() == 1


def test_load_log_is_idempotent_and_ignores_uncommitted_loads(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    assert log.add(7, make_key_value_df(spark, "(1, 'a')", "(1, 'a')"))
    stats_before = get_parquet_file_stats(tmp_path)
    log.add(8, make_key_value_df(spark, "(2, 'half written')"))
    (tmp_path / "load_id=8" / "_SUCCESS").unlink()
    assert log.read().collect() == [(1, "a", 7)] * 2

    assert not log.add(7, make_key_value_df(spark, "(9, 'sent again')"))
    assert log.add(8, make_key_value_df(spark, "(2, 'b')"))
    reopened_log = LoadLog(spark, str(tmp_path))
    assert sorted(reopened_log.read().collect()) == [
        (1, "a", 7),
        (1, "a", 7),
        (2, "b", 8),
    ]
    assert stats_before.items() <= get_parquet_file_stats(tmp_path).items()


def test_keyed_table_reads_are_consistent_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    updates = [{1: "a", None: "b"}, {1: "c"}, {2: "d"}, {None: "e", 2: "f"}, {3: "g"}]
    expected_states = []
    for update in updates:
        rows = (f"(int({key or 'NULL'}), '{value}')" for key, value in update.items())
        table.upsert(make_key_value_df(spark, *rows))
        expected_states.append(
            {**(expected_states[-1] if expected_states else {}), **update}
        )
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"])
    for load_id, state in enumerate(expected_states):
        assert_same_rows(
            reopened_table.read(load_id),
            [{"key": k, "value": v} for k, v in state.items()],
        )
    assert not any(
        "changes/load_id=1" in name for name in reopened_table.read().inputFiles()
    )


def test_keyed_table_ignores_replays_and_rejects_out_of_order_loads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, "(1, 'a')"), 5)
    table.upsert(make_key_value_df(spark, "(1, 'replayed')"), 5)
    with pytest.raises(ValueError, match="after load 5"):
        table.upsert(make_key_value_df(spark, "(1, 'older')"), 4)
    assert table.read().collect() == [(1, "a")]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get(
        runtime.SHARED_DIR_SETTING, None
    ) or runtime.get_shared_dir(spark)
    first_path, second_path = (
        runtime.new_scratch_path(spark, "test") for _ in range(2)
    )
    assert first_path.startswith(shared_dir)
    assert first_path != second_path


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, lambda n: 1 / n, [1, 0, 2])


def test_reregistering_updates_partitions_without_dropping_table(spark, tmp_path):
    def register_and_read(partitions):
        catalog.register_table(
            spark, database, "t", str(tmp_path), df.schema, ["key"], partitions
        )
        return sorted(row.value for row in spark.table(f"{database}.t").collect())

    database = runtime.unique_name("test")
    df = make_key_value_df(spark, "(1, 'a')", "(NULL, 'b')")
    catalog.create_database(spark, database)
    save(df, str(tmp_path), KEY_PARTITION_LAYOUT)
    assert register_and_read(["key=__HIVE_DEFAULT_PARTITION__"]) == ["b"]
    spark.sql(f"ALTER TABLE {database}.t SET TBLPROPERTIES ('mark' = 'kept')")
    assert register_and_read(["key=1"]) == ["a"]
    assert register_and_read(None) == ["a", "b"]
    save(make_key_value_df(spark, "(2, 'c')"), str(tmp_path), KEY_PARTITION_LAYOUT)
    assert register_and_read(None) == ["c"]
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {database}.t ('mark')").first().value == "kept"
    )
