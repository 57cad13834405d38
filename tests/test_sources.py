"""Tests for file I/O, stored tables and scratch storage. The garbled strings are synthetic test data."""

import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from reelspark.schemas import build_schema, texts
from reelspark.session import map_concurrently
from reelspark.sources.batches import (
    append_batch,
    safe_folder_name_col,
    safe_folder_name,
)
from reelspark.sources.csv_files import InvalidCsvError, export_csv, read_csv, write_csv
from reelspark.sources.location import Location
from reelspark.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from reelspark.sources.tables import (
    COMPACTED_CHANGES,
    CHANGES,
    FULL,
    ConcurrentWriteError,
    KeyedTable,
    Table,
)
from tests.support import assert_rows_equal, create_df, settings, to_tuples

KEY_VALUE_SCHEMA = build_schema(**texts("key", "value"))


def test_csv_round_trip_preserves_special_characters(spark, folder):
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "é🌙",
        "#",
        "\x00",
        "\ufeff",
        "null",
        "key",
    ]
    rng = random.Random(3)
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(6000)]
    rows = [("key", "value"), ("long", "x" * 300_000), *zip(values[::2], values[1::2])]
    write_csv(
        create_df(spark, KEY_VALUE_SCHEMA, [*rows, ("", None), (None, None)]),
        folder / "csv",
    )
    assert_rows_equal(read_csv(folder / "csv"), [*rows, (None, None), (None, None)])


def test_each_csv_file_is_parsed_with_its_own_header(folder, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeffimdbID,Title\r\ntt1,One\r\n".encode())
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper/b.csv.gz").write_bytes(
        gzip.compress(b"Year,title,imdb_id\n1999,Two,tt2\n")
    )
    df = read_csv(folder, ["imdb_id"]).select("imdb_id", "title", "release_year")
    assert_rows_equal(df, [("tt1", "One", None), ("tt2", "Two", "1999")])


def test_missing_line_numbers_are_assigned_in_file_order(folder, tmp_path):
    (tmp_path / "1 first.csv").write_text("key\na\nb\n")
    (tmp_path / "2 larger.csv").write_text("key\nc\nd\ne\nf\n")
    assert to_tuples(
        read_csv(folder, numbered=True).orderBy("line_no").select("key")
    ) == [(key,) for key in "abcdef"]


@pytest.mark.parametrize(
    ("content", "problem"),
    [(None, "missing"), ("", "empty"), ("other\n1\n", "lacks the column key")],
)
def test_invalid_csv_is_rejected(folder, tmp_path, content, problem):
    if content is not None:
        (tmp_path / "file.csv").write_text(content)
    with pytest.raises(InvalidCsvError, match=problem):
        read_csv(folder / "file.csv", ["key"])


def test_latest_export_is_read_and_older_exports_are_retained(spark, folder):
    first_export = export_csv(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", "old")]), folder
    )
    second_export = export_csv(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", "new"), ("b", "new")]),
        folder,
        single_file=True,
    )
    assert_rows_equal(read_csv(folder), [("a", "new"), ("b", "new")])
    assert_rows_equal(read_csv(first_export), [("a", "old")])
    assert len(second_export.children()) == 1


def test_named_batch_append_is_idempotent_and_replace_overwrites_table(spark, folder):
    table = Table(folder, KEY_VALUE_SCHEMA)
    assert_rows_equal(table.read(), [])
    for batch in ("one", "one", "two/2: déjà"):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [("a", batch)]), batch)
    assert_rows_equal(table.read(), [("a", "one"), ("a", "two/2: déjà")])
    assert_rows_equal(table.read_before("two/2: déjà"), [("a", "one")])
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("b", None)]))
    assert_rows_equal(table.read(), [("b", None)])


@pytest.mark.parametrize(
    ("other_rows", "folded_into"), [(0, FULL), (3000, COMPACTED_CHANGES)]
)
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, folder, other_rows, folded_into
):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], max_layers=3)
    rng = random.Random(4)
    expected = {
        key: rng.randbytes(16).hex() for key in [*"abcd", *map(str, range(other_rows))]
    }
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    for step in range(8):
        changes = [
            (key, str(step), rng.random() < 0.4) for key in rng.sample("abcdef", 3)
        ]
        table.merge(
            create_df(spark, "key string, value string, deleted boolean", changes)
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_rows_equal(
            table.read(), [entry for entry in expected.items() if entry[1]]
        )

    versions = [
        table.versions.latest(i + 1) for i in range(table.versions.latest().number)
    ]
    assert [version.kind for version in versions[1:] if version.kind != CHANGES] == [
        folded_into
    ] * 2
    live_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert {path.name for path in table.versions.superseded()} == {
        version.folder.name for version in versions
    } - live_dirs


def test_failed_write_leaves_the_table_readable_and_can_be_rerun(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", "old"), ("b", "old")]))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(4).select(
                lit("a").alias("key"), raise_error("stopped").alias("value")
            ),
            "update",
        )
    assert_rows_equal(table.read(), [("a", "old"), ("b", "old")])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", "new")]), "update")
    assert_rows_equal(table.read(), [("a", "new"), ("b", "old")])


def test_conflicting_concurrent_write_is_not_committed(spark, folder):
    table = Table(folder, KEY_VALUE_SCHEMA)
    with pytest.raises(ConcurrentWriteError), table.versions.new():
        table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", "faster")]))
    assert_rows_equal(table.read(), [("a", "faster")])


def test_write_checks_few_commit_markers_despite_long_history(
    spark, folder, tmp_path, monkeypatch
):
    table = Table(folder, KEY_VALUE_SCHEMA)
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", "old")]), "first")
    manifest = (tmp_path / "_commits" / f"{1:010d}").read_text()
    for version in range(2, 10_001):
        (tmp_path / "_commits" / f"{version:010d}").write_text(
            manifest if version < 10_000 else manifest[:9]
        )

    accessed_paths = []
    exists = Location.exists
    children = Location.children
    monkeypatch.setattr(
        Location, "exists", lambda path: accessed_paths.append(path) or exists(path)
    )
    monkeypatch.setattr(
        Location,
        "children",
        lambda path: accessed_paths.extend(entries := children(path)) or entries,
    )
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("b", "new")]), "second")
    assert len(accessed_paths) < 80
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("c", "replayed")]), "first")
    assert_rows_equal(table.read(), [("a", "old"), ("b", "new")])


def test_appends_are_compacted_into_few_folders(spark, folder):
    table = Table(folder, KEY_VALUE_SCHEMA, max_layers=2)
    rows = [(str(i), "v") for i in range(7)]
    for row in rows:
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [row]), row[0])
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read_before("4"), rows[:4])
    assert len(table.versions.live()) <= 3


def test_line_order_is_preserved_across_file_splits(spark, folder, tmp_path):
    (tmp_path / "long.csv").write_text("key\n" + "".join(f"{i}\n" for i in range(3000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        lines = read_csv(
            folder / "long.csv", numbered=True, multiline=False
        ).withColumn("task", spark_partition_id())
        lines = sorted(to_tuples(lines.select("line_no", "key", "task")))
    assert [key for _, key, _ in lines] == list(map(str, range(3000))) and len(
        {line[2] for line in lines}
    ) > 5


def test_arbitrary_strings_map_to_unique_safe_folder_names(spark):
    values = [
        "movies_likes",
        "promo/click",
        "promo%2Fclick",
        "..",
        "_hidden",
        "é",
        " ",
        "a*",
        "a\n",
        "x" * 500,
        "x" * 501,
    ]
    names = dict(
        to_tuples(
            create_df(spark, "value string", zip(values)).select(
                "value", safe_folder_name_col(col("value"))
            )
        )
    )
    assert names == {value: safe_folder_name(value) for value in values}
    assert names["movies_likes"] == "movies_likes" and len(set(names.values())) == len(
        values
    )
    assert all(
        len(name) < 200 and name[0] not in "_." and "/" not in name
        for name in names.values()
    )


def test_retry_completes_partial_batch_without_duplicates(spark, folder, tmp_path):
    df = create_df(
        spark, "folder string, value string", [("events/a", "1"), ("events/b", "2")]
    )
    append_batch(df.filter("value = '1'"), folder, "batch", "text")
    append_batch(df, folder, "batch", "text")
    assert_rows_equal(
        spark.read.text(folder.path, recursiveFileLookup=True), [("1",), ("2",)]
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["events"]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_files = materialize(spark.range(3), "numbers").inputFiles()
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(Location(spark, file).exists() for file in unscoped_files)
    assert scoped_files and not any(
        Location(spark, file).exists() for file in scoped_files
    )


def test_scratch_scope_cleans_up_files_from_concurrent_actions(spark):
    with scratch_scope(spark):
        files = map_concurrently(
            spark,
            lambda label: materialize(spark.range(3), label).inputFiles()[0],
            ["a", "b"],
        )
        assert all(Location(spark, file).exists() for file in files.values())
    assert not any(Location(spark, file).exists() for file in files.values())


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
