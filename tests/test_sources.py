import json
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stampbook.plans.addresses import DOCUMENT_SCHEMA, append_address_files
from stampbook.plans.load import load
from stampbook.session import scoped_conf
from stampbook.settings import Settings, Target, WarehouseSettings, read_settings
from stampbook.sources.delimited import DelimitedSource
from stampbook.sources.documents import DocumentCollection
from stampbook.sources.lines import LINES_SCHEMA, read_lines, restore_files
from stampbook.sources.relational import RelationalSource
from stampbook.star.current import newest_addresses
from stampbook.storage.warehouse import ConnectorWarehouse
from tests.support import (
    NOON,
    collect_multiset,
    create_df,
    make_line_rows,
    collect_rows,
    get_physical_plan,
)

SALES_SCHEMA = "ID bigint, SOLD timestamp_ntz"
SALES = [
    (key, NOON) for key in [None, None, -(2**63), -5, *range(40), 7, 7, 5_000_000_000]
]
PARTITION_CASES = [
    ({"ranges": 4}, 4),
    ({"ranges": 1}, 1),
    ({"ranges": 3, "bounds": (10, 19)}, 3),
    ({"ranges": 50, "bounds": (1, 3)}, 3),
    ({"cuts": [20, 7, 7]}, 3),
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Return JDBC options for an in-memory database using Spark's bundled Derby (no server or port)."""
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    options = {"url": f"jdbc:derby:memory:{uuid4().hex};create=true"}
    ConnectorWarehouse(spark, "jdbc", options).overwrite(
        "sales", create_df(SALES_SCHEMA, SALES)
    )
    return options


@pytest.mark.parametrize(("split", "tasks"), PARTITION_CASES)
def test_partitioned_jdbc_read_returns_each_row_once(spark, database, split, tasks):
    df = RelationalSource("sales", "id", options=database, **split).read(spark)
    assert df.rdd.getNumPartitions() == tasks
    assert collect_multiset(df) == collect_multiset(SALES)


@pytest.mark.parametrize("split", [split for split, _ in PARTITION_CASES])
def test_partitioned_parquet_read_returns_each_row_once(spark, tmp_path, split):
    create_df(SALES_SCHEMA, SALES).write.parquet(path := str(tmp_path / "sales"))
    assert collect_multiset(
        RelationalSource(path, "id", format="parquet", **split).read(spark)
    ) == collect_multiset(SALES)


def test_jdbc_partitions_are_balanced_for_clustered_keys(spark, database):
    keys = [*range(3000), *range(5 * 10**9, 5 * 10**9 + 3000, 3), 2**62]
    clustered_df = create_df("ID bigint", zip(keys))
    ConnectorWarehouse(spark, "jdbc", database).overwrite("clustered", clustered_df)
    df = RelationalSource("clustered", "id", ranges=8, options=database).read(spark)
    partition_sizes = collect_multiset(df, F.spark_partition_id()).values()
    assert len(partition_sizes) == 8 and max(partition_sizes) <= 1.25 * len(keys) / 8
    assert collect_multiset(df) == collect_multiset(zip(keys))


@pytest.mark.parametrize("keys", [[], [None], [7] * 50, [2**63 - 2, 2**63 - 1] * 25])
def test_jdbc_read_handles_unsplittable_key_ranges(spark, database, keys):
    ConnectorWarehouse(spark, "jdbc", database).overwrite(
        "few", create_df("ID bigint", zip(keys))
    )
    assert collect_multiset(
        RelationalSource("few", "id", options=database).read(spark)
    ) == collect_multiset(zip(keys))


def test_target_reads_query_pushed_down_to_warehouse(spark, database, tmp_path):
    target = Target(
        table="sevens",
        statement="SELECT count(*) AS N FROM picked",
        queries={"picked": "SELECT id FROM sales WHERE id = 7"},
    )
    warehouse = WarehouseSettings(format="jdbc", options=database)
    settings = Settings(str(tmp_path), warehouse, feeds={}, targets={"SEVENS": target})
    load(spark, settings)
    assert collect_multiset(settings.read_target(spark, "SEVENS")) == collect_multiset(
        [(3,)]
    )


def test_connector_warehouse_overwrites_tables_and_runs_queries(spark, database):
    warehouse = ConnectorWarehouse(spark, "jdbc", database)
    for numbers in (range(10), range(3)):
        warehouse.overwrite("dim", create_df("N int", [(n,) for n in numbers]))
    assert collect_multiset(warehouse.read("dim")) == collect_multiset(
        [(0,), (1,), (2,)]
    )
    assert collect_multiset(
        warehouse.query("SELECT SUM(n) AS total FROM dim")
    ) == collect_multiset([(3,)])


@pytest.mark.parametrize(
    "split",
    [
        {"split_column": "id", "ranges": 3},
        {"predicates": ["id < 9", "id >= 9", "id IS NULL"]},
    ],
)
def test_warehouse_tables_and_queries_are_read_in_parallel(spark, database, split):
    warehouse = ConnectorWarehouse(
        spark, "jdbc", database, {"sales": split, "all": split}
    )
    for df in (warehouse.read("sales"), warehouse.query("SELECT * FROM sales", "all")):
        assert len(collect_multiset(df, F.spark_partition_id())) == 3
        assert collect_multiset(df) == collect_multiset(SALES)


def test_example_config_partitions_reads_and_writes_via_tempdir(spark, monkeypatch):
    conf_dir = Path(__file__).parents[1] / "conf"
    save_options = {}
    settings = read_settings(
        conf_dir / "site.example.toml",
        credentials=conf_dir / "credentials.example.toml",
        variables={"run_date": "2020-11-17"},
    )
    assert set(settings.warehouse.splits) == {
        target.table for target in settings.targets.values()
    }
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: save_options.update(options)
    )
    settings.open_warehouse(spark).overwrite("mart.regis_dim", spark.range(3))
    assert (save_options["format"], save_options["dbtable"]) == (
        "com.example.warehouse.spark",
        "mart.regis_dim",
    )
    assert save_options["tempdir"] == "s3a://example-lake/transfer/2020-11-17"
    assert {"url", "user", "password"} < set(save_options)


def test_delimited_fields_map_to_columns_by_position(spark, tmp_path):
    lines = ["x|y", " 07 |é", "", "  ", "short", "1|2|3", '"a|b"|""', "x|y", "|"]
    lines += ["#a|b", '"cut|off', "\t", " \t ", "\x01", "\x00"]
    (tmp_path / "one.csv").write_text("\r\n".join(lines), "utf-8")
    expected = [(" 07 ", "é"), ("short", None), ("1", "2"), ("a|b", None), ("x", "y")]
    expected += [(None, None), ("#a", "b"), ("cut|off", None)]
    expected += [("\t", None), (" \t ", None), ("\x01", None), ("\x00", None)]
    inferred_df = DelimitedSource(str(tmp_path)).read(spark)
    declared_df = DelimitedSource(str(tmp_path), ["a", "b"]).read(spark)
    assert (inferred_df.columns, collect_multiset(inferred_df)) == (
        ["x", "y"],
        collect_multiset(expected),
    )
    assert (declared_df.columns, collect_multiset(declared_df)) == (
        ["a", "b"],
        collect_multiset(expected),
    )


def test_large_delimited_file_is_split_and_only_header_is_skipped(spark, tmp_path):
    (tmp_path / "large.csv").write_text("x|y\n\t\n" * 2000)
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = DelimitedSource(str(tmp_path), ["a", "b"]).read(spark)
        assert collect_multiset(df) == {("x", "y"): 1999, ("\t", None): 2000}
        assert len(
            collect_multiset(df, F.spark_partition_id())
        ) > 10 and "Exchange" not in get_physical_plan(df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    expected = make_line_rows(*["x" * (n % 7) for n in range(3000)], file_name="a")
    expected += make_line_rows("é", file_name="b")
    for name in "ab":
        lines = [text for file_name, _, text in expected if file_name == name]
        (tmp_path / name).write_text("\n".join(lines) + "\n", "utf-8")
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert collect_multiset(read_lines(spark, str(tmp_path))) == collect_multiset(
            expected
        )


def test_restored_part_files_have_header_and_preserve_nonempty_lines(spark, tmp_path):
    lines = ['"a"|"b', " \\ ", "#x", "a,b\tc", "\x00", "é😀"]
    archived_df = create_df(
        LINES_SCHEMA, make_line_rows("old header", "", *lines)
    ).repartition(3)
    restore_files(archived_df, str(tmp_path), header="new|header")
    restored_df = read_lines(spark, str(tmp_path))
    assert set(
        collect_multiset(restored_df.filter(F.col("line_no") == 1), "line_text")
    ) == {("new|header",)}
    assert collect_multiset(
        restored_df.filter(F.col("line_no") > 1), "line_text"
    ) == collect_multiset(zip(lines))


def test_address_files_are_flattened_and_appended_with_store_field_names(
    spark, tmp_path
):
    # The addresses and phone numbers are synthetic test data.
    address = {"street": "1 Oak Row", "city": "Ash", "state": "North", "zip": 1}
    documents = [
        {"consumer_id": "C1", "address": address, "mobile-no": 1234567},
        {"consumer_id": "C2", "address": "unknown"},
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        "\n".join([*map(json.dumps, documents), "", '{"cut'])
    )
    collection = DocumentCollection(
        "json", str(tmp_path / "store"), DOCUMENT_SCHEMA, {"mobile-no": "mobile_no"}
    )
    for _ in range(2):
        append_address_files(spark, str(tmp_path / "in"), collection)
    expected_batch = [
        ("C1", "North", "Ash", "1 Oak Row", "1234567"),
        ("C2", *[None] * 4),
        (None,) * 5,
    ]
    assert collect_multiset(
        collection.read(spark).drop("document_id")
    ) == collect_multiset(expected_batch * 2)
    assert (
        len(
            collect_multiset(
                collection.read(spark).dropna(subset="document_id"), "document_id"
            )
        )
        == 6
    )
    assert "mobile_no" in collection.read(spark).columns
    assert "mobile-no" in spark.read.json(collection.path).columns


@pytest.mark.parametrize("newest", ["5fae0a00" + "f" * 16, "f" * 24])
def test_appended_address_becomes_latest_for_consumer(spark, tmp_path, newest):
    collection = DocumentCollection(
        "parquet", str(tmp_path), columns={"_id": "document_id"}
    )
    schema = "consumer_id string, city string"
    collection.append(
        create_df(f"document_id string, {schema}", [(newest, "C1", "Yew")])
    )
    for city in ("Elm", "Ash"):
        collection.append(create_df(schema, [("C1", city)]))
        assert collect_rows(newest_addresses(collection.read(spark), "city")) == [
            ("C1", city)
        ]
