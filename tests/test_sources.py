from datetime import timedelta
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from paytally.session import (
    materialize,
    materialize_as_table,
    materialize_result,
    new_scratch_path,
    get_checkpoint_dir,
)
from paytally.sources.conform import bad_values, conform
from paytally.sources.csv_files import CsvExport, read_csv, read_payer_ids, write_csv
from paytally.sources.database import Database
from paytally.sources.files import Folder
from paytally.sources.payments import PaymentSource
from tests.support import (
    parse_datetime,
    to_multiset,
    days,
    create_dataframe,
    invoice,
    get_physical_plan,
    values,
    write_tables,
)

# Synthetic edge cases: every short combination of characters that need special handling in CSV.
_SPECIAL_CHAR_STRINGS = [
    "".join(chars)
    for length in range(4)
    for chars in product('a",\\ #\n\r\0Ё', repeat=length)
]
_TEXT_CASES = [None, "null", "007", *_SPECIAL_CHAR_STRINGS]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    schema = "text string, n bigint, x double"
    df = create_dataframe(
        spark, schema, [(text, n, n / 3 or None) for n, text in enumerate(_TEXT_CASES)]
    )
    write_csv(df, str(tmp_path / "out"))
    assert values(read_csv(spark, str(tmp_path / "out"), schema)) == values(df)


def test_payer_ids_are_read_as_strings(spark, tmp_path):
    file = tmp_path / "payers.csv"
    file.write_text(
        'note,payer_id\r\n"a,\r\n""b""",007\r\n,007\r\nx, 7.0\r\ny,\r\nz,""\r\n'
    )
    assert values(read_payer_ids(spark, str(file))) == to_multiset(("007",), (" 7.0",))


@pytest.mark.parametrize("content", ["", "payer_id,note\n"])
def test_empty_payer_file_returns_no_ids(spark, tmp_path, content):
    (tmp_path / "payers.csv").write_text(content)
    assert read_payer_ids(spark, str(tmp_path / "payers.csv")).isEmpty()


def test_export_is_sorted_across_files(spark, sql_settings, tmp_path):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_df = spark.range(101).selectExpr("id * 37 % 101 AS n")
    export_dir = CsvExport(spark, str(tmp_path)).write(shuffled_df, ["n"])
    file_lines = [
        file.read_text().split()
        for file in sorted((tmp_path / export_dir).glob("*.csv"))
    ]
    assert len(file_lines) > 1 and {lines[0] for lines in file_lines} == {"n"}
    assert [int(line) for lines in file_lines for line in lines[1:]] == list(range(101))


def test_export_is_overwritten_only_on_success(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.write(spark.range(5), ["id"])
    export.write(spark.range(1), ["id"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        export.write(spark.range(3).selectExpr("1 div id AS id"), ["id"])
    assert values(export.read("id bigint")) == to_multiset((0,))


def test_source_verification_rejects_missing_columns(spark, tmp_path):
    source_dir = write_tables(tmp_path, invoice=[invoice(1)])
    file = tmp_path / "invoice.parquet"
    pq.write_table(pq.read_table(file).drop_columns(["amount"]), file)
    with pytest.raises(ValueError, match="invoice lacks the columns amount"):
        PaymentSource.from_parquet(spark, source_dir, verify=True).table("invoice")


def test_catalog_source_is_cast_to_declared_schema(spark, make_source):
    invoices = make_source(invoice=[invoice(1, payer_id="7")]).invoices
    raw_df = invoices.selectExpr(
        "* EXCEPT (payer_id)", "int(payer_id) AS PAYER_ID", "0 AS other"
    )
    raw_df.createOrReplaceGlobalTempView("invoice")
    assert values(PaymentSource.from_catalog(spark, "global_temp").invoices) == values(
        invoices
    )


def test_database_source_reads_in_parallel_and_preserves_data(spark, database, folders):
    invoices = PaymentSource.from_parquet(spark, folders["awkward"]).invoices
    database.append("payins", invoices)
    jdbc_df = PaymentSource.from_database(database, {"invoice": "payins"}).invoices
    assert jdbc_df.rdd.getNumPartitions() == database.connections
    assert jdbc_df.dtypes == invoices.dtypes
    assert values(jdbc_df) == values(invoices)


@pytest.mark.parametrize(
    "wanted", [days("2025-08-01", "2025-08-31"), days("2025-08-30")]
)
def test_date_range_read_is_partitioned_across_all_connections(
    make_source, database, wanted
):
    orders = [
        invoice(n, parse_datetime("2025-06-01") + timedelta(hours=2 * n))
        for n in range(1200)
    ]
    file_source = make_source(invoice=orders)
    database.append("invoice", file_source.invoices)
    jdbc_df = PaymentSource.from_database(database).created(
        "invoice", [wanted], "Europe/Moscow"
    )
    assert values(jdbc_df) == values(
        file_source.created("invoice", [wanted], "Europe/Moscow")
    )
    assert (
        len(values(jdbc_df.select(spark_partition_id().alias("task"))))
        == database.connections
    )


def test_lookup_of_unknown_size_is_broadcast_after_count(
    spark, make_source, database, at_scale
):
    database.append("client_list", make_source().table("client_list"))
    clients = PaymentSource.from_database(database).lookup("client_list", "id", "name")
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(5).join(clients, "id", "left")
    )


def test_lenient_source_reads_invalid_and_missing_values_as_null(spark, tmp_path):
    schema = "ID string, amount double, status_id double, created_at string, other int"
    rows = [("1.0", 2.5, 2.0, "2025-08-01T15:00:00+03:00", 0), ("x", 1e30, 2.5, " ", 0)]
    raw_df = create_dataframe(spark, schema, rows)
    raw_df.write.parquet(f"{tmp_path}/invoice.parquet")
    invoices = PaymentSource.from_parquet(spark, str(tmp_path), lenient=True).invoices
    assert values(
        invoices, "id", "amount", "status_id", "created_at", "extra"
    ) == to_multiset((1, 2.5, 2, parse_datetime("2025-08-01 12:00"), None), (None,) * 5)
    assert values(conform("invoice", invoices, lenient=True)) == values(invoices)
    assert values(bad_values("invoice", raw_df)) == to_multiset(
        ("id", "x"), ("amount", "1.0E30"), ("status_id", "2.5")
    )


def test_failed_statement_rolls_back_transaction(spark, database):
    database.append("numbers", spark.range(3))
    with pytest.raises(Py4JJavaError):
        database.execute([("DELETE FROM numbers", ()), ("DELETE FROM missing", ())])
    assert database.read_table("numbers").count() == 3


def test_repeated_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_writer = Database._writer
    duplicates = [spark.range(2)]

    def writer_with_duplicates(self, df, table):
        return original_writer(
            self, df.union(duplicates.pop()) if duplicates and df.count() else df, table
        )

    monkeypatch.setattr(Database, "_writer", writer_with_duplicates)
    database.append("numbers", spark.range(3))
    assert not duplicates
    assert values(database.read_table("numbers")) == to_multiset((0,), (1,), (2,))


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="not a table name"):
        database.read_table("numbers; DROP TABLE numbers")


def test_database_repr_omits_connection_settings(spark):
    # The URL and password are dummy values.
    database_repr = repr(
        Database(spark, "jdbc:example://host", {"password": "made-up"})
    )
    assert "host" not in database_repr and "made-up" not in database_repr


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_scratch_path(spark, "label")
    assert materialize(spark.range(3)).count() == 3


def test_materialize_result_cleans_up_only_its_intermediate_tables(spark):
    existing_df = materialize_as_table(spark.range(3))
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    names_before = set(checkpoint_dir.names())
    result_df = materialize_result(
        spark, lambda: materialize_as_table(existing_df.where("id > 0"))
    )
    assert [
        name.split("-")[0] for name in set(checkpoint_dir.names()) - names_before
    ] == ["result"]
    assert (existing_df.count(), result_df.count()) == (3, 2)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
