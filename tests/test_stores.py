from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from paytally.functions.measures import sums
from paytally.periods import DayRange, Slice
from paytally.stores import merged
from paytally.stores.layouts import SUMMARY
from paytally.stores.periodic import DatabaseStore, ParquetStore
from paytally.stores.sizing import PartitionSizing
from paytally.stores.versioned import VersionedTable
from tests.support import Stopped, to_multiset, days, create_dataframe, values


def create_summary_dataframe(spark, *labels: str, count: int = 1):
    """A summary row for each label such as ``invoice W 2025-07-28``."""
    rows = []
    for order_type, granularity, start_date in map(str.split, labels):
        period = DayRange.period(date.fromisoformat(start_date), granularity)
        key = (granularity, order_type, period.first, period.last, *["-"] * 7)
        rows.append((*key, count, 0, 0, 0.0, 0.0, 0.0, None))
    return create_dataframe(spark, SUMMARY.schema, rows)


def counts(df) -> dict[str, int]:
    label_expr = "concat_ws(' ', order_type, granularity, date_start)"
    rows = df.selectExpr(label_expr, "orders_count").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


STORED_LABELS = (
    "invoice D 2024-12-31",
    "invoice D 2025-07-31",
    "invoice D 2025-08-01",
    "invoice D 2025-08-02",
    "invoice W 2025-07-21",
    "invoice W 2025-07-28",
    "payout D 2025-08-01",
)


@pytest.fixture(params=["day", "month", "year", "database"])
def store(request, spark, tmp_path):
    if request.param == "database":
        store = DatabaseStore(request.getfixturevalue("database"), "summary", SUMMARY)
    else:
        store = ParquetStore(
            spark, str(tmp_path), SUMMARY, PartitionSizing(request.param)
        )
    store.replace(create_summary_dataframe(spark, *STORED_LABELS), SUMMARY.slices())
    return store


def test_replace_overwrites_only_target_slices_and_skips_empty_series(spark, store):
    slices = SUMMARY.slices(days("2025-07-31", "2025-08-01"), granularities=["D"])
    replaced_slices = store.replace(
        create_summary_dataframe(spark, "invoice D 2025-08-01", count=2), slices
    )
    assert [slice_.order_type for slice_ in replaced_slices] == ["invoice"]
    retained_counts = dict.fromkeys(set(STORED_LABELS) - {"invoice D 2025-07-31"}, 1)
    assert counts(store.read()) == retained_counts | {"invoice D 2025-08-01": 2}


def test_replace_skips_empty_slice_adjacent_to_populated_slice(spark, store):
    populated_slice, empty_slice = (
        Slice("invoice", "D", days(day)) for day in ("2025-08-01", "2025-08-02")
    )
    df = create_summary_dataframe(spark, "invoice D 2025-08-01", count=2)
    assert store.replace(df, [populated_slice, empty_slice]) == [populated_slice]
    assert counts(store.read()) == dict.fromkeys(STORED_LABELS, 1) | {
        "invoice D 2025-08-01": 2
    }


def test_published_view_exposes_only_latest_committed_rows(spark, tmp_path, stop_after):
    store = ParquetStore(spark, str(tmp_path), SUMMARY)
    reader_session = spark.newSession()
    store.publish_as("default.live_summary")
    assert reader_session.table("live_summary").isEmpty()
    for count in (1, 2):
        store.replace(
            create_summary_dataframe(spark, *STORED_LABELS, count=count),
            SUMMARY.slices(),
        )
    with stop_after(0), pytest.raises(Stopped):
        store.replace(
            create_summary_dataframe(spark, *STORED_LABELS, count=3), SUMMARY.slices()
        )
    assert counts(reader_session.sql("SELECT * FROM live_summary")) == dict.fromkeys(
        STORED_LABELS, 2
    )
    assert reader_session.table("live_summary").dtypes == store.read().dtypes


def test_delete_and_read_match_only_fully_contained_periods(store):
    slices = SUMMARY.slices(days("2025-07-21", "2025-08-01"), ["invoice"])
    labels_in_range = {
        "invoice D 2025-07-31",
        "invoice D 2025-08-01",
        "invoice W 2025-07-21",
    }
    assert set(counts(store.read(slices))) == labels_in_range
    for _ in range(2):
        store.delete(slices)
    assert set(counts(store.read())) == set(STORED_LABELS) - labels_in_range
    assert values(store.marks()) == to_multiset(
        ("invoice", "D", date(2025, 8, 2)),
        ("invoice", "W", date(2025, 8, 3)),
        ("payout", "D", date(2025, 8, 1)),
    )


def test_failed_write_leaves_store_unchanged(spark, store):
    df = create_summary_dataframe(spark, *STORED_LABELS, count=2).repartition(4)
    failing_df = df.selectExpr(
        "* EXCEPT (user_count)", "1 div (day(date_start) - 2) AS user_count"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.replace(failing_df, SUMMARY.slices())
    assert counts(store.read()) == dict.fromkeys(STORED_LABELS, 1)


def test_replace_preserves_reader_snapshot_and_superseded_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2))
    snapshot_df = table.read()
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (2, 5)
    assert spark.read.parquet(*table.superseded()).count() == 2


def test_concurrent_write_from_stale_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    base_version = table.version()
    table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(base_version, table.stage(spark.range(9)))
    assert table.read().count() == 1


def test_append_rejects_mismatched_partitioning(spark, tmp_path):
    def open_table(num_buckets: int) -> VersionedTable:
        partitioning = PartitionSizing(buckets=num_buckets).by_hash("id")
        return VersionedTable(spark, str(tmp_path), "id bigint", partitioning)

    open_table(2).append(spark.range(4))
    with pytest.raises(ValueError, match="is partitioned by"):
        open_table(3).append(spark.range(4))
    assert open_table(3).read().count() == 4


def test_merge_is_correct_after_batch_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_PIECES", 2)
    table = merged.MergedTable(
        VersionedTable(
            spark,
            str(tmp_path),
            "id bigint, n bigint",
            PartitionSizing("day", 2).by_hash("id"),
        ),
        lambda df: df.groupBy("id").agg(*sums("n")),
    )
    for batch_id in (0, 0, 1, 2, 2, 3):
        merge_result = table.merge(
            spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id
        )
        assert merge_result.rows.count() == batch_id + 1
    assert values(table.read()) == to_multiset((0, 4), (1, 3), (2, 2), (3, 1))
    assert len(table.table.version().pieces) <= 4


def test_detects_whether_rows_are_clustered_by_partition(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint", PartitionSizing(ids=100).by_id_range()
    )
    sorted_df = spark.range(0, 2000, numPartitions=8)
    assert table.are_gathered(sorted_df)
    assert not table.are_gathered(sorted_df.repartition(8))
