"""Shared test helpers for building source data and comparing results with DuckDB."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paytally.periods import DayRange
from paytally.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

# All names, IDs and cards in the test rows are synthetic.
LOOKUPS = {
    "order_type_list": [
        {"id": 1, "system_name": "card_H2H"},
        {"id": 2, "system_name": "h2h_p2p"},
        {"id": 3, "system_name": "redirect"},
        {"id": 4, "system_name": None},
    ],
    "currency_list": [
        {"id": 1, "system_name": "USD"},
        {"id": 2, "system_name": "EUR"},
        {"id": 3, "system_name": "EUR"},
        {"id": 4, "system_name": None},
    ],
    "client_list": [{"id": 3960, "name": "Shop"}, {"id": 3949, "name": ' "Stall",\n'}],
    "engine_list": [{"id": 1, "display_name": "Gate"}, {"id": 2, "display_name": ""}],
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def get_sample_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def days(start: str, end: str | None = None) -> DayRange:
    return DayRange(date.fromisoformat(start), date.fromisoformat(end or start))


def extra(pan: str = "card-1", bank: str = "B") -> str:
    issuer = f'{{"bankName": "{bank}", "paymentSystem": "S", "country": "C"}}'
    return f'{{"binInfo": {issuer}, "cardDetails": {{"pan": "{pan}"}}}}'


def _make_order(
    id: int, created: str | datetime | None, took: float | None, fields: dict
) -> dict:
    created_at = parse_datetime(created) if isinstance(created, str) else created
    finished_at = (
        None if None in (created_at, took) else created_at + timedelta(seconds=took)
    )
    row = {"id": id, "created_at": created_at, "finished_at": finished_at, "amount": 10}
    row |= {
        "client_id": 3960,
        "currency_id": 1,
        "engine_id": 1,
        "extra": extra(),
    } | fields
    return row | {
        "amount": None if row["amount"] is None else Decimal(str(row["amount"]))
    }


def invoice(
    id: int, created="2025-08-01 12:00", took: float | None = 1, **fields
) -> dict:
    """Build a successful H2H invoice that finished ``took`` seconds after it was created."""
    defaults = {"payer_id": "p1", "status_id": 2, "order_type_id": 1}
    return _make_order(id, created, took, defaults | fields)


def make_payout_attempt(
    id: int, created="2025-08-01 12:00", took: float | None = 1, **fields
) -> dict:
    """Build a successful payout attempt for a client included in reports."""
    return _make_order(id, created, took, {"order_id": 1, "status_id": 4} | fields)


def change(
    change_id: int, op: str, row: dict, changed_at: str = "2025-09-05 00:00"
) -> dict:
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": parse_datetime(changed_at),
    } | row


def _arrow_schema(schema: str) -> pa.Schema:
    columns = [column.split() for column in schema.split(", ")]
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = _arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(SCHEMAS[name])), path)


def write_tables(
    folder: Path, without: Iterable[str] = (), **tables: Iterable[dict]
) -> str:
    """Write source tables to ``folder``. Unspecified tables get the default lookups or no rows."""
    for name in SCHEMAS.keys() - set(without):
        write_table(
            folder / f"{name}.parquet", name, tables.get(name, LOOKUPS.get(name, []))
        )
    return str(folder)


def run_duckdb_query(folder: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.execute(query)


def values(rows: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(
        tuple(row) for row in rows.select(*(columns or rows.columns)).collect()
    )


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def assert_matches_sql(rows: DataFrame, folder: str, query: str) -> None:
    """Assert that columns and rows match the DuckDB result, within floating-point tolerance."""
    result = run_duckdb_query(folder, query)
    assert rows.columns == [column[0] for column in result.description]

    def sort_key(row: tuple) -> tuple:
        float_values = [value for value in row if isinstance(value, float)]
        return [
            str(value) for value in row if not isinstance(value, float)
        ], float_values

    actual = sorted(map(tuple, rows.collect()), key=sort_key)
    expected = sorted(result.fetchall(), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row} differs from\n{expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-13, abs_tol=1e-13)
    return type(found) is type(wanted) and found == wanted


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_max_shuffle_records(rows: DataFrame) -> int:
    """Execute the DataFrame and return the record count of its largest shuffle."""
    rows.collect()
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return int(
        max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^,)]+)", plan)))
    )
