"""Read from and write to a relational database over JDBC."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from paytally.functions.times import to_utc_ntz
from paytally.periods import DayRange, merge_ranges
from paytally.session import is_local, materialize

# SQL text with ? placeholders, and the values bound to them.
Statement = tuple[str, Sequence[str | date]]

_IDENTIFIER = r'(?:[A-Za-z_][A-Za-z0-9_]*|"[^"]+")'
_STAGING_ATTEMPTS = 3


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(rf"{_IDENTIFIER}(?:\.{_IDENTIFIER})*", table):
        raise ValueError(f"{table!r} is not a table name")
    return table


@dataclass(frozen=True)
class Database:
    """A JDBC client for a caller-specified database.

    Attributes:
        url: JDBC URL.
        properties: Connection properties such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names a numeric or date partition column."""
        return self._read(_validate_table_name(table), split_by)

    def read_query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Run a query in the database and read the result, partitioned as in ``read_table``."""
        return self._read(f"({query}) query_result", split_by)

    def read_days(
        self, table: str, timestamp_col: str, ranges: Sequence[DayRange], zone: str
    ) -> DataFrame:
        """Read a superset of the rows whose ``timestamp_col`` is in the date ranges in ``zone``.

        Each day is read by one query. A range with fewer days than connections is split into
        shorter intervals to use every connection. The database may interpret timestamps in its own
        time zone, so the outer bounds are padded by a day; the caller must filter out extra rows.
        """
        relation = _validate_table_name(table)
        column = self._column_name(relation, timestamp_col)
        bounds = (
            self._ends(relation, column).selectExpr("date(low)", "date(high)").first()
        )
        stored_range = (
            DayRange(*bounds).padded(1) if all(bounds) else DayRange(date.max, date.min)
        )
        read_ranges = [
            days.within(stored_range) for days in ranges if days.overlaps(stored_range)
        ]
        predicates = [
            f"\"{column}\" >= {{ts '{start}'}} AND \"{column}\" < {{ts '{end}'}}"
            for padded_range in merge_ranges(days.padded(1) for days in read_ranges)
            for start, end in pairwise(self._cuts(padded_range.padded(-1), zone))
        ]
        df = self.spark.read.jdbc(
            self.url,
            relation,
            predicates=predicates or ["1 = 0"],
            properties=self._read_options(),
        )
        return _convert_timestamps_to_utc(df.coalesce(self.connections))

    def create_table(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Create an empty table with the schema of ``df`` if it does not exist."""
        writer = self._writer(df.limit(0), table).mode("ignore")
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save()

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append ``df`` to a table, creating the table if it does not exist."""
        self.create_table(table, df)
        with self.staged(df, beside=table) as staging_table:
            self.execute([self.copy_statement(staging_table, table, df.columns)])

    @contextmanager
    def staged(
        self, df: DataFrame, beside: str, column_types: str | None = None
    ) -> Iterator[str]:
        """Write ``df`` exactly once to a temporary staging table in the same schema as ``beside``.

        Tasks commit independently, so a task that is retried after committing writes duplicates.
        A row count check detects this, and the write is retried with a new staging table.
        """
        materialized_df = materialize(df)
        expected = materialized_df.count()
        schema, dot, _ = _validate_table_name(beside).rpartition(".")
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"{schema}{dot}staging_{uuid.uuid4().hex}"
            self.create_table(staging_table, materialized_df, column_types)
            try:
                self._writer(materialized_df, staging_table).mode("append").save()
                if (
                    self.read_query(
                        f"SELECT COUNT(*) AS n FROM {staging_table}"
                    ).first()[0]
                    == expected
                ):
                    yield staging_table
                    return
            finally:
                self.execute([(f"DROP TABLE {staging_table}", ())])
        raise RuntimeError(f"could not stage exactly {expected} rows for {beside}")

    @staticmethod
    def copy_statement(
        staging_table: str, table: str, columns: Sequence[str]
    ) -> Statement:
        names = ", ".join(f'"{name}"' for name in columns)
        return (
            f"INSERT INTO {_validate_table_name(table)} ({names}) SELECT {names} FROM {staging_table}",
            (),
        )

    def execute(self, statements: Sequence[Statement]) -> None:
        """Run statements in one transaction, which is rolled back if any of them fails."""
        sql_date = getattr(self.spark._jvm, "java.sql.Date")
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for sql, params in statements:
                statement = connection.prepareStatement(sql)
                for position, value in enumerate(params, start=1):
                    if isinstance(value, date):
                        statement.setDate(position, sql_date.valueOf(value.isoformat()))
                    else:
                        statement.setString(position, value)
                statement.executeUpdate()
                statement.close()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        """Connect through Spark's connection factory so that drivers in added JARs are found."""
        jvm = self.spark._jvm
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.properties)))
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        return dialect.createConnectionFactory(options).apply(-1)

    def _cuts(self, days: DayRange, zone: str) -> list[datetime]:
        """Return evenly spaced UTC partition boundaries, with the outer two padded by a day."""
        midnight = datetime.combine(days.first, time.min, ZoneInfo(zone))
        start = midnight.astimezone(UTC).replace(tzinfo=None)
        one_day = timedelta(days=1)
        duration = days.last - days.first + one_day
        num_partitions = max(duration.days, self.connections)
        inner_bounds = [
            start + duration * i / num_partitions for i in range(1, num_partitions)
        ]
        return [start - one_day, *inner_bounds, start + duration + one_day]

    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.properties}

    def _reader(self, relation: str) -> DataFrameReader:
        reader = self.spark.read.format("jdbc")
        return reader.options(url=self.url, dbtable=relation, **self._read_options())

    def _column_name(self, relation: str, name: str) -> str:
        """Resolve a column name case-insensitively to its exact name in the database."""
        columns = self._reader(relation).load().columns
        return {column.lower(): column for column in columns}[name.lower()]

    def _ends(self, relation: str, column: str) -> DataFrame:
        bounds_sql = f'MIN("{column}") AS low, MAX("{column}") AS high'
        return self.read_query(f"SELECT {bounds_sql} FROM {relation}")

    def _read(self, relation: str, split_by: str | None) -> DataFrame:
        unpartitioned_df = self._reader(relation).load()
        if split_by is None:
            return _convert_timestamps_to_utc(unpartitioned_df)
        column = self._column_name(relation, split_by)
        low, high = self._ends(relation, column).first()
        if low is None:
            return _convert_timestamps_to_utc(unpartitioned_df)
        partitioned_reader = self._reader(relation).options(
            partitionColumn=column,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        )
        return _convert_timestamps_to_utc(partitioned_reader.load())

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        options = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.properties,
        }
        return df.write.format("jdbc").options(
            url=self.url, dbtable=_validate_table_name(table), **options
        )


def _convert_timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert ``timestamp`` columns to the UTC ``timestamp_ntz`` used throughout the library."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns({name: to_utc_ntz(col(name)) for name in timestamp_cols})


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create a temporary in-memory Derby database for testing, with no server or open port.

    The database is only visible within its own JVM, so it requires a local Spark session.
    """
    if not is_local(spark):
        raise RuntimeError(
            "an embedded database needs a local session; pass a Database instead"
        )
    # Derby would otherwise write a log file into the working directory.
    system = getattr(spark._jvm, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:paytally_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute([])
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute([])
        except Py4JJavaError as error:
            # Derby reports a successful drop as an error with this SQLSTATE.
            if error.java_exception.getSQLState() != "08006":
                raise
