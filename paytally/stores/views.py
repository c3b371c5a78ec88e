"""Spark catalog views that expose a table's current rows to any SQL reader.

A view is plain SQL that references the directories of one table version. It is refreshed after each
commit, so a failure between commit and refresh leaves it on the previous complete version.
"""

from collections.abc import Sequence

from paytally.operators.frames import empty_frame
from paytally.session import limit_listing_parallelism
from paytally.sources.files import Folder
from paytally.stores.versioned import VersionedTable


def register_view(
    table: VersionedTable, name: str, query: str = "SELECT * FROM stored"
) -> None:
    """Create or update the view ``name``, and refresh it whenever this table instance publishes.

    Args:
        query: The view's query, which refers to the table as ``stored``.
    """
    spark = table.spark

    def refresh_view() -> None:
        command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
        quoted_name = ".".join(
            f"`{part.replace('`', '``')}`" for part in name.split(".")
        )
        with limit_listing_parallelism(spark):
            spark.sql(
                f"{command} VIEW {quoted_name} AS WITH stored AS ({_table_scan_sql(table)}) {query}"
            )

    table.listeners.append(refresh_view)
    refresh_view()


def latest_records_sql(keys: Sequence[str], version: str) -> str:
    """Return a view query that selects the row with the highest ``version`` for each key."""
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {version} DESC)"
    )
    return f"SELECT * EXCEPT (turn) FROM (SELECT *, {row_number} AS turn FROM stored) WHERE turn = 1"


def _table_scan_sql(table: VersionedTable) -> str:
    columns = empty_frame(table.spark, table.schema).dtypes
    partition_dirs = [
        f"{piece.write_id}/part={piece.partition}" for piece in table.version().pieces
    ]
    if not partition_dirs:
        null_columns = ", ".join(
            f"cast(NULL AS {dtype}) AS {name}" for name, dtype in columns
        )
        return f"SELECT {null_columns} WHERE false"
    data_path = Folder(table.spark, f"{table.path}/data").absolute()
    path_glob = f"{data_path}/{{{','.join(partition_dirs)}}}".replace("`", "``")
    return f"SELECT {', '.join(name for name, _ in columns)} FROM parquet.`{path_glob}`"
