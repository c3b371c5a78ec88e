"""Copy the source tables to a Parquet data lake to take reporting load off the database."""

from collections.abc import Sequence

from paytally.functions.extra import with_extracted
from paytally.periods import require_choice
from paytally.sources.files import Folder
from paytally.sources.payments import (
    CREATED_DATE,
    EXTRACTED_MARKER,
    LOOKUP_NAMES,
    PaymentSource,
    with_created_date,
)
from paytally.sources.schemas import ORDER_TABLES, SCHEMAS

# All source tables required by the summary and the card table.
CORE_TABLES = (*ORDER_TABLES, "withdraw", *LOOKUP_NAMES)


def copy_to_lake(
    source: PaymentSource, output_dir: str, tables: Sequence[str] = CORE_TABLES
) -> PaymentSource:
    """Write the tables to a new ``output_dir`` and return a source that reads from it.

    Orders are partitioned by day, so loads and refreshes scan only the partitions they need.
    Card and issuer are extracted from the JSON once, so downstream jobs do not have to parse it.
    """
    for name in tables:
        require_choice("table", name, tuple(SCHEMAS))
    for name in tables:
        df = source.table(name)
        path = f"{output_dir}/{name}.parquet"
        if name in ORDER_TABLES:
            orders_df = with_created_date(with_extracted(df))
            orders_df.hint("rebalance", CREATED_DATE).write.partitionBy(
                CREATED_DATE
            ).parquet(path)
        else:
            df.write.parquet(path)
    Folder(source.spark, output_dir).create_text(EXTRACTED_MARKER, "")
    return PaymentSource.from_parquet(source.spark, output_dir)
