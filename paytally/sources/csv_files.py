"""Lossless CSV reading and writing."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paytally.operators.frames import empty_frame
from paytally.sources.files import Folder

# RFC 4180: a header, and quotes escaped by doubling.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, **_NO_TRIM_OPTIONS, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or malformed row."""
    # Spark distinguishes nulls from empty strings only if nullValue never occurs in the data.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **_NO_TRIM_OPTIONS, **strict_options
    )
    return reader.csv(path, multiLine=True, lineSep="\n")


def read_payer_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct, non-empty values of a CSV file's ``payer_id`` column as strings."""
    payers_df = spark.read.options(**_CSV_OPTIONS, **_NO_TRIM_OPTIONS).csv(
        path, multiLine=True
    )
    if not payers_df.columns:
        return empty_frame(spark, "payer_id string")
    return payers_df.select("payer_id").where(col("payer_id") != "").distinct()


class CsvExport:
    """A versioned CSV export directory.

    Each export is written to the next numbered subdirectory and becomes the current version only
    once it is complete. If an export fails, the previous version remains current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, sort_columns: Sequence[str]) -> str:
        """Write a new version, sorted ascending across files in name order, and return its path."""
        version_dir = f"{self.path}/{max(self._editions(), default=0) + 1:06d}"
        write_csv(df.orderBy(*sort_columns), version_dir)
        Folder(self.spark, version_dir).create_text("_COMPLETE", "")
        return version_dir

    def current(self) -> str:
        """Return the directory of the latest complete export."""
        for version in reversed(self._editions()):
            version_dir = f"{self.path}/{version:06d}"
            if Folder(self.spark, version_dir).has("_COMPLETE"):
                return version_dir
        raise FileNotFoundError(f"{self.path} holds no complete export")

    def read(self, schema: str) -> DataFrame:
        return read_csv(self.spark, self.current(), schema)

    def _editions(self) -> list[int]:
        return [
            int(name)
            for name in Folder(self.spark, self.path).names()
            if name.isdecimal()
        ]
