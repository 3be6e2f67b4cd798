"""Writers for a run's user-facing output: CSV reports and Parquet tables of rejected rows."""

import logging

from pyspark.sql import DataFrame

from larder.sources.folders import generate_unique_name
from larder.sources.store import Store

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\ufeff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV part files to a new directory; their names sort in the row order of ``df``.

    Every part starts with a byte-order mark (BOM) and the header, since spreadsheets garble Korean
    text without a BOM. Spark has no option to write one, so it is prepended to the first column name.
    """
    first_column, *other_columns = df.columns
    df.toDF(BYTE_ORDER_MARK + first_column, *other_columns).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


class Reports:
    """Writes one run's reports under ``<work_dir>/reports/<job>/<run timestamp>/``."""

    def __init__(self, store: Store, job: str) -> None:
        self.folder = f"{store.work_dir}/reports/{job}/{generate_unique_name()}"

    def path(self, name: str) -> str:
        """Return the output path of the report ``name``."""
        return f"{self.folder}/{name}"

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a report as CSV."""
        write_csv(df, self.path(name))
        log.info("wrote %s", self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a report as Parquet and read it back as a DataFrame."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        log.info("wrote %s", self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))
