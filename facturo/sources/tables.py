"""Where the billing tables live and how they are read.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder
(a single file or a folder of part files). Readers only declare the scan;
Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LEDGER = "order_ledger"
LEDGER_GRID = "ledger_grid"
DIRECTORY_FILES = "directory_files"
ARCHIVE_FILES = "archive_files"
RUN_ASSIGNMENTS = "run_assignments"
PRICE_CATALOG = "price_catalog"
ISSUER_SETTINGS = "issuer_settings"
EVENTS = "events"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
