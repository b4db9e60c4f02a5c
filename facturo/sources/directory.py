"""The association directory: a JSON object keyed by association short name.

Each value holds ``official name``, ``address``, ``tresurer first name`` and
``tresurer mail``. Fields are bound by name, so entries with fields in another
order, a missing field or an extra one still load; a missing field is null.
Keys are kept as written, case and spaces included. Each file is parsed by
the task that reads it; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facturo.schema import DIRECTORY_COLUMNS, DIRECTORY_FIELDS

ENTRY_SCHEMA = "struct<{}>".format(
    ",".join(f"`{name}`:string" for name, _ in DIRECTORY_FIELDS)
)


def parse_directory(directory_files: DataFrame) -> DataFrame:
    """One row per top-level key of each directory body.

    Columns: ``org_key`` and the four fields, taken as written. An entry that
    is no object has null fields; a body that is no JSON object fails the job.
    """
    damaged = F.raise_error(F.concat(F.lit("not a JSON object: "), F.coalesce("file_name", F.lit("directory file"))))
    raw = F.coalesce(F.from_json("body", "map<string,string>"), damaged.cast("map<string,string>"))
    entries = directory_files.select(F.explode(raw).alias("org_key", "value")).select(
        "org_key", F.from_json("value", ENTRY_SCHEMA).alias("entry")
    )
    return entries.select(
        "org_key",
        *[F.col("entry").getField(name).alias(column) for name, column in DIRECTORY_FIELDS],
    )


def directory_scan(directory_files: DataFrame) -> DataFrame:
    """The directory with ``key_clash`` set on keys that are equal once lower-cased.

    Both spellings of a clashing key are kept; only the lower-case one can
    match a ledger recipient.
    """
    parsed = parse_directory(directory_files)
    by_lower = Window.partitionBy(F.lower(F.col("org_key")))
    return parsed.withColumn("key_clash", F.count(F.lit(1)).over(by_lower) > 1).select(
        *DIRECTORY_COLUMNS, "key_clash"
    )


def duplicate_keys(directory: DataFrame) -> DataFrame:
    """Keys written more than once across the directory files."""
    return directory.groupBy("org_key").count().where(F.col("count") > 1)


def check_unique_keys(directory: DataFrame) -> None:
    """Fail when a key is written twice: its orders would be billed twice."""
    dups = [r["org_key"] for r in duplicate_keys(directory).limit(5).collect()]
    if dups:
        raise ValueError(f"association directory repeats keys: {dups}")
