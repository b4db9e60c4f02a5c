"""Small tables built inside tests, with the same schemas as the real inputs.

All names, addresses and e-mail addresses built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import DataFrame, SparkSession

from facturo.schema import LEDGER_SCHEMA, VALUE_COLUMNS


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ledger rows from dicts; a column that is not given is ``''``."""
    full = []
    for r in rows:
        full.append(tuple([r["line"]] + [r.get(c, "") for c in VALUE_COLUMNS]))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def service(line: int, **cells) -> dict:
    """A pending, unpaid service row unless ``cells`` say otherwise."""
    row = {"line": line, "entry_type": "Prestation", "receipt_no": "", "payment": ""}
    row.update(cells)
    return row


def directory_files(spark: SparkSession, *bodies: dict) -> DataFrame:
    rows = [(i + 1, "associations_addresses.json", json.dumps(b, ensure_ascii=False)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, file_name string, body string")


def entry(name: str, first: str, mail: str, address: str = "1, rue Exemple") -> dict:
    return {"official name": name, "address": address, "tresurer first name": first, "tresurer mail": mail}


def archive_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    stamp = dt.datetime(2024, 1, 1)
    rows = [(i + 1, p, 100, stamp) for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "file_id long, path string, length long, modified_at timestamp_ntz")


def catalog_frame(spark: SparkSession) -> DataFrame:
    rows = [
        (0, "qty_a1", "Impression affiche A1", Decimal("4.00")),
        (1, "qty_a2", "Impression affiche A2", Decimal("2.00")),
        (2, "qty_a3", "Impression affiche A3", Decimal("1.00")),
        (3, "qty_sticker", "Impression sticker", Decimal("0.15")),
        (4, "qty_tshirt", "Impression t-shirt", Decimal("6.00")),
    ]
    return spark.createDataFrame(rows, "item_pos int, item_code string, designation string, unit_price decimal(18,2)")


ISSUER = {
    "legal_name": "Atelier d'impression", "short_name": "Atelier", "long_name": "L'Atelier d'impression",
    "address": "1, rue Exemple", "treasurer_1": "Alex Exemple", "treasurer_2": "Dom Exemple",
    "treasurer_phone": "00 00 00 00 00", "sender_email": "atelier@example.org", "payee": "Atelier",
    "account_number": "000", "iban": "FR00 0000", "bic": "EXAMPLEX", "payment_methods": "Virement",
    "payment_term_days": "14",
}


def write_folder(rows: list[dict], archive: list[str], directory: dict) -> str:
    """A new folder of Parquet tables: the ledger ``rows``, ``archive`` paths, one directory file."""
    folder = tempfile.mkdtemp(prefix="facturo-test-tables-")

    def put(name: str, table: pa.Table) -> None:
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))

    ledger_columns = {"line": pa.array([r["line"] for r in rows], pa.int64())}
    for c in VALUE_COLUMNS:
        ledger_columns[c] = pa.array([r.get(c, "") for r in rows], pa.string())
    put("order_ledger", pa.table(ledger_columns))
    put("directory_files", pa.table({
        "file_id": pa.array([1], pa.int64()), "file_name": ["associations_addresses.json"],
        "body": [json.dumps(directory, ensure_ascii=False)],
    }))
    put("archive_files", pa.table({
        "file_id": pa.array(range(1, len(archive) + 1), pa.int64()),
        "path": pa.array(archive, pa.string()),
        "length": pa.array([10] * len(archive), pa.int64()),
        "modified_at": pa.array([0] * len(archive), pa.timestamp("us")),
    }))
    put("price_catalog", pa.table({
        "item_pos": pa.array(range(5), pa.int32()),
        "item_code": ["qty_a1", "qty_a2", "qty_a3", "qty_sticker", "qty_tshirt"],
        "designation": ["A1", "A2", "A3", "Sticker", "T-shirt"],
        "unit_price": pa.array([Decimal("4.00"), Decimal("2.00"), Decimal("1.00"), Decimal("0.15"),
                                Decimal("6.00")], pa.decimal128(18, 2)),
    }))
    put("issuer_settings", pa.table({"setting_key": list(ISSUER), "setting_value": list(ISSUER.values())}))
    return folder

