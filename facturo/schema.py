"""Names and types of the tables the billing jobs read and write.

The ledger is the print shop's order spreadsheet: one row per sheet row, every
cell kept as the text that was typed. ``line`` is the sheet row number and the
key used to write results back.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sheet headers of the fourteen ledger columns, in sheet order, with the column
# name each one takes in the ledger table.
LEDGER_HEADERS: tuple[tuple[str, str], ...] = (
    ("Date", "order_date"),
    ("Type", "entry_type"),
    ("Inté / Exté", "client_type"),
    ("Bénéficiaire", "recipient"),
    ("Contact eventuel", "contact"),
    ("Description", "description"),
    ("A1", "qty_a1"),
    ("A2", "qty_a2"),
    ("A3", "qty_a3"),
    ("Sticker", "qty_sticker"),
    ("T-shirt", "qty_tshirt"),
    ("Prix total", "total_text"),
    ("№ facture", "receipt_no"),
    ("Encaissement", "payment"),
)

HEADER_NAMES: tuple[str, ...] = tuple(h for h, _ in LEDGER_HEADERS)
VALUE_COLUMNS: tuple[str, ...] = tuple(c for _, c in LEDGER_HEADERS)
LEDGER_COLUMNS: tuple[str, ...] = ("line",) + VALUE_COLUMNS

# Quantity columns in catalog order: item_pos 0 to 4.
QUANTITY_COLUMNS: tuple[str, ...] = ("qty_a1", "qty_a2", "qty_a3", "qty_sticker", "qty_tshirt")

LEDGER_SCHEMA = T.StructType(
    [T.StructField("line", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in VALUE_COLUMNS]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType(), False),
        T.StructField("line", T.LongType(), False),
        T.StructField("cells", T.ArrayType(T.StringType(), False), False),
    ]
)

# Field names of one association in the directory file. The misspelling
# "tresurer" is part of the file format.
DIRECTORY_FIELDS: tuple[tuple[str, str], ...] = (
    ("official name", "official_name"),
    ("address", "address"),
    ("tresurer first name", "treasurer_first_name"),
    ("tresurer mail", "treasurer_email"),
)

DIRECTORY_COLUMNS: tuple[str, ...] = ("org_key",) + tuple(c for _, c in DIRECTORY_FIELDS)

ITEM_TYPE = T.StructType(
    [
        T.StructField("item_pos", T.IntegerType(), False),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("designation", T.StringType(), True),
        T.StructField("unit_price", T.DecimalType(18, 2), True),
        T.StructField("line_total", T.DecimalType(18, 2), True),
    ]
)

# Client types, written exactly as the ledger holds them, with the rank that
# orders them when a run is billed: associations, then students, then
# outside clients.
ASSOCIATION = "Asso"
STUDENT = "Inté"
OUTSIDE = "Exté"
CLIENT_TYPES: tuple[str, ...] = (ASSOCIATION, STUDENT, OUTSIDE)
TYPE_RANK: dict[str, int] = {ASSOCIATION: 0, STUDENT: 1, OUTSIDE: 2}

SERVICE = "Prestation"
