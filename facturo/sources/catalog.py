"""The price catalog: five printed items tied to the ledger's quantity columns.

The catalog is a handful of rows keyed by ``item_pos`` 0 to 4, one per
quantity column. It is loaded once into a small object and its prices enter
the plan as literals, so pricing an order is a projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.schema import QUANTITY_COLUMNS


@dataclass(frozen=True)
class CatalogItem:
    item_pos: int
    item_code: str
    designation: str
    unit_price: Decimal


@dataclass(frozen=True)
class Catalog:
    """Catalog items by position; a position with no row has no price."""

    items: tuple[CatalogItem | None, ...]

    def item(self, pos: int) -> CatalogItem | None:
        return self.items[pos] if 0 <= pos < len(self.items) else None


def read_catalog(price_catalog: DataFrame) -> Catalog:
    """Load the catalog rows of the five quantity columns.

    Only positions 0 to 4 are read, so at most five rows leave the cluster;
    a position given twice is an error.
    """
    n = len(QUANTITY_COLUMNS)
    rows = (
        price_catalog.where(F.col("item_pos").between(0, n - 1))
        .groupBy("item_pos")
        .agg(F.first("item_code"), F.first("designation"), F.first(F.col("unit_price").cast("decimal(18,2)")), F.count("*"))
        .collect()
    )
    items: list[CatalogItem | None] = [None] * n
    for pos, code, designation, price, count in rows:
        if count > 1:
            raise ValueError(f"price catalog repeats item_pos {pos}")
        items[pos] = CatalogItem(pos, code, designation, price)
    return Catalog(tuple(items))
