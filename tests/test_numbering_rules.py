"""Invoice numbers: the free numbers of a month and who gets which."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from facturo.operators import numbering
from facturo.operators.ranking import global_rank
from tests.builders import archive_files, ledger

PERIOD = "2001-08"


def free(spark, pdfs=(), docx=(), held=(), count=3, other=()):
    paths = [f"factures/{PERIOD}/{PERIOD}-{n:04d}.pdf" for n in pdfs]
    paths += [f"factures/{PERIOD}/{PERIOD}-{n:04d}.docx" for n in docx]
    paths += list(other)
    rows = [{"line": 3 + i, "receipt_no": no} for i, no in enumerate(held)] or [{"line": 3}]
    result = numbering.free_receipt_numbers(
        spark, ledger(spark, rows), archive_files(spark, paths), PERIOD, count
    )
    return [r["seq"] for r in result.orderBy("rank").collect()]


def test_empty_month_starts_at_one(spark):
    assert free(spark) == [1, 2, 3]


def test_above_archive_and_ledger(spark):
    held = [f"{PERIOD}-0001", f"{PERIOD}-0002"]
    assert free(spark, pdfs=[1, 2], docx=[3], held=held) == [3, 4, 5]


def test_ledger_numbers_are_skipped(spark):
    assert free(spark, held=[f"{PERIOD}-0001", f"{PERIOD}-0003"]) == [2, 4, 5]


def test_holes_below_the_archive_maximum_stay_empty(spark):
    assert free(spark, pdfs=[1, 5]) == [6, 7, 8]
    assert free(spark, pdfs=range(1, 101)) == [101, 102, 103]


def test_other_months_do_not_count(spark):
    other = ["factures/2001-07/2001-07-0009.pdf", "factures/2001-09/2001-09-0004.pdf"]
    assert free(spark, other=other, held=["2001-07-0001", "2001-09-0002"]) == [1, 2, 3]


def test_only_exact_ledger_text_takes_a_number(spark):
    held = [f"{PERIOD}-0001 ", f"{PERIOD}-00002", f"{PERIOD}-3"]
    assert free(spark, held=held) == [1, 2, 3]


def test_large_numbers_keep_every_digit(spark):
    orders = spark.createDataFrame([(i, i) for i in range(1, 4)], "line long, rank long")
    archive = archive_files(spark, [f"factures/{PERIOD}/{PERIOD}-9998.pdf"])
    led = ledger(spark, [{"line": 3}])
    got = numbering.assign_receipt_numbers(orders, led, archive, PERIOD, max_seq=None)
    assert sorted(r["receipt_no"] for r in got.collect()) == [
        f"{PERIOD}-10000", f"{PERIOD}-10001", f"{PERIOD}-9999"
    ]
    capped = numbering.assign_receipt_numbers(orders, led, archive, PERIOD, max_seq=9999)
    with pytest.raises(Exception, match="receipt number above 9999"):
        capped.collect()


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_is_consecutive_and_independent_of_partitioning(spark, partitions):
    n = 5000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), F.col("id")).repartition(7)
    ranked = global_rank(df, ["k"], num_partitions=partitions)
    got = sorted((r["k"], r["rank"]) for r in ranked.collect())
    assert got == [(k, k + 1) for k in range(n)]


def test_free_numbers_without_a_broadcastable_used_set(spark, monkeypatch):
    # Above the broadcast bound the free numbers are ranked by a global sort instead.
    monkeypatch.setattr(numbering, "BROADCAST_MAX_ROWS", -1)
    assert free(spark, pdfs=[1, 5], held=[f"{PERIOD}-0007"]) == [6, 8, 9]
    assert free(spark, held=[f"{PERIOD}-0001", f"{PERIOD}-0003"]) == [2, 4, 5]


def test_rank_in_partition_order(spark):
    from facturo.operators.ranking import rank_in_partition_order

    df = spark.range(0, 1000, numPartitions=7).where(F.col("id") % 3 != 0)
    got = [(r["id"], r["rank"]) for r in rank_in_partition_order(df).orderBy("id").collect()]
    assert got == [(v, i + 1) for i, v in enumerate(v for v in range(1000) if v % 3 != 0)]
