"""Client and audit jobs on small made-up tables, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from facturo.operators import audit, clients, sessions
from facturo.operators.running import in_order, running
from facturo.plans import clients as client_jobs
from tests.builders import ledger, service
from tests.compare import duck
from pyspark.sql import functions as F


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def within_one_slip(a: str, b: str) -> bool:
    """Whether one addition, replacement or swap of neighbours turns ``a`` into ``b``, by trying them all."""
    letters = set(b)
    near = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    near |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    near |= {a[:i] + a[i + 1 :] for i in range(len(a))}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in near


def test_one_slip_apart(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("ab👍c", k=rng.randint(5, 7))) for _ in range(150)})
    got = rows(clients.one_slip_apart(spark.createDataFrame([(n,) for n in names], "name string")))
    expected = sorted(((a, b) for a, b in combinations(names, 2) if within_one_slip(a, b)), key=repr)
    assert got == expected and len(got) > 50


def test_client_name_matches(spark):
    names = ["Chorale", "chorale", "chorale ", " Chôrale", "chroale", "choral", "bda", "bde", "bda ", "", " ", None, "théâtre", "theatre"]
    got = rows(clients.client_name_matches(ledger(spark, [service(i, recipient=n) for i, n in enumerate(names)])))
    same = [" chôrale", "chorale", "chorale "]
    expected = [(*sorted(pair), 0) for pair in combinations(same, 2)] + [("bda", "bda ", 0), ("theatre", "théâtre", 0)]
    expected += [(*sorted((key, other)), 1) for key in same for other in ("chroale", "choral")]
    n = {"chorale": 2}
    assert got == sorted(((a, b, slips, n.get(a, 1), n.get(b, 1)) for a, b, slips in expected), key=repr)


def test_running_balance_of_odd_rows(spark):
    """No name beside a blank one, a number on different invoices, and line numbers that come twice."""
    bill = lambda line, name, number="1", **cells: service(line, recipient=name, receipt_no=number, total_text="1", **cells)
    bills = [
        bill(1, None), bill(2, ""), bill(3, None), bill(4, "="), bill(5, ""), bill(6, "", contact=None), bill(7, "", "2"),
        bill(8, "Sam", "3"), bill(8, "Sam", "3"), bill(8, "Ida", "3"), bill(9, "Ida", "4", payment="Virement"),
    ]
    got = [(r.line, r.recipient_key, r.receipt_no, int(r.balance)) for r in clients.running_client_balance(ledger(spark, bills)).collect()]
    assert sorted(got, key=repr) == [
        (1, None, "1", 1), (2, "", "1", 1), (4, "=", "1", 1), (6, "", "1", 2), (7, "", "2", 3), (8, "ida", "3", 1), (8, "sam", "3", 1),
        (9, "ida", "4", 1),
    ]


def test_balances_move_no_whole_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(clients, "saved", lambda df: df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clients.running_client_balance(ledger(spark, [service(1, recipient="Sam", receipt_no="1")])).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [step for step in capsys.readouterr().out.split("\n\n") if ") Exchange" in step]
    assert moved and not [step for step in moved if "description#" in step]


def test_client_reach_from_stored_months(spark, small_folder, out_root):
    whole = spark.read.parquet(f"{small_folder}/order_ledger.parquet")
    early = F.coalesce(F.col("receipt_no") < "2023", F.lit(True))
    client_jobs.store_client_months(whole.where(early), out_root, "first")
    client_jobs.store_client_months(whole.where(~early), out_root, "second")
    client_jobs.store_client_months(whole.where(~early), out_root, "second")
    got = {(r.first_month, r.last_month): r.n_clients for r in client_jobs.client_reach_from(spark, out_root).collect()}
    exact = {(a, b): n for a, b, n in duck(small_folder).execute(client_jobs.EXACT_CLIENT_REACH_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())


def test_an_empty_name_is_a_client(spark):
    bills = [service(i, recipient=name, receipt_no="2024-03-0001") for i, name in enumerate(["", None, "a"])]
    assert [r.n_clients for r in clients.client_reach(clients.month_sketches(ledger(spark, bills))).collect()] == [pytest.approx(2)]


def test_archive_file_runs(spark):
    day = lambda d, us=0: dt.datetime(2024, 1, d, 0, 0, 0, us)
    files = [(1, "a", day(1)), (2, "b", day(2)), (3, "c", day(2, 1)), (3, "c", day(2, 1)), (4, "d", day(9))]
    runs = [(7, day(2)), (8, day(2)), (9, day(2, 2)), (1, day(5)), (7, day(5))]
    got = rows(audit.archive_file_runs(
        spark.createDataFrame(files, "file_id long, path string, modified_at timestamp_ntz"),
        spark.createDataFrame(runs, "run_id long, assigned_at timestamp_ntz"),
    ))
    assert got == [
        (1, "a", None, None), (2, "b", 8, day(2)), (3, "c", 8, day(2)), (3, "c", 8, day(2)), (4, "d", 7, day(5)),
    ]


@pytest.fixture
def many_ranges(spark):
    """Keeps Spark from merging the small ranges of a test."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_running_values_cross_ranges(spark, many_ranges):
    numbers = random.Random(1).sample(range(1000), 200)
    ordered = in_order(spark.createDataFrame([(n,) for n in numbers], "n long"), "n")
    summed = running(ordered, "total", F.col("n"), F.sum, lambda earlier, own: F.coalesce(earlier, F.lit(0)) + own)
    assert ordered.select("_range").distinct().count() > 1
    expected, total = [], 0
    for n in sorted(numbers):
        total += n
        expected.append((n, total))
    assert [(r.n, r.total) for r in summed.orderBy("n").collect()] == expected


def test_concurrent_sessions_cross_ranges(spark, many_ranges):
    minute = lambda m: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)
    found = [(minute(0), minute(10)), (minute(20), minute(20)), (minute(40), minute(45)), (minute(200), minute(200))]
    got = sessions.concurrent_sessions(spark.createDataFrame(found, "session_start timestamp_ntz, session_end timestamp_ntz"))
    assert rows(got) == rows(spark.createDataFrame([
        (minute(0), minute(20), 1), (minute(20), minute(50), 2), (minute(50), minute(75), 1),
        (minute(75), minute(200), 0), (minute(200), minute(230), 1),
    ], "from_ts timestamp_ntz, to_ts timestamp_ntz, n_sessions long"))
