"""Streams that go on after a stop: sessions, reminders, and billing in a later month."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from facturo.settings import BillingRun
from facturo.streaming.ledger_stream import StreamBiller
from facturo.streaming.reminder_stream import ReminderStream
from facturo.streaming.session_stream import SessionStream
from tests.builders import entry, ledger, service, write_folder


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, minute)


def add_file(folder: str, table: str, name: str, columns: dict) -> None:
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{table}.parquet/{name}.parquet")


def add_events(folder: str, name: str, events: list[tuple]) -> None:
    ids, users, times = zip(*events)
    add_file(folder, "events", name, {
        "event_id": pa.array(ids, pa.int64()), "user_id": pa.array(users, pa.int64()), "ts": pa.array(times, pa.timestamp("us")),
    })


def test_sessions_are_corrected_by_late_events(spark, out_root):
    folder = tempfile.mkdtemp(prefix="facturo-test-events-")
    add_events(folder, "1", [(1, 1, at(9)), (2, 1, at(9, 50)), (2, 1, at(9, 50)), (3, 2, at(15)), (4, None, at(9)), (5, 1, None)])
    first = SessionStream(spark, folder, out_root).run_available()
    assert sorted(map(tuple, first.collect())) == [(1, at(9), at(9), 1), (1, at(9, 50), at(9, 50), 1), (2, at(15), at(15), 1)]

    # One event closes a gap, one came before, and one belongs to a session that still runs.
    add_events(folder, "2", [(6, 1, at(9, 25)), (1, 1, at(9)), (7, 2, at(15, 10))])
    stream = SessionStream(spark, folder, out_root)
    second = stream.run_available()
    assert sorted(map(tuple, second.collect())) == [(1, at(9), at(9, 50), 3), (2, at(15), at(15, 10), 2)]
    assert [r.event_id for r in stream.late_events().collect()] == [6]

    third = SessionStream(spark, folder, out_root).run_available()
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, second.collect()))


def test_one_reminder_on_its_day(spark, out_root):
    folder = write_folder([
        service(3, recipient="Sam", payment=""), service(4, recipient="sam", payment="Virement"),
        service(5, recipient="Max", payment="Virement"), service(6, recipient=None, payment="virement"),
    ], [], {})

    def assign(name: str, assigned: list[tuple]) -> None:
        runs, lines, numbers, days = zip(*assigned)
        add_file(folder, "run_assignments", name, {
            "run_id": pa.array(runs, pa.int64()), "line": pa.array(lines, pa.int64()), "receipt_no": list(numbers),
            "assigned_at": pa.array([dt.datetime(2024, 1, d, 23) for d in days], pa.timestamp("us")),
        })

    assign("1", [(1, 4, "A", 2), (1, 3, "A", 1), (1, 5, "B", 1), (1, 99, "C", 1)])
    reminder = ("A", "sam", 3, dt.date(2024, 1, 15), dt.date(2024, 1, 29))
    assert ReminderStream(spark, folder, out_root).run_day(dt.date(2024, 1, 28)).collect() == []
    assert list(map(tuple, ReminderStream(spark, folder, out_root).run_day(dt.date(2024, 1, 29)).collect())) == [reminder]

    assign("2", [(2, 3, "A", 3), (2, 6, "A", 3)])
    for day in (29, 30, 31):
        later = ReminderStream(spark, folder, out_root).run_day(dt.date(2024, 1, day)).collect()
    assert sorted(map(tuple, later), key=repr) == sorted([reminder, ("A", None, 6, dt.date(2024, 1, 17), dt.date(2024, 1, 31))], key=repr)


def test_a_later_month_never_reuses_a_number(spark, out_root):
    order = {"client_type": "Asso", "recipient": "club", "qty_a1": "1", "total_text": "4,00€"}
    folder = write_folder([], [], {"club": entry("Club", "Alex", "alex@example.org")})
    os.rename(f"{folder}/order_ledger.parquet", f"{folder}/unused.parquet")

    def add(name: str, rows: list[dict]) -> None:
        table = ledger(spark, rows).toPandas()
        add_file(folder, "order_ledger", name, {c: pa.array(table[c]) for c in table})

    add("1", [service(3, **order), service(4, receipt_no="2026-08-0001", **order)])
    StreamBiller(spark, folder, out_root, BillingRun(issue_date=dt.date(2026, 7, 6))).run_available()
    add("2", [service(5, **order), service(6, receipt_no="2026-08-0003", **order)])
    add("3", [service(7, **order)])
    billed = StreamBiller(spark, folder, out_root, BillingRun(issue_date=dt.date(2026, 8, 3))).run_available(max_files_per_trigger=1)
    numbers = {r.line: r.receipt_no for r in billed.collect()}
    assert numbers[3] == "2026-07-0001" and {numbers[5], numbers[7]} == {"2026-08-0002", "2026-08-0004"}
