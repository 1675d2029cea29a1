"""Jobs on students over time, on courses and on incoming records, against brute force."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from learnmart.plans import courses, ingest, students
from learnmart.sources import schemas as S
from learnmart.sources.store import TableStore
from tests.builders import course, courses_df, learning_df, order, orders_df, record, rows_of, student, students_df, ts


def rate(part, whole):
    return (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)


def tuples(df):
    return {tuple(r) for r in df.collect()}


def test_history_merges_equal_versions_and_reopens_returning_values(spark):
    at = [ts(f"2024-0{m}-01 00:00:00") for m in range(1, 8)]
    version = lambda when, vip, **kw: student(1, update_time=when, vip_level=vip, age=30, **kw)
    rows = [version(at[3], 0), version(at[0], 0), version(at[1], 0, phone="1"), version(at[2], 2), version(at[2], 2), version(at[4], None),
            version(at[5], None), version(at[6], 3, student_name=None), student(2, update_time=at[1])]
    got = tuples(students.student_history(students_df(spark, rows)).select("student_id", "valid_from", "valid_to", "is_current", "vip_level"))
    assert got == {(1, at[0], at[2], False, 0), (1, at[2], at[3], False, 2), (1, at[3], at[4], False, 0), (1, at[4], None, True, None),
                   (2, at[1], None, True, 0)}


def test_orders_take_the_profile_of_their_time(spark):
    rows = [student(1, update_time=ts("2024-02-01 00:00:00"), vip_level=1), student(1, update_time=ts("2024-03-01 00:00:00"), vip_level=2)]
    orders = [order(n, s, 1, 1, 0, 1, 1, day, **kw) for n, s, day, kw in (
        (1, 1, "01-31", {}), (2, 1, "02-01", {"order_time": ts("2024-02-01 00:00:00")}), (3, 1, "03-01", {"order_time": ts("2024-03-01 00:00:00")}),
        (4, 1, None, {}), (5, 9, "02-02", {}), (6, 1, "12-31", {}))]
    got = students.orders_with_profile(orders_df(spark, orders), students.student_history(students_df(spark, rows))).collect()
    assert {r.order_id: (r.vip_level, r.profile_found) for r in got} == {
        1: (None, False), 2: (1, True), 3: (2, True), 4: (None, False), 5: (None, False), 6: (2, True)} and len(got) == 6


def test_duplicate_accounts_follow_chains_and_hubs(spark):
    # Made-up contacts: a chain of 40 accounts, 30 around one phone, and unusable values that link nothing.
    phone = lambda n: f"139{n:08d}"
    rows = [student(k, email=f" User{k // 2}@x ", phone=phone((k + 1) // 2)) for k in range(100, 140)]
    rows += [student(k, phone="138-0000 0001" if k % 2 else "13800000001") for k in range(200, 230)]
    rows += [student(k, phone="12345678901", email=e) for k, e in zip(range(300, 306), ("a@b@c", "a@b@c", "@b", "@b", "a@", None), strict=True)]
    rows += [student(400, email="ONE@y"), student(401, email="one@y"), student(402)]
    got = {r.student_id: (r.person_id, r.account_count) for r in students.duplicate_accounts(students_df(spark, rows)).collect()}
    want = {k: (100, 40) for k in range(100, 140)} | {k: (200, 30) for k in range(200, 230)} | {k: (k, 1) for k in range(300, 306)}
    assert got == want | {400: (400, 2), 401: (400, 2), 402: (402, 1)}


def test_preferences_break_ties_and_skip_what_does_not_count(spark):
    catalogue = [course(1, category_name="b"), course(2, category_name="a"), course(3, category_name=None), course(4, category_name="c", status=0)]
    at = lambda hour: {"learning_time": ts(f"2024-01-01 {hour:02d}:30:00")}
    rows = [record(1, 1, 1, 20, 0, 0, None, **at(9)), record(2, 1, 2, 20, 0, 0, None, **at(7)), record(3, 1, 3, 500, 0, 0, None, **at(7)),
            record(4, 1, 99, 500, 0, 0, None, **at(9)), record(5, 2, 4, None, 0, 0, None), record(6, 3, 3, 5, 0, 0, None, **at(23))]
    got = tuples(students.learning_preferences(students_df(spark, [student(k) for k in (1, 2, 3, 4)]), learning_df(spark, rows), courses_df(spark, catalogue)))
    assert got == {(1, "a", 20, 7), (2, "c", 0, None), (3, None, None, 23), (4, None, None, None)}


def test_sessions_wait_for_the_latest_end(spark):
    at = lambda text: {"learning_time": ts(f"2024-01-{text}:00")}
    rows = [record(1, 1, 1, 120, 0, 0, None, **at("01 23:00")), record(2, 1, 2, 5, 0, 0, None, **at("01 23:10")),
            record(3, 1, 1, None, 0, 0, None, **at("02 01:30")), record(4, 1, 1, -7, 0, 0, None, **at("02 02:01")),
            record(5, 1, 3, 60, 0, 0, None, **at("02 02:01")), record(6, 1, 1, 5, 0, 0, None), record(7, 2, 1, 1, 0, 0, None, **at("02 02:01"))]
    got = tuples(students.study_sessions(learning_df(spark, rows)))
    assert got == {(1, ts("2024-01-01 23:00:00"), ts("2024-01-02 01:30:00"), 3, 2, 125), (1, ts("2024-01-02 02:01:00"), ts("2024-01-02 03:01:00"), 2, 2, 60),
                   (2, ts("2024-01-02 02:01:00"), ts("2024-01-02 02:02:00"), 1, 1, 1)}


def _sales():
    """Made-up orders: student 0 bought everything, the others a few courses each, some twice or unpaid."""
    bought = [(0, c) for c in range(12)] + [(s, (s * k) % 13) for s in range(1, 40) for k in (1, 2, 5, 5)]
    return [order(n, s, c, 1, 0, 1, 1 if n % 7 else 0, "01-01") for n, (s, c) in enumerate(bought)]


@pytest.mark.parametrize("block", [3, 256])
def test_also_bought_equals_brute_force(spark, block):
    rows, listed = _sales(), [c for c in range(12) if c != 4]
    catalogue = courses_df(spark, [course(c, status=int(c != 4)) for c in range(12)])
    basket = defaultdict(set)
    for o in rows:
        if o["order_status"] == 1 and o["course_id"] in listed:
            basket[o["student_id"]].add(o["course_id"])
    common = Counter(p for found in basket.values() for a, b in combinations(sorted(found), 2) for p in ((a, b), (b, a)))
    assert {(a, b): n for a, b, n in tuples(courses.common_buyers(orders_df(spark, rows), catalogue, block))} == common
    buyers, want = Counter(c for found in basket.values() for c in found), set()
    for a in listed:
        ranked = sorted((b for b in listed if common[a, b]), key=lambda b: (-common[a, b], b))[:3]
        want |= {(a, b, n + 1, common[a, b], rate(common[a, b], buyers[a])) for n, b in enumerate(ranked)}
    assert tuples(courses.also_bought(orders_df(spark, rows), catalogue, 3)) == want


def test_dropoff_counts_students_once(spark):
    lessons = [(1, 1, 1), (1, 3, 0), (2, 1, 0), (2, 1, 1), (2, 2, 2), (3, 3, 1), (4, None, 1)]
    rows = [record(n, s, 10, 1, 0, done, "01-01", lesson_id=lesson) for n, (s, lesson, done) in enumerate(lessons)] + [record(99, 1, 11, 1, 0, 1, "01-01")]
    got = tuples(courses.lesson_dropoff(learning_df(spark, rows), courses_df(spark, [course(10), course(11, status=0)])))
    assert got == {(10, 1, 2, 2, 3, 0, Decimal("0.00")), (10, 2, 1, 0, 3, 1, Decimal("33.33")), (10, 3, 2, 1, 2, 2, Decimal("100.00"))}


def _payload(**kw):
    # A made-up order record.
    base = {"order_id": "0007", "order_no": "N7", "student_id": "1", "course_id": "2", "order_amount": "10.5", "paid_amount": "3"}
    return json.dumps({k: v for k, v in (base | kw).items() if v is not None})


def test_order_records_become_typed_rows(spark, scratch):
    payloads = [_payload(), _payload(order_time="2024-01-02T03:04:05+08:00", pay_time="yesterday", order_status="2", payment_method="3", extra=1),
                _payload(order_id="9" * 19), _payload(order_amount="123456789.00"), _payload(order_no="x" * 51), _payload(order_no=""),
                _payload()[:-1] + ', "order_no": "last"}']
    records = rows_of(spark, S.SOURCE_RECORDS, [{"ingest_id": n, "schema_id": "orders/v1", "payload": p} for n, p in enumerate(payloads)]
                      + [{"ingest_id": 50, "schema_id": "students/v1", "payload": _payload()}])
    rows, misfits = ingest.order_rows(records)
    got = {r.ingest_id: r for r in rows.collect()}
    assert set(got) == {0, 1, 6} and got[6].order_no == "last"
    assert tuple(got[0])[1:] == (7, "N7", 1, 2, Decimal("10.50"), Decimal("0.00"), Decimal("3.00"), None, 0, None, None)
    assert tuple(got[1])[8:] == (3, 2, ts("2024-01-02 03:04:05"), None)
    assert {r.ingest_id: r.reasons for r in misfits.collect()} == {2: ["order_id:type"], 3: ["order_amount:type"], 4: ["order_no:max_length_50"]}
    # A repeated run adds nothing, a later one only what is new.
    store = TableStore(spark, f"{scratch}/feed")
    first = store.append(rows.filter("ingest_id < 6"), "order_feed", ["ingest_id"]).count()
    assert (first, store.append(rows, "order_feed", ["ingest_id"]).count(), store.append(rows, "order_feed", ["ingest_id"]).count()) == (2, 3, 3)
