"""A three-student warehouse worked out by hand, in both modes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from learnmart.plans import detail, marts, raw, reports, summary
from tests.builders import (course, courses_df, d, learning_df, order, orders_df, record,
                            students_df, student, ts)

AS_OF = "2024-02-10"
LEGACY, COR = summary.LEGACY, summary.CORRECTED


@pytest.fixture(scope="module")
def tables(spark):
    students = students_df(spark, [
        student(1, register_time=ts("2024-01-01 08:00:00")),
        student(2, register_time=ts("2024-01-02 08:00:00")),
        student(3, register_time=ts("2024-01-03 08:00:00")),
    ])
    courses = courses_df(spark, [course(10), course(11, status=0), course(12)])
    orders = orders_df(spark, [
        order(1, 1, 10, 100, 10, 90, 1, "01-05"),
        order(2, 1, 10, 100, 0, 100, 2, "01-05"),
        order(3, 1, 11, 200, 0, 200, 1, "01-06"),
    ])
    learning = learning_df(spark, [
        record(1, 1, 10, 30, 50, 0, "01-05"),
        record(2, 1, 10, 50, 100, 1, "01-07"),
        record(3, 2, 10, 10, 100, 1, "01-07"),
    ])
    sd = detail.student_detail(raw.load_students(students)[0])
    od = detail.order_detail(raw.load_orders(orders)[0])
    ld = detail.learning_detail(raw.load_learning_records(learning)[0])
    cc = raw.load_courses(courses)[0]
    return {"sd": sd, "od": od, "ld": ld, "cc": cc}


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("mode,expect", [
    (LEGACY, (3, 4, Decimal("800.00"), Decimal("580.00"), Decimal("145.00"), 240, Decimal("3.99"), 2)),
    (COR, (3, 2, Decimal("400.00"), Decimal("290.00"), Decimal("145.00"), 80, Decimal("1.33"), 2)),
])
def test_student_summary(tables, mode, expect):
    rows = by_key(summary.student_summary(tables["sd"], tables["od"], tables["ld"], mode), "student_id")
    s1 = rows[1]
    assert (s1.total_order_count, s1.paid_order_count, s1.total_order_amount, s1.total_paid_amount,
            s1.avg_order_amount, s1.total_learning_duration, s1.total_learning_hours,
            s1.learning_days) == expect
    s3 = rows[3]
    assert (s3.total_order_count, s3.total_order_amount, s3.total_paid_amount, s3.avg_order_amount,
            s3.total_learning_duration) == (0, None, Decimal("0.00"), None, 0)


@pytest.mark.parametrize("mode,expect", [
    (LEGACY, (2, 3, Decimal("270.00"), 1, 6, 180, 4, Decimal("83.33"))),
    (COR, (2, 1, Decimal("90.00"), 1, 3, 90, 2, Decimal("83.33"))),
])
def test_course_summary(tables, mode, expect):
    rows = by_key(summary.course_summary(tables["cc"], tables["od"], tables["ld"], mode), "course_id")
    assert sorted(rows) == [10, 12]
    c = rows[10]
    assert (c.total_order_count, c.paid_order_count, c.total_revenue, c.student_count,
            c.total_learning_count, c.total_learning_duration, c.completed_count,
            c.avg_progress) == expect
    unused = rows[12]
    assert (unused.total_order_count, unused.total_revenue, unused.avg_sale_price,
            unused.first_sale_date) == (0, Decimal("0.00"), None, None)


def test_order_daily(tables):
    os_ = summary.order_summary(tables["od"], tables["sd"], tables["cc"])
    day = by_key(marts.order_daily(os_), "dt")[d("2024-01-05")]
    assert (day.order_count, day.paid_order_count, day.total_gmv, day.paid_gmv,
            day.cancel_rate) == (2, 1, Decimal("200.00"), Decimal("90.00"), Decimal("50.00"))


@pytest.mark.parametrize("mode,days,rates", [
    (LEGACY, [36, 0, 0], [Decimal("50.00"), Decimal("0.00"), Decimal("0.00")]),
    (COR, [40, 39, 38], [Decimal("50.00"), Decimal("0.00"), Decimal("0.00")]),
])
def test_student_profile(tables, mode, days, rates):
    ss = summary.student_summary(tables["sd"], tables["od"], tables["ld"], mode)
    prof = by_key(marts.student_profile(ss, AS_OF, None, mode, tables["sd"], tables["od"],
                                        tables["ld"]), "student_id")
    assert [prof[i].register_days for i in (1, 2, 3)] == days
    assert [prof[i].completion_rate for i in (1, 2, 3)] == rates


@pytest.mark.parametrize("mode,rate,score", [
    (LEGACY, Decimal("400.00"), Decimal("217.00")),
    (COR, Decimal("100.00"), Decimal("97.00")),
])
def test_course_analysis_and_score(tables, mode, rate, score):
    cs = summary.course_summary(tables["cc"], tables["od"], tables["ld"], mode)
    ca = marts.course_analysis(cs, tables["cc"], None, mode, tables["od"], tables["ld"])
    assert by_key(ca, "course_id")[10].completion_rate == rate
    top = reports.course_quality_score(ca).collect()
    assert top[0].course_id == 10 and top[0].score == score


def test_region_summary_legacy(tables):
    rows = by_key(summary.region_summary(tables["sd"], tables["od"], tables["ld"], LEGACY), "dt")
    got = {k.isoformat()[5:]: (r.new_student_count, r.total_student_count, r.active_student_count,
                               r.order_count, r.paid_order_count, r.total_gmv, r.paid_gmv,
                               r.total_learning_duration) for k, r in rows.items()}
    assert got == {
        "01-03": (1, 1, 0, 0, 0, None, Decimal("0.00"), 0),
        "01-05": (0, 1, 1, 2, 2, Decimal("400.00"), Decimal("180.00"), 160),
        "01-06": (0, 1, 0, 1, 2, Decimal("400.00"), Decimal("400.00"), 80),
        "01-07": (0, 1, 1, 0, 0, None, Decimal("0.00"), 10),
    }


def test_region_summary_corrected(tables):
    rows = by_key(summary.region_summary(tables["sd"], tables["od"], tables["ld"], COR), "dt")
    got = {k.isoformat()[5:]: (r.new_student_count, r.total_student_count, r.active_student_count,
                               r.order_count, r.paid_order_count, r.total_gmv, r.paid_gmv,
                               r.learning_student_count, r.total_learning_duration)
           for k, r in rows.items()}
    assert got == {
        "01-01": (1, 1, 0, 0, 0, Decimal("0.00"), Decimal("0.00"), 0, 0),
        "01-02": (1, 2, 0, 0, 0, Decimal("0.00"), Decimal("0.00"), 0, 0),
        "01-03": (1, 3, 0, 0, 0, Decimal("0.00"), Decimal("0.00"), 0, 0),
        "01-05": (0, 3, 1, 2, 1, Decimal("200.00"), Decimal("90.00"), 1, 30),
        "01-06": (0, 3, 1, 1, 1, Decimal("200.00"), Decimal("200.00"), 0, 0),
        "01-07": (0, 3, 2, 0, 0, Decimal("0.00"), Decimal("0.00"), 2, 60),
    }


def test_undated_and_orphan_orders(spark, tables):
    orders = orders_df(spark, [
        order(1, 1, 10, 100, 0, 100, 1, "01-05"),
        order(2, 1, 10, 100, 0, 100, 1, None),
        order(3, 99, 10, 50, 0, 50, 1, "01-05"),
    ])
    od = detail.order_detail(raw.load_orders(orders)[0])
    rows = summary.order_summary(od, tables["sd"], tables["cc"]).collect()
    assert sum(r.order_count for r in rows) == 2
    assert {(r.province, r.order_count) for r in rows} == {("P", 1), (None, 1)}
