"""Every report on small marts, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from learnmart.functions import labels as L
from learnmart.plans import detail, quality, raw, reports
from learnmart.sources.tables import read_table
from tests.builders import course, courses_df, d, learning_df, order, orders_df, record, student, students_df, ts
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def days(spark):
    data = [(d("2024-01-31"), 4, 2, D(100), D(50), D("25.01"), D("0.00")), (d("2024-02-01"), 1, 0, D(10), D(0), D("10.00"), D("100.00")),
            (d("2024-02-03"), 3, 3, D(30), D(30), D("10.01"), D("0.00")), (d("2024-02-10"), 2, 1, D(8), D(4), D("4.00"), D("50.00"))]
    return spark.createDataFrame(data, "dt date, order_count bigint, paid_order_count bigint, total_gmv decimal(28,2), paid_gmv decimal(28,2), "
                                       "avg_order_amount decimal(10,2), cancel_rate decimal(5,2)")


def test_gmv_trend_and_months(days):
    assert [r[0].day for r in rows(reports.gmv_trend(days, "2024-02-10", 7))] == [10, 3]
    assert rows(reports.gmv_trend(days, "2024-02-10", 9))[2] == (d("2024-02-01"), 1, 0, D(10), D(0), D("10.00"), D("100.00"))
    assert rows(reports.monthly_gmv(days)) == [(2024, 2, 6, 4, D(48), D(34), D("8.00")), (2024, 1, 4, 2, D(100), D(50), D("25.01"))]


@pytest.fixture(scope="module")
def orders(spark):
    kinds = [(1, 1, 10), (1, 1, 5), (2, 1, 7), (9, 1, 1), (1, 2, 3), (1, 3, 3), (2, 0, 3), (None, 1, 4)]
    data = [order(n, n % 3, n % 2, paid, 0, paid, status, "01-05", payment_method=method) for n, (method, status, paid) in enumerate(kinds)]
    return detail.order_detail(raw.load_orders(orders_df(spark, data))[0])


def test_payment_mix_and_funnel(orders):
    wechat, alipay = L.PAYMENT_LABELS[1], L.PAYMENT_LABELS[2]
    want = {(wechat, 2, D(15), D("7.50"), D("40.00")), (L.UNKNOWN, 2, D(5), D("2.50"), D("40.00")), (alipay, 1, D(7), D("7.00"), D("20.00"))}
    got = rows(reports.payment_mix(orders))
    assert set(got) == want and got[-1][0] == alipay
    assert rows(reports.order_funnel(orders)) == list(zip(L.FUNNEL_METRICS, (8, 5, 1, 1), strict=True))
    assert rows(quality.null_profile(orders)) == [(8, 0, 0, 0)] and rows(quality.null_profile(orders.filter("false"))) == [(0, 0, 0, 0)]


@pytest.fixture(scope="module")
def profiles(spark):
    vip = {None: L.UNKNOWN} | L.VIP_LABELS
    data = [(1, "a", "P", "C", vip[3], 2, D(90), 2, D("50.00"), 30), (2, "b", "P", "C", vip[0], 1, D("10.01"), 1, D("0.00"), 31),
            (3, "c", "P", None, vip[0], 0, D(0), 0, D("0.00"), 0), (4, "d", None, None, vip[None], 5, D(90), 3, D("100.00"), 181),
            (5, "e", "A", "Z", vip[2], 1, D(5), 1, D("33.33"), 180), (6, "f", "A", "Z", vip[1], 1, D(5), 2, D("0.00"), 90)]
    return spark.createDataFrame(data, "student_id bigint, student_name string, province string, city string, vip_level_desc string, total_orders bigint, "
                                       "total_consumption decimal(28,2), total_courses bigint, completion_rate decimal(18,2), register_days int")


def test_student_reports(profiles):
    assert rows(reports.top_regions(profiles, 3)) == [("A", "Z", 2, D(10), D("5.00"), 3), ("P", "C", 2, D("100.01"), D("50.01"), 3),
                                                      (None, None, 1, D(90), D("90.00"), 3)]
    spend = rows(reports.vip_spend(profiles))
    assert [r[0] for r in spend] == [L.UNKNOWN, *L.VIP_REPORT_ORDER]
    assert spend[-1][1:] == (2, D("10.01"), D("5.01"), D("0.50"), D("0.00"))
    assert [r[0] for r in rows(reports.top_students(profiles, 4))] == [1, 4, 2, 5]
    assert [(r[0], r[2], r[3]) for r in rows(reports.student_lifecycle(profiles))] == [
        (1, 2, D("45.00")), (2, 2, D("7.51")), (3, 1, D("5.00")), (4, 1, D("90.00"))]


@pytest.fixture(scope="module")
def analysis(spark):
    data = [(1, "x", "k", "t", D(10), D(9), 5, 4, D(36), 4, 9, 100, 3, D("80.00"), D("4.50")), (2, "y", "k", "t", D(0), None, 5, 0, D(0), 5, 0, 0, 0, D("79.99"), None),
            (3, "z", None, "t", D(30), D(30), 7, 7, D(210), 6, 1, 5, 9, D("150.00"), D("3.00"))]
    return spark.createDataFrame(data, "course_id bigint, course_name string, category_name string, teacher_name string, price decimal(10,2), avg_price decimal(10,2), "
                                       "sales_count bigint, paid_sales_count bigint, total_revenue decimal(28,2), student_count bigint, learning_count bigint, "
                                       "total_learning_duration bigint, completed_count bigint, completion_rate decimal(18,2), avg_rating decimal(3,2)")


def test_course_reports(analysis):
    assert [r[0] for r in rows(reports.top_courses(analysis, 2))] == [3, 1]
    assert rows(reports.category_sales(analysis)) == [(None, 1, 7, D(210), D("30.00"), D("150.00"), D("3.00")), ("k", 2, 10, D(36), D("5.00"), D("80.00"), D("4.50"))]
    assert [(r[0], r[5]) for r in rows(reports.high_completion_courses(analysis))] == [(3, D("150.00")), (1, D("80.00"))]


def test_learning_reports(spark):
    data = [(d("2024-02-01"), 1, 1, 2, D("1.00"), 1), (d("2024-02-01"), 1, 2, 1, D("0.50"), 0), (d("2024-02-02"), 2, 1, 1, D("3.00"), 1),
            (d("2024-02-02"), 1, 1, 1, None, 0), (d("2024-01-01"), 3, 1, 9, D("9.00"), 9)]
    daily = spark.createDataFrame(data, "dt date, student_id bigint, course_id bigint, learning_count bigint, total_duration_hour decimal(28,2), completed_lessons bigint")
    assert rows(reports.active_learners(daily, "2024-02-10", 9, 5)) == [(1, 2, 4, D("1.50"), 1), (2, 1, 1, D("3.00"), 1)]
    assert rows(reports.learning_trend(daily, "2024-02-10", 9)) == [(d("2024-02-02"), 2, 2, D("3.00"), D("3.00")), (d("2024-02-01"), 1, 3, D("1.50"), D("0.75"))]


def test_funnel_and_cohorts(spark):
    people = [student(1, register_time=ts("2024-01-05 00:00:00")), student(2, register_time=ts("2024-01-31 00:00:00")), student(3)]
    bought = [order(1, 1, 10, 5, 0, 5, 1, "01-31"), order(2, 1, 10, 5, 0, 5, 2, "02-01"), order(3, 2, 10, 5, 0, 5, 0, "03-01"), order(4, 3, 11, 5, 0, 5, 1, "01-01")]
    learned = [record(1, 1, 10, 5, 0, 1, "02-02"), record(2, 9, 10, 5, 0, 0, "02-02")]
    od, ld = detail.order_detail(orders_df(spark, bought)), detail.learning_detail(learning_df(spark, learned))
    funnel = reports.course_funnel(courses_df(spark, [course(10), course(11, status=0), course(12)]), od, ld)
    assert {r[0]: r[3:] for r in rows(funnel)} == {10: (2, 1, 2, 1, D("50.00"), D("50.00")), 12: (0, 0, 0, 0, D(0), D(0))}
    jan = d("2024-01-01")
    assert rows(reports.cohort_retention(detail.student_detail(students_df(spark, people)), od, ld)) == [
        (jan, 0, 2, 1, D("50.00")), (jan, 1, 2, 1, D("50.00")), (jan, 2, 2, 1, D("50.00"))]


def test_row_counts_are_those_of_the_files(spark):
    got = dict(rows(quality.layer_row_counts(spark, data_dir("odd"))))
    assert len(got) == 6 and all(read_table(spark, data_dir("odd"), name).count() == n for name, n in got.items())
