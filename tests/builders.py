"""Small raw tables built inside the tests, with every unnamed column NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from learnmart.sources import schemas as S


def rows_of(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


AUDIT = {"create_time": ts("2024-02-10 00:00:00"), "update_time": ts("2024-02-10 00:00:00")}


def student(sid, **kw):
    base = {"student_id": sid, "student_name": f"student {sid}", "province": "P", "city": "C",
            "vip_level": 0, "status": 1, **AUDIT}
    base.update(kw)
    return base


def course(cid, **kw):
    base = {"course_id": cid, "course_name": f"course {cid}", "category_name": "cat",
            "teacher_name": "t", "price": money(100), "status": 1, "rating": money(4.5), **AUDIT}
    base.update(kw)
    return base


def order(oid, sid, cid, amount, discount, paid, status, day, **kw):
    t = ts(f"2024-{day} 10:00:00") if day else None
    base = {"order_id": oid, "order_no": f"N{oid}", "student_id": sid, "course_id": cid,
            "order_amount": money(amount), "discount_amount": money(discount),
            "paid_amount": money(paid), "payment_method": 1, "order_status": status,
            "order_time": t, **AUDIT}
    base.update(kw)
    return base


def record(rid, sid, cid, minutes, progress, completed, day, **kw):
    base = {"record_id": rid, "student_id": sid, "course_id": cid, "lesson_id": 1,
            "lesson_name": "l", "learning_duration": minutes, "progress": money(progress),
            "is_completed": completed,
            "learning_time": ts(f"2024-{day} 09:00:00") if day else None, **AUDIT}
    base.update(kw)
    return base


def students_df(spark, rows):
    return rows_of(spark, S.STUDENTS, rows)


def courses_df(spark, rows):
    return rows_of(spark, S.COURSES, rows)


def orders_df(spark, rows):
    return rows_of(spark, S.ORDERS, rows)


def learning_df(spark, rows):
    return rows_of(spark, S.LEARNING, rows)
