"""The warehouse as one lazily built set of DataFrames over a source folder.

``Warehouse`` wires the layers together: raw feeds → current versions →
detail → summaries → marts. Nothing runs until an action; each property is
built once per instance so a report that needs two marts shares their
common plan (and Spark reuses identical exchanges within a query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from learnmart.functions.runtime import DEFAULT_AS_OF, run_timestamp
from learnmart.plans import detail, dimensions, marts, raw, summary
from learnmart.sources.tables import read_table

LEGACY, COR = summary.LEGACY, summary.CORRECTED


class Warehouse:
    """Every warehouse table of one source folder as a lazily built DataFrame.

    ``as_of`` is the run date (tenure, calendars, trailing windows) and
    ``run_ts`` the audit time stamped on summaries and marts.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None, run_ts=None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of or DEFAULT_AS_OF
        self.run_ts = run_timestamp(run_ts)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    # Raw layer: current versions and quarantines.
    @cached_property
    def _students(self):
        return raw.load_students(self.raw("ods_students"))

    @cached_property
    def _courses(self):
        return raw.load_courses(self.raw("ods_courses"))

    @cached_property
    def _orders(self):
        return raw.load_orders(self.raw("ods_orders"))

    @cached_property
    def _learning(self):
        return raw.load_learning_records(self.raw("ods_learning_records"))

    @property
    def students(self) -> DataFrame:
        return self._students[0]

    @property
    def courses(self) -> DataFrame:
        return self._courses[0]

    @property
    def orders(self) -> DataFrame:
        return self._orders[0]

    @property
    def learning(self) -> DataFrame:
        return self._learning[0]

    def _feed(self, name: str) -> tuple[DataFrame, DataFrame]:
        return {"ods_students": self._students, "ods_courses": self._courses,
                "ods_orders": self._orders, "ods_learning_records": self._learning}[name]

    def current(self, name: str) -> DataFrame:
        return self._feed(name)[0]

    def rejects(self, name: str) -> DataFrame:
        return self._feed(name)[1]

    # Dimensions.
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.as_of, self.raw("holidays"))

    @cached_property
    def dim_region(self) -> DataFrame:
        return dimensions.dim_region(self.raw("region_places"))

    @cached_property
    def dim_course_category(self) -> DataFrame:
        return dimensions.dim_course_category(self.raw("category_seed"), self.run_ts)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return dimensions.dim_payment_method(self.spark)

    # Detail layer.
    @cached_property
    def student_detail(self) -> DataFrame:
        return detail.student_detail(self.students)

    @cached_property
    def student_detail_corrected(self) -> DataFrame:
        return detail.student_detail(self.students, self.dim_region)

    @cached_property
    def order_detail(self) -> DataFrame:
        return detail.order_detail(self.orders)

    @cached_property
    def learning_detail(self) -> DataFrame:
        return detail.learning_detail(self.learning)

    # Summary layer.
    def student_summary(self, mode: str = LEGACY) -> DataFrame:
        return summary.student_summary(self.student_detail, self.order_detail,
                                       self.learning_detail, mode, self.run_ts)

    @cached_property
    def order_summary(self) -> DataFrame:
        return summary.order_summary(self.order_detail, self.student_detail, self.courses)

    def course_summary(self, mode: str = LEGACY) -> DataFrame:
        return summary.course_summary(self.courses, self.order_detail, self.learning_detail,
                                      mode, self.run_ts)

    @cached_property
    def learning_summary(self) -> DataFrame:
        return summary.learning_summary(self.learning_detail)

    def region_summary(self, mode: str = LEGACY) -> DataFrame:
        return summary.region_summary(self.student_detail, self.order_detail,
                                      self.learning_detail, mode)

    # Mart layer.
    @cached_property
    def order_daily(self) -> DataFrame:
        return marts.order_daily(self.order_summary, self.run_ts)

    def student_profile(self, mode: str = LEGACY) -> DataFrame:
        return marts.student_profile(self.student_summary(mode), self.as_of, self.run_ts, mode,
                                     self.student_detail, self.order_detail, self.learning_detail)

    def course_analysis(self, mode: str = LEGACY) -> DataFrame:
        return marts.course_analysis(self.course_summary(mode), self.courses, self.run_ts, mode,
                                     self.order_detail, self.learning_detail)

    @cached_property
    def learning_daily(self) -> DataFrame:
        return marts.learning_daily(self.learning_summary)
