"""Incremental warehouse refresh: newly delivered rows change only what depends on them.

Changes travel up the layers. New feed rows are merged into the current raw
tables; the rows that really changed there name the students, courses and days
whose summaries are built anew, and the summary rows that changed name the mart
rows. Every table ends as a full refresh over all rows would leave it.

Nothing is visible before the last step lists all new files at once, so a run
that stops part way can simply be repeated, and a run without news changes
nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.functions.columns import ts_literal
from learnmart.operators.changes import AUDIT, both_sides, change_counts, row_changes
from learnmart.operators.dedup import split_by_rules
from learnmart.plans import detail, dimensions, marts, quality, raw, summary
from learnmart.plans.refresh import ALL_TABLES, Refresh
from learnmart.sources.buckets import BucketTables
from learnmart.sources.schemas import NOT_NULL, RAW_KEYS, TEXT_LIMITS
from learnmart.sources.tables import read_table

SUMMARY_KEYS = ["dt", "province", "city", "category_name", "payment_method_desc"]
KEYS = {
    "ods_students": ["student_id"], "ods_courses": ["course_id"], "ods_orders": ["order_id"],
    "ods_learning_records": ["record_id"], "dim_date": ["date_id"], "dim_region": ["region_id"],
    "dim_course_category": ["category_id"], "dim_payment_method": ["payment_method_id"],
    "dwd_student_detail": ["student_id"], "dwd_order_detail": ["order_id"], "dwd_learning_detail": ["record_id"],
    "dws_student_summary": ["student_id"], "dws_order_summary": SUMMARY_KEYS, "dws_course_summary": ["course_id"],
    "dws_learning_summary": ["dt", "student_id", "course_id"], "dws_region_summary": ["dt", "province", "city"],
    "ads_order_daily": ["dt"], "ads_student_profile": ["student_id"], "ads_course_analysis": ["course_id"],
    "ads_learning_daily": ["dt", "student_id", "course_id"],
}
WAITING = "waiting_orders"  # orders whose number belongs to a smaller id
REGION_SUMS = ("new_student_count", "total_student_count", "active_student_count", "order_count", "paid_order_count",
               "total_gmv", "paid_gmv", "learning_student_count", "total_learning_duration")


def stored_rows(tables: BucketTables, stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``stored`` with one of the ``keys``.

    Keys are looked up first, without the rest of the rows. Where few are
    found, as with mostly new keys, no whole row has to be shuffled.
    """
    found = tables.hold(stored.select(*keys.columns).join(keys, keys.columns, "left_semi"))
    return stored.join(found, keys.columns, "left_semi").select(*stored.columns)


def version_changes(tables: BucketTables, stored: DataFrame, fresh: DataFrame, feed: str) -> DataFrame:
    """What checked feed rows change in the latest versions ``stored``."""
    key = list(RAW_KEYS[feed])
    old = tables.hold(stored_rows(tables, stored.select(*fresh.columns), fresh.select(*key).distinct()))
    return tables.hold(row_changes(old, raw.newest(old.unionByName(fresh), feed), key))


def merge_versions(tables: BucketTables, name: str, fresh: DataFrame, feed: str) -> DataFrame:
    """Merge checked feed rows into a table of latest versions; returns what changed."""
    changes = version_changes(tables, tables.read(name), fresh, feed)
    tables.merge(changes, name)
    return changes


def merge_orders(tables: BucketTables, current: str, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge checked order rows and keep one current order per number; returns the changes and the orders left out.

    An order may give up its number, take another or free one for a larger id,
    so all orders that have or had one of these numbers are decided anew. Those
    left out wait in a table of their own.
    """
    stored = tables.read(current).unionByName(tables.read(WAITING)).select(*fresh.columns)
    versions = version_changes(tables, stored, fresh, "ods_orders")
    rivals = tables.hold(stored.select("order_id", "order_no").join(both_sides(versions, "order_no"), "order_no", "left_semi")
                         .join(versions, "order_id", "left_anti").select("order_id"))
    # The few rivals are stored whole, so that the steps below read no stored table again.
    contested = tables.hold(stored.join(rivals, "order_id", "left_semi"))
    row = F.struct(*stored.columns)
    decided = versions.unionByName(contested.select("order_id", row.alias("before"), row.alias("after")))

    # Which orders were left out before is stored; only the numbers they have now are compared.
    before, after = (decided.filter(F.col(side).isNotNull()).select(f"{side}.*") for side in ("before", "after"))
    left_out = tables.read(WAITING).select("order_id")
    was, waited = before.join(left_out, "order_id", "left_anti"), before.join(left_out, "order_id", "left_semi")
    now, lost = raw.split_by_number(after, tables.hold)
    changes = tables.hold(row_changes(was, now, ["order_id"]))
    tables.merge(changes, current)
    tables.merge(tables.hold(row_changes(waited, lost.drop("reasons"), ["order_id"])), WAITING)
    return changes, lost


class IncrementalRefresh(Refresh):
    """One run over the feed rows with an update time of ``since`` or later, or none.

    The warehouse is the one an earlier incremental run left under ``root``,
    else the full refresh ``base_run`` there.
    """

    def __init__(self, spark, source_dir, root, run_id, since, base_run: str, as_of=None, run_ts=None):
        super().__init__(spark, source_dir, root, run_id, as_of, run_ts)
        self.since, self.base_run = since, base_run
        self.tables = BucketTables(spark, f"{root}/incremental")
        self.counted: dict[str, tuple[int, int, int]] = {}

    def t(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def _adopt(self) -> None:
        """Start from the full refresh's tables."""
        for name in ALL_TABLES:
            self.tables.adopt(self.store.path(name, self.base_run), self.store.read(name, self.base_run).schema, name, KEYS[name])
        rejected = self.store.read("quarantine_ods_orders", self.base_run)
        self.tables.replace(rejected.filter(F.array_contains("reasons", raw.DUPLICATE_NUMBER)).drop("reasons"), WAITING, ["order_id"])

    @staticmethod
    def _together(steps) -> list:
        with ThreadPoolExecutor(max_workers=8) as pool:
            return [f.result() for f in [pool.submit(s) for s in steps]]

    def _note(self, name: str, changes: DataFrame) -> DataFrame:
        self.counted[name] = change_counts(changes)
        return changes

    def _update(self, name: str, old: DataFrame, new: DataFrame) -> DataFrame:
        """Replace the part ``old`` of a table by ``new``; returns and counts the changes."""
        stamped = () if name.startswith(("ods", "dwd")) else AUDIT  # there these columns hold the run's time
        changes = self.tables.hold(row_changes(old, new.select(*old.columns), KEYS[name], stamped))
        self.tables.merge(changes, name)
        return self._note(name, changes)

    def _part(self, name: str, keys: DataFrame) -> DataFrame:
        return self.t(name).join(keys, keys.columns, "left_semi").select(*self.t(name).columns)

    def _load(self, feed: str) -> DataFrame:
        rows = read_table(self.spark, self.source_dir, feed)
        late = rows.filter(F.coalesce(F.col("update_time") >= ts_literal(self.since), F.lit(True)))
        good, bad = split_by_rules(self.tables.hold(late), NOT_NULL[feed], TEXT_LIMITS[feed])  # one read of the whole feed
        if feed == "ods_orders":
            changes, lost = merge_orders(self.tables, feed, good)
            bad = bad.unionByName(lost)
        else:
            changes = merge_versions(self.tables, feed, good, feed)
        self.store.write(bad, f"quarantine_{feed}", self.run_id)
        return self._note(feed, changes)

    def _detail(self, name: str, changes: DataFrame, build) -> DataFrame:
        """Details follow from their raw rows alone, so the stored table isn't searched for the old ones."""
        old, new = (build(changes.filter(F.col(side).isNotNull()).select(f"{side}.*")) for side in ("before", "after"))
        return self._update(name, old, new)

    def run(self, report=ALL_TABLES) -> DataFrame:
        """Bring all tables up to date; returns rows and changes per table."""
        if not self.tables.load():
            self._adopt()
        before = self.tables.copy()
        students, courses, orders, records = self._together(
            [lambda f=f: self._load(f) for f in ("ods_students", "ods_courses", "ods_orders", "ods_learning_records")])
        self._together([lambda n=n: self._update(n, self.t(n), self._dimension(n)) for n in ALL_TABLES if n.startswith("dim")])
        students, orders, records = self._together([
            lambda: self._detail("dwd_student_detail", students, detail.student_detail),
            lambda: self._detail("dwd_order_detail", orders, detail.order_detail),
            lambda: self._detail("dwd_learning_detail", records, detail.learning_detail)])
        self._summaries(before, students, courses, orders, records)
        self.tables.commit()
        results = self.quality_results()
        self.store.write(results, "quality_results", self.run_id)
        self.store.write(quality.suite_verdict(results), "quality_verdict", self.run_id)
        changed = self.spark.createDataFrame([(n, *self.counted[n]) for n in report],
                                             "table_name string, inserted_count bigint, updated_count bigint, deleted_count bigint")
        return self.counts(report).join(changed, "table_name")

    def _dimension(self, name: str) -> DataFrame:
        """Dimensions are bounded by their seeds and the calendar, so they are built whole."""
        seed = lambda table: read_table(self.spark, self.source_dir, table)
        return {"dim_date": lambda: dimensions.dim_date(self.spark, self.as_of, seed("holidays")),
                "dim_region": lambda: dimensions.dim_region(seed("region_places")),
                "dim_course_category": lambda: dimensions.dim_course_category(seed("category_seed"), self.run_ts),
                "dim_payment_method": lambda: dimensions.dim_payment_method(self.spark, self.t("dim_payment_method"))}[name]()

    def _summaries(self, before: BucketTables, students, courses, orders, records) -> None:
        sd, od, ld = "dwd_student_detail", "dwd_order_detail", "dwd_learning_detail"
        moved = lambda changes, *columns: changes.filter(~F.struct(*[F.col(f"before.{c}").alias(c) for c in columns]).eqNullSafe(
            F.struct(*[F.col(f"after.{c}").alias(c) for c in columns])))
        busy = self.tables.hold(both_sides(orders, "student_id").union(both_sides(records, "student_id")).distinct())
        whose = self.tables.hold(busy.union(students.select("student_id")).distinct())
        which = self.tables.hold(both_sides(orders, "course_id").union(both_sides(records, "course_id")).union(courses.select("course_id")).distinct())

        def student_rows():
            new = summary.student_summary(self._part(sd, whose), self._part(od, whose), self._part(ld, whose), summary.LEGACY, self.run_ts)
            changes = self._update("dws_student_summary", self._part("dws_student_summary", whose), new)
            # Tenure runs to the run date, so another date changes every profile.
            profiles, rows = self.t("ads_student_profile"), self.t("dws_student_summary")
            if self._same_date():
                keys = changes.select("student_id")
                profiles, rows = self._part("ads_student_profile", keys), self._part("dws_student_summary", keys)
            self._update("ads_student_profile", profiles, marts.student_profile(rows, self.as_of, self.run_ts))

        def course_rows():
            new = summary.course_summary(self._part("ods_courses", which), self._part(od, which), self._part(ld, which), summary.LEGACY, self.run_ts)
            changes = self._update("dws_course_summary", self._part("dws_course_summary", which), new)
            keys = changes.select("course_id").union(courses.select("course_id")).distinct()
            self._update("ads_course_analysis", self._part("ads_course_analysis", keys), marts.course_analysis(
                self._part("dws_course_summary", keys), self.t("ods_courses"), self.run_ts))

        def order_days():
            elsewhere = self._part(od, moved(students, "province", "city").select("student_id"))
            renamed = self._part(od, moved(courses, "category_name").select("course_id"))
            days = self.tables.hold(both_sides(orders, "order_date").union(elsewhere.select("order_date")).union(renamed.select("order_date"))
                          .filter("order_date is not null").distinct())
            dt = F.broadcast(days.withColumnRenamed("order_date", "dt"))  # bounded by the calendar
            new = summary.order_summary(self.t(od).join(F.broadcast(days), "order_date", "left_semi"), self.t(sd), self.t("ods_courses"))
            self._update("dws_order_summary", self._part("dws_order_summary", dt), new)
            self._update("ads_order_daily", self._part("ads_order_daily", dt), marts.order_daily(self._part("dws_order_summary", dt), self.run_ts))

        def learning_days():
            days = self.tables.hold(both_sides(records, "learning_date").filter("learning_date is not null"))
            dt = F.broadcast(days.withColumnRenamed("learning_date", "dt"))
            new = summary.learning_summary(self.t(ld).join(F.broadcast(days), "learning_date", "left_semi"))
            changes = self._update("dws_learning_summary", self._part("dws_learning_summary", dt), new)
            sides = [changes.filter(f"{side} is not null").select(f"{side}.*") for side in ("before", "after")]
            self._update("ads_learning_daily", *map(marts.learning_daily, sides))

        def region_days():
            # Every figure is a sum over students: take out what the changed ones gave before, add what they give now.
            who = self.tables.hold(busy.union(moved(students, "province", "city", "register_date").select("student_id")).distinct())
            part = lambda tables, name: tables.read(name).join(who, "student_id", "left_semi")
            was, now = (summary.region_summary(*(part(tables, name) for name in (sd, od, ld))) for tables in (before, self.tables))
            signed = self.tables.hold(now.unionByName(was.select("dt", "province", "city", *[(-F.col(c)).alias(c) for c in REGION_SUMS])))
            old = self._part("dws_region_summary", signed.select("dt", "province", "city").distinct())
            sums = old.unionByName(signed.select(*old.columns)).groupBy("dt", "province", "city").agg(
                *[F.coalesce(F.sum(c), F.lit(0)).cast(old.schema[c].dataType).alias(c) for c in REGION_SUMS])
            # Orders always have an amount, so a group without orders is one without revenue.
            new = sums.filter("total_student_count > 0").withColumn("total_gmv", F.when(F.col("order_count") > 0, F.col("total_gmv")))
            self._update("dws_region_summary", old, new)

        self._together([student_rows, course_rows, order_days, learning_days, region_days])

    def _same_date(self) -> bool:
        """Whether the stored calendar ended on this run's date before the run."""
        return self.counted["dim_date"] == (0, 0, 0)
