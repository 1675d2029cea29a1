"""Continuous maintenance of current orders and the daily order mart.

Order versions arrive as files in a landing folder. Each micro-batch is
merged into the stored order versions with the same latest-version rule the
batch loader uses, so after the whole stream the current table equals a
full load, however late, repeated or reordered the versions came. The
current orders that changed name the days whose figures are computed anew.

A batch rewrites only the buckets it touches and commits all tables at once,
under its batch id. A batch replayed after a failure starts from the state
before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.operators.changes import both_sides, row_changes
from learnmart.operators.dedup import split_by_rules
from learnmart.plans import detail, marts, summary
from learnmart.plans.incremental import WAITING, merge_orders
from learnmart.session import checkpoint_dir
from learnmart.sources.buckets import BucketTables
from learnmart.sources.schemas import NOT_NULL, ORDERS, TEXT_LIMITS

CURRENT, REJECTS, DAILY = "current_orders", "order_rejects", "order_daily"
DAILY_COLUMNS = ("dt", "order_count", "paid_order_count", "total_gmv", "paid_gmv",
                 "total_discount", "avg_order_amount", "avg_paid_amount", "cancel_order_count",
                 "cancel_rate")
UPSERT_COLUMNS = ("order_id", "order_no", "student_id", "course_id", "order_amount",
                  "paid_amount", "order_status", "update_time")


class OrderStreamSink:
    """``foreachBatch`` target that merges order versions and refreshes the mart.

    ``students`` and ``courses`` (detail students, current courses) are the
    static sides of the mart; without them only the current table is kept.
    """

    def __init__(self, root: str, students: DataFrame | None = None,
                 courses: DataFrame | None = None, run_ts=None):
        self.root = root
        self.students = students
        self.courses = courses
        self.run_ts = run_ts
        self._last: tuple[int, BucketTables] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_id = f"{batch_id:012d}"
        # The batch committed just before is the usual start; after a restart the stored state is read.
        after_last = self._last is not None and self._last[0] == batch_id - 1
        tables = self._last[1] if after_last else BucketTables(batch.sparkSession, self.root)
        self._last = None
        if not after_last and not tables.load(before=run_id):
            nothing = batch.sparkSession.createDataFrame([], ORDERS)
            tables.replace(nothing, WAITING, ["order_id"])
            tables.replace(nothing, CURRENT, ["order_id"])
        batch = batch.persist()
        try:
            good, bad = split_by_rules(batch, NOT_NULL["ods_orders"], TEXT_LIMITS["ods_orders"])
            changes, lost = merge_orders(tables, CURRENT, good)
            bad.unionByName(lost).write.mode("overwrite").parquet(f"{self.root}/{REJECTS}/run={run_id}")
        finally:
            batch.unpersist()
        if self.students is not None:
            self._refresh_daily(tables, changes)
        tables.commit(run_id)
        self._last = (batch_id, tables)

    def _refresh_daily(self, tables: BucketTables, changes: DataFrame) -> None:
        """Compute the days anew that a changed order had or has."""
        days = F.broadcast(tables.hold(both_sides(changes, "order_time").select(F.to_date("order_time").alias("dt"))
                                  .filter("dt is not null").distinct()))  # bounded by the calendar
        orders = detail.order_detail(tables.read(CURRENT)).join(days.withColumnRenamed("dt", "order_date"), "order_date", "left_semi")
        fresh = marts.order_daily(summary.order_summary(orders, self.students, self.courses), self.run_ts).select(*DAILY_COLUMNS)
        if DAILY not in tables:
            tables.replace(fresh, DAILY, ["dt"])
        else:
            tables.merge(tables.hold(row_changes(tables.read(DAILY).join(days, "dt", "left_semi"), fresh, ["dt"])), DAILY)


def start_order_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str | None,
                       students: DataFrame | None = None, courses: DataFrame | None = None,
                       files_per_batch: int = 1, run_ts=None):
    """Consume every order file now in ``landing_dir`` and stop (``availableNow``).

    The static sides (students, courses) are persisted for the life of the
    query, so each micro-batch joins against them without recomputing them.
    """
    # Without an explicit folder, offsets and state go under the cluster's
    # shared checkpoint folder (spark.checkpoint.dir).
    checkpoint = checkpoint or f"{checkpoint_dir(spark)}/orders-stream"
    students = students.persist() if students is not None else None
    courses = courses.persist() if courses is not None else None
    statics = [d for d in (students, courses) if d is not None]
    try:
        stream = (spark.readStream.schema(ORDERS).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(landing_dir))
        sink = OrderStreamSink(root, students, courses, run_ts)
        q = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        for d in statics:
            d.unpersist()
    return q


def final_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stream-maintained table as the newest complete batch left it."""
    tables = BucketTables(spark, root)
    if not tables.load():
        raise FileNotFoundError(f"no complete batch under {root}")
    return tables.read(name)


def order_daily_from_stream(spark: SparkSession, root: str) -> DataFrame:
    return final_table(spark, root, DAILY).select(*DAILY_COLUMNS)


def current_orders_from_stream(spark: SparkSession, root: str) -> DataFrame:
    return final_table(spark, root, CURRENT).select(*UPSERT_COLUMNS)
