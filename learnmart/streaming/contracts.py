"""Contract checks on raw records as they land.

Validation is stateless, so each micro-batch is judged on its own and split
into an accepted and a quarantine sink. Each batch writes its own folder
named by batch id, replacing it if the batch is replayed after a failure,
so a restart neither loses nor duplicates a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.operators.contract_rules import validate_by_id
from learnmart.plans.contracts import CONTRACTS, VERDICT_COLUMNS
from learnmart.session import checkpoint_dir
from learnmart.sources.schemas import SOURCE_RECORDS


class GateSink:
    def __init__(self, accepted_dir: str, quarantine_dir: str, contracts=None):
        self.accepted_dir = accepted_dir.rstrip("/")
        self.quarantine_dir = quarantine_dir.rstrip("/")
        self.contracts = contracts or CONTRACTS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        judged = validate_by_id(batch, self.contracts).persist()
        try:
            part = f"batch={batch_id:012d}"
            judged.filter("valid").write.mode("overwrite").parquet(f"{self.accepted_dir}/{part}")
            judged.filter(~F.col("valid")).write.mode("overwrite").parquet(
                f"{self.quarantine_dir}/{part}")
        finally:
            judged.unpersist()


def start_gate_stream(spark: SparkSession, landing_dir: str, accepted_dir: str,
                      quarantine_dir: str, checkpoint: str | None, files_per_batch: int = 1):
    """Judge every record file now in ``landing_dir`` and stop (``availableNow``)."""
    # Without an explicit folder, offsets and state go under the cluster's
    # shared checkpoint folder (spark.checkpoint.dir).
    checkpoint = checkpoint or f"{checkpoint_dir(spark)}/gate-stream"
    stream = (spark.readStream.schema(SOURCE_RECORDS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    q = (stream.writeStream.foreachBatch(GateSink(accepted_dir, quarantine_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def verdicts_from_stream(spark: SparkSession, accepted_dir: str, quarantine_dir: str) -> DataFrame:
    """Every judged record, from both sinks."""
    schema_cols = list(VERDICT_COLUMNS)
    a = spark.read.parquet(accepted_dir).select(*schema_cols)
    q = spark.read.parquet(quarantine_dir).select(*schema_cols)
    return a.unionByName(q)
