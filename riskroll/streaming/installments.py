"""Per-applicant payment behaviour kept current while instalment payments stream in.

The stream keeps, per applicant, the running sums the batch job averages
(complete rows, clamped delays, short payments) in Spark's state store.
The sums are order-free, so rows may arrive in any order or batch size,
late or repeated, and the final table equals the batch result.  Each
micro-batch replaces the stored sums of the applicants that changed, so
the table has one row per applicant however long the stream runs; a
restart resumes from the checkpoint without losing or double-counting a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import credit
from riskroll.session import store_dir
from riskroll.sources.keyed import KeyedTable
from riskroll.sources.schemas import KEY
from riskroll.sources.tables import read_table, stream_table


def running_sums(payments: DataFrame) -> DataFrame:
    rows = credit.instalment_rows(payments)
    return rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.sum("_delay").alias("sum_delay"),
                                 F.sum("_short").alias("n_short"))


def run(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
        max_files: int | None = None) -> None:
    """Process every file available now, writing the sums of the applicants that changed, then stop."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after it was stored changes nothing.
        KeyedTable(batch.sparkSession, table_dir, KEY).upsert(batch.filter(F.col(KEY).isNotNull()), f"batch-{batch_id}")

    query = (running_sums(stream_table(spark, source_dir, "installments_payments", max_files))
             .writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()


def behaviour_table(spark: SparkSession, applicants: DataFrame, table_dir: str) -> DataFrame:
    """One row per applicant from the streamed sums; null where no complete row arrived."""
    sums = KeyedTable(spark, table_dir, KEY).read(f"{KEY} long, n_rows long, sum_delay double, n_short long")
    out = applicants.select(KEY).join(sums, KEY, "left")
    return out.select(KEY, (F.col("sum_delay") / F.col("n_rows")).alias("mean_day_of_payment_bf_deadline"),
                      (F.col("n_short") / F.col("n_rows")).alias("ratio_payment_short"))


def installment_behaviour_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Stream the instalment payments of ``data_dir`` and return the current behaviour table."""
    from riskroll.sources.store import RunStore

    # One stream (and checkpoint) per source folder: a restart resumes where it stopped.
    work_dir = work_dir or os.path.join(store_dir(spark), "streams", "installment_behaviour",
                                        RunStore.path_key(data_dir))
    checkpoint = os.path.join(work_dir, "_checkpoint")
    table_dir = os.path.join(work_dir, "table")
    run(spark, data_dir, table_dir, checkpoint, max_files)
    return behaviour_table(spark, read_table(spark, data_dir, "application_train"), table_dir)
