"""Score application rows as they stream in, with one published pipeline version.

The history tables and the version are fixed when the job starts: the
history is aggregated once per applicant and written to the run store,
and every micro-batch of applications is joined to it (a stream-static
left join), run through the saved pipeline and appended to the run's
predictions.  A micro-batch that is run again replaces its own rows only.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import credit
from riskroll.operators.models import prob_one
from riskroll.sources.schemas import HISTORY_TABLES, KEY
from riskroll.sources.store import RunStore
from riskroll.sources.tables import read_table, stream_table


def frozen_history(spark: SparkSession, data_dir: str, path: str, store: RunStore) -> list:
    """The history tables, aggregated and written when the stream first started.

    They are joined by a shuffle: their files are small for the number of applicants, so Spark would
    take them for small tables and collect each one on the driver to send it to all executors.
    """
    t = {n: read_table(spark, data_dir, n) for n in HISTORY_TABLES}
    blocks = credit.history_blocks(t["bureau"], t["bureau_balance"], t["previous_application"],
                                   t["pos_cash_balance"], t["installments_payments"])
    frozen = []
    for i, (block, measures) in enumerate(blocks):
        target = os.path.join(path, f"block{i}")
        if not store.exists(os.path.join(target, "_SUCCESS")):
            block.write.mode("overwrite").parquet(target)
        frozen.append((spark.read.parquet(target).hint("merge"), measures))
    return frozen


def score_applicants_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                            store_root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score every application_test file available now and return the run's streamed output."""
    store = RunStore(spark, store_root)
    config = store.config_of(run_id)
    version = config["version"]
    threshold = float(config["probability_threshold"])
    work = os.path.join(store.root, "streams", "scoring", f"{version}_{store.path_key(data_dir)}")
    pipeline = PipelineModel.load(store.pipeline_path(version))
    blocks = frozen_history(spark, data_dir, os.path.join(work, "history"), store)

    apps = stream_table(spark, data_dir, "application_test", max_files)
    features = credit.assemble(apps, blocks, with_label=False, include_ratio=False,
                               keep_application_columns=True)
    scored = pipeline.transform(features).select(KEY, prob_one().alias("prob"))
    out = scored.select(KEY, (F.col("prob") > F.lit(threshold)).cast("int").alias("pred"), "prob",
                        F.lit(version).alias("run_id"))
    origin = f"stream-{store.path_key(data_dir)}-"
    query = (out.writeStream.option("checkpointLocation", os.path.join(work, "_checkpoint"))
             .foreachBatch(lambda batch, number: store.write_predictions(batch, f"{origin}{number}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.predictions(version, origin).select(KEY, "pred", "prob", "run_id")
