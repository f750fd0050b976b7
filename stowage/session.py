"""Spark session configuration tuned for large values and long-running streams."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Adaptive query execution sizes the output files and handles any join skew left after salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let filtered SQL queries prune the side table to the partitions that matching rows reference.
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    # Keep reader batches small: batch size is measured in rows, and a row can be megabytes wide.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streams truncate lineage in every micro-batch; let Spark clean up those checkpoints once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    The library gives the same results on any session; these settings only affect performance.
    """
    builder = SparkSession.builder.appName("stowage").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
