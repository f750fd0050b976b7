"""Jobs that analyze an exported transaction log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.model import SCHEMAS, UPDATE_NAME
from stowage.operators.joins import lookup_join
from stowage.operators.ordering import climb, number_rows
from stowage.scratch import materialize, new_scratch_path
from stowage.spec import identifier

# Log codes: the context and operation of non-change records, and the operation that begins a transaction.
NO_CONTEXT = "LCX_NULL"
SYSTEM_MARKER = "LOP_INSYSXACT"
BEGIN = "LOP_BEGIN_XACT"

# A log sequence number (LSN) ends in a colon and four digits, the record's position within its log block.
POSITION_CHARS = 5

# Slot ID that indicates a page-level change.
WHOLE_PAGE = -1

# Table-valued function that parses an LSN: three colon-separated hex numbers with optional trailing
# spaces. Malformed input returns a single row of nulls.
DECODE_LSN_DDL = r"""
    CREATE FUNCTION IF NOT EXISTS decode_lsn(address STRING)
    RETURNS TABLE (log_file BIGINT, block_no BIGINT, position INT)
    RETURN SELECT bigint(conv(substr(digits, 1, 8), 16, 10)),
                  bigint(conv(substr(digits, 10, 8), 16, 10)),
                  int(conv(substr(digits, 19, 4), 16, 10))
           FROM (SELECT if(address RLIKE r'(?i)\A[0-9a-f]{8}:[0-9a-f]{8}:[0-9a-f]{4} *\z', address, NULL) AS digits)"""


def is_change() -> Column:
    """Return a predicate that matches change records. Records with a null context do not match."""
    return (F.col("context") != NO_CONTEXT) & (F.col("operation") != SYSTEM_MARKER)


def transaction_records(
    spark: SparkSession, data_dir: str, name: str = UPDATE_NAME, table: str = ""
) -> DataFrame:
    """Return the change records in a named transaction's log blocks, in LSN order.

    ``table`` filters allocation units by case-insensitive prefix. Blocks are identified from the
    unfiltered log because the record containing the transaction name is usually not a change record.
    """
    log = spark.read.schema(SCHEMAS["log_records"]).parquet(
        f"{data_dir}/log_records.parquet"
    )
    log = log.withColumn(
        "block",
        F.left("current_lsn", F.length(F.rtrim("current_lsn")) - POSITION_CHARS),
    )
    matching_blocks = (
        log.filter(F.col("transaction_name") == name).select("block").distinct()
    )
    changes = log.filter(is_change())
    if table:
        changes = changes.filter(F.lower("alloc_unit_name").startswith(table.lower()))
    detail_cols = [
        "operation",
        "context",
        "log_record_length",
        "alloc_unit_name",
        "page_id",
        "slot_id",
    ]
    records = lookup_join(changes, matching_blocks, ["block"], "left_semi").select(
        "current_lsn", *detail_cols
    )
    # Materialize to avoid a second full log scan: number_rows samples its input before sorting it.
    return number_rows(materialize(records), ["current_lsn"]).select(
        "current_lsn", "row_no", *detail_cols
    )


def transaction_records_for_table(
    spark: SparkSession,
    data_dir: str,
    name: str = UPDATE_NAME,
    table: str = "demo.customers",
) -> DataFrame:
    """Return `transaction_records` filtered to one table's allocation units, in LSN order."""
    return transaction_records(spark, data_dir, name, table)


def sort_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all log records with row numbers, ordered by allocation unit and then by descending record length."""
    log = spark.read.schema(SCHEMAS["log_records"]).parquet(
        f"{data_dir}/log_records.parquet"
    )
    records = log.select("current_lsn", "alloc_unit_name", "log_record_length")
    path = new_scratch_path(spark, "log_listing")
    number_rows(
        records, ["alloc_unit_name", F.desc("log_record_length"), "current_lsn"]
    ).write.parquet(path)
    return spark.read.parquet(path)


def transaction_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log volume by transaction name, operation and context.

    Each transaction uses its first non-null name in LSN order. Records are pre-aggregated per transaction
    before joining to the names, so a very large transaction does not skew the join.
    """
    log = spark.read.schema(SCHEMAS["log_records"]).parquet(
        f"{data_dir}/log_records.parquet"
    )
    transaction_names = (
        log.dropna(subset=["transaction_id", "transaction_name"])
        .groupBy("transaction_id")
        .agg(F.min_by("transaction_name", "current_lsn").alias("transaction_name"))
    )
    return (
        log.filter(is_change())
        .groupBy("transaction_id", "operation", "context")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("log_record_length").alias("log_bytes"),
            F.max("log_record_length").alias("longest"),
        )
        .join(transaction_names, "transaction_id", "left")
        .groupBy("transaction_name", "operation", "context")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("transaction_id").alias("n_transactions"),
            F.sum("log_bytes").alias("log_bytes"),
            F.max("longest").cast("bigint").alias("max_record_bytes"),
        )
    )


def changes_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, log bytes and distinct row slot count per changed page, to identify hot pages."""
    log = spark.read.schema(SCHEMAS["log_records"]).parquet(
        f"{data_dir}/log_records.parquet"
    )
    return (
        log.filter(is_change() & F.isnotnull("page_id"))
        .groupBy("alloc_unit_name", "page_id")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("log_record_length").alias("log_bytes"),
            F.count_distinct(F.nullif("slot_id", F.lit(WHOLE_PAGE))).alias("n_slots"),
        )
    )


def nested_transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its root transaction and the total log bytes of its subtree.

    The parent comes from the transaction's first begin record. An edge is kept only if the parent began
    earlier, which prevents cycles.
    """
    log = spark.read.schema(SCHEMAS["log_records"]).parquet(
        f"{data_dir}/log_records.parquet"
    )
    begin = F.when(
        F.col("operation") == BEGIN,
        F.struct("current_lsn", "parent_transaction_id", "transaction_name"),
    )
    transactions = (
        log.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.sum("log_record_length").alias("own_bytes"), F.min(begin).alias("begin"))
        .select("transaction_id", "own_bytes", "begin.*")
        .toDF("node", "own_bytes", "began_at", "parent", "root_name")
    )
    path = new_scratch_path(spark, "transactions")
    transactions.write.parquet(path)
    transactions = spark.read.schema(transactions.schema).parquet(path)

    parents = transactions.select(
        F.col("node").alias("parent"), F.col("began_at").alias("parent_began_at")
    )
    edges = lookup_join(transactions.filter(F.isnotnull("parent")), parents, ["parent"])
    hierarchy = climb(
        edges.filter(F.col("parent_began_at") < F.col("began_at")), weight="own_bytes"
    )

    root_children = hierarchy.filter(F.col("depth") == 1)
    descendant_totals = root_children.groupBy(F.col("root").alias("node")).agg(
        F.sum("total").alias("below")
    )
    roots = (
        transactions.join(hierarchy, "node", "left_anti")
        .join(descendant_totals, "node", "left")
        .withColumns(
            {
                "root": F.col("node"),
                "depth": F.lit(0),
                "total": F.col("own_bytes") + F.zeroifnull("below"),
            }
        )
    )
    root_names = transactions.filter(F.isnotnull("root_name")).select(
        F.col("node").alias("root"), "root_name"
    )
    descendants = lookup_join(hierarchy, root_names, ["root"], "left").join(
        transactions.select("node", "own_bytes"), "node"
    )
    return descendants.unionByName(roots.select(*descendants.columns)).select(
        F.col("node").alias("transaction_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "root_name",
        "own_bytes",
        F.col("total").alias("total_bytes"),
    )


def log_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, bytes, distinct transactions and missing positions in each log block.

    Records with a malformed LSN are grouped into one extra row with null ``log_file`` and ``block_no``.
    """
    log = spark.read.schema(SCHEMAS["log_records"]).parquet(
        f"{data_dir}/log_records.parquet"
    )
    return (
        with_decoded_lsn(log, "current_lsn")
        .groupBy("log_file", "block_no")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("log_record_length").alias("log_bytes"),
            F.count_distinct("transaction_id").alias("n_transactions"),
            F.max("position").alias("last_position"),
            (F.max("position") - F.count_distinct(F.nullifzero("position"))).alias(
                "n_missing"
            ),
        )
    )


def with_decoded_lsn(df: DataFrame, lsn_col: str) -> DataFrame:
    """Add ``log_file``, ``block_no`` and ``position`` columns parsed from ``lsn_col``.

    Runs `DECODE_LSN_DDL`, which persists the function in the current namespace for use by any session on any table,
    e.g. ``FROM log, LATERAL decode_lsn(current_lsn)``. Spark decorrelates the lateral join into a projection.
    """
    spark = df.sparkSession
    spark.sql(DECODE_LSN_DDL)
    return spark.sql(
        f"SELECT * FROM {{rows}} records, LATERAL decode_lsn(records.{identifier(lsn_col)})",
        rows=df,
    )
