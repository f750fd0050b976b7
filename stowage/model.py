"""Table specs and schemas for the built-in jobs. Each input is stored at ``<folder>/<name>.parquet``."""

from dataclasses import replace

from stowage.functions import PLACEHOLDER, fingerprint
from stowage.spec import OFFLOAD_OVERSIZED, Field, Identity, TableSpec

KEY = "c_custkey"
NATION = "c_nationkey"
COMMENT = "c_comment"
LOGO = "c_companylogo"

# The customer master table: short text columns and no logo.
MASTER = TableSpec(
    (
        Field(KEY, "bigint", nullable=False),
        Field("c_mktsegment", "char(10)"),
        Field(NATION, "int", nullable=False),
        Field("c_name", "varchar(25)"),
        Field("c_address", "varchar(40)"),
        Field("c_phone", "char(15)"),
        Field("c_acctbal", "decimal(19,4)"),
        Field(COMMENT, "varchar(118)"),
    ),
    key=(KEY,),
    order=(KEY,),
    placement=OFFLOAD_OVERSIZED,
)
SMALL_COLUMNS = tuple(name for name in MASTER.names if name != COMMENT)

LOGO_FIELD = Field(LOGO, "binary")
LOGO_WITH_PLACEHOLDER = replace(LOGO_FIELD, default=f"X'{PLACEHOLDER.hex()}'")

MASTER_WITH_LOGO = MASTER.with_fields(LOGO_FIELD)
MASTER_WIDENED = MASTER.with_fields(
    Field("c_name", "varchar(256)"), Field(COMMENT, "varchar(8000)")
)

# The working customer table. The logo defaults to the placeholder when an incoming record omits it.
# Rows are large, so they are sorted only for reads that benefit from it.
CUSTOMERS_BY_KEY = MASTER_WIDENED.with_fields(LOGO_WITH_PLACEHOLDER)
CUSTOMERS = CUSTOMERS_BY_KEY.but(order=())

# Key range sizes that fill about one file: for the working table, and for one nation in a logo-only covering copy.
KEYS_PER_PARTITION = 1 << 16
KEYS_PER_COPY_PARTITION = 1 << 22

# Maps each large customer column to its source column in the payload lookup table.
PAYLOAD_SOURCES = {COMMENT: "blob_string", LOGO: "blob_binary"}

# The customer table with audit columns that track the last update to each large column.
CUSTOMERS_WITH_UPDATE_IDS = CUSTOMERS.with_fields(
    *(
        Field(f"{name}_update_id", "bigint", bookkeeping=True)
        for name in PAYLOAD_SOURCES
    ),
    *(
        Field(f"{name}_updated_at", "timestamp_ntz", bookkeeping=True)
        for name in PAYLOAD_SOURCES
    ),
)

# Summaries for reports. Reading with these returns each large value's length and digest instead of the value.
FINGERPRINTS = {COMMENT: fingerprint, LOGO: fingerprint}

# Maps a column to the flag that marks it as omitted from an incoming customer record.
OMITTED_FLAGS = {LOGO: "logo_omitted"}

# Raw incoming customer records.
INTAKE = TableSpec(
    (
        Field("intake_id", "bigint", bookkeeping=True),
        Field("batch_id", "bigint", bookkeeping=True),
        Field("received_at", "timestamp_ntz", bookkeeping=True),
        *CUSTOMERS.fields,
        Field(OMITTED_FLAGS[LOGO], "boolean", bookkeeping=True),
    )
)

# Row sizes for notes count the id at its declared width of four bytes.
NOTES = TableSpec(
    (
        Field("id", "int", nullable=False),
        Field("c1", "varchar(256)", nullable=False),
        Field("c2", "varchar(8000)", nullable=False),
    ),
    key=("id",),
    placement=OFFLOAD_OVERSIZED,
    identity=Identity("id"),
)

# A duration is the number of millisecond boundaries crossed between the start and end timestamps.
_EPOCH_MILLIS_SQL = (
    "floor((({} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND) / 1000)"
)

RUN_LOG = TableSpec(
    (
        Field("id", "bigint", nullable=False),
        Field("name", "varchar(256)", nullable=False),
        Field("num_of_rows", "bigint", nullable=False, default="0"),
        Field("start_date", "timestamp_ntz", nullable=False),
        Field("end_date", "timestamp_ntz"),
        Field("rows_written", "bigint"),
        Field(
            "diff_ms",
            "bigint",
            computed=" - ".join(
                map(_EPOCH_MILLIS_SQL.format, ("end_date", "start_date"))
            ),
        ),
    ),
    key=("id",),
    identity=Identity("id"),
)

# IDs of the two standard entries in the payload lookup table.
SMALL_PAYLOAD, LARGE_PAYLOAD = 1, 2

# Databases monitored in the event feed: the first for page activity, the second for locks and batches.
LOAD_DATABASE = "ERP_Demo"
LOCK_DATABASE = "demo_db"

# The transaction name used for large-value updates.
UPDATE_NAME = "UpdateRecord"

SCHEMAS = {
    "source_customers": MASTER.ddl,
    "stored_customers": CUSTOMERS.ddl,
    "customer_intake": INTAKE.ddl,
    "blob_data": "id bigint, blob_binary binary, blob_string string",
    "payload_updates": (
        "update_id bigint, transaction_name string, committed_at timestamp_ntz, c_custkey bigint,"
        " target_column string, blob_id bigint"
    ),
    "logo_chunks": (
        "piece_id bigint, upload_id bigint, c_custkey bigint, chunk_no int, chunk_count int,"
        " sent_at timestamp_ntz, chunk binary"
    ),
    "wide_notes": "id bigint, c1 string, c2 string",
    "load_runs": "id bigint, name string, num_of_rows bigint, start_date timestamp_ntz, end_date timestamp_ntz",
    "log_records": (
        "current_lsn string, operation string, context string, transaction_id bigint,"
        " parent_transaction_id bigint, transaction_name string, log_record_length int,"
        " alloc_unit_name string, page_id bigint, slot_id int"
    ),
    "trace_events": (
        "event_id bigint, ts timestamp_ntz, event_name string, database_name string, session_id bigint,"
        " is_system boolean, file_id int, page_id bigint, new_page_id bigint, resource_type string,"
        " lock_mode string, logical_reads bigint, lob_reads bigint, cpu_us bigint"
    ),
    "split_customers": (
        f"{MASTER.ddl}, comment_value_id bigint, comment_bytes bigint, comment_sha256 string,"
        " logo_value_id bigint, logo_bytes bigint, logo_sha256 string"
    ),
    "side_values": "value_id bigint, payload binary",
    "nation": "n_nationkey int, n_name string",
    "documents": "doc_id bigint, text string",
}
