"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Intermediate results are written as Parquet to the cluster's
shared directory, so losing an executor only recomputes part of one stage. Run it with::

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import os
import sys
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import build_session
from stowage.llm.near_duplicates import jaccard_components
from stowage.llm.packing import pack_documents
from stowage.llm.passages import remove_repeated_bytes
from stowage.llm.quality import (
    apply_policy,
    rule_ledger,
    score_quality,
    train_classifier,
)
from stowage.llm.repeats import deduplicate_by_id
from stowage.scratch import new_scratch_path


def keep_high_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. Null text is scored as empty text.

    The classifier is trained on the labelled documents in ``sf_dir``, excluding a 20% holdout set. Without
    labels it accepts every document. The score threshold is inclusive. Duplicate rows and all columns are
    preserved, long texts are not truncated, and empty input returns no rows.
    """
    labelled_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_classifier(
        labelled_docs, labels.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    )
    scored = score_quality(docs.select("text", F.struct("*").alias("document")), model)
    return scored.filter(F.col("predicted") == 1).select("document.*")


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every rule of the current quality policy.

    Null and empty texts fail the minimum word count. Rule limits are inclusive. Duplicate rows and all columns
    are preserved, long texts are not truncated, and empty input returns no rows.
    """
    policy_results = apply_policy(
        rule_ledger(docs.select("text", F.struct("*").alias("document")))
    )
    return policy_results.filter(F.col("kept")).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null texts and texts without words are never clustered. Rows with a null id are dropped, and duplicate ids
    are resolved by `deduplicate_by_id`. All columns are preserved, long texts are not truncated, and empty input
    returns no rows.
    """
    docs = deduplicate_by_id(docs)
    duplicates = jaccard_components(docs, count_links=False).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return docs.join(duplicates, "doc_id", "left_anti").to(docs.schema)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and update ``n_chars``.

    Documents that become empty are dropped. Documents with nothing removed are unchanged, even if the text is null.
    Rows with a null id are dropped, and duplicate ids are resolved by `deduplicate_by_id`. Other columns are
    preserved, long texts are searched in full, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    deduplicated_texts = remove_repeated_bytes(docs, whole_characters=True)
    new_text = F.col("kept").cast("string")
    changed = F.col("n_removed") > 0
    document = F.col("document").withField("text", F.when(F.col("had_text"), new_text))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars",
            F.when(changed, F.length(new_text)).otherwise(F.col("document.n_chars")),
        )
    # Keep the original text out of the join, since the right side supplies its replacement.
    other_columns = F.struct("*").withField("text", F.lit(""))
    return (
        docs.select(
            "doc_id",
            F.isnotnull("text").alias("had_text"),
            other_columns.alias("document"),
        )
        .join(deduplicated_texts, "doc_id")
        .filter(~changed | (new_text != ""))
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, and return each chunk with its position and token ids.

    A null or empty text becomes a single end token, and a long text spans as many sequences as needed. Rows with a
    null id are dropped, and duplicate ids are resolved by `deduplicate_by_id`. See `pack_documents` for
    tie-breaking. Other columns are dropped, and empty input returns no rows.
    """
    chunks = pack_documents(
        docs, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_high_scores),
    ("quality_rules", keep_rule_abiding),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the documents in ``sf_dir``, and return the chunks of the training sequences."""
    scratch_dir = new_scratch_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{scratch_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
