"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns documents
with the same columns; the last returns the packed pieces. ``run`` writes every
stage's result as a table before the next one starts, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (near_duplicates, packing, quality, repeated_lines, repeated_substrings,
                           tokens)
from spendlens.llm.common import read_documents, stored
from spendlens.session import WorkRun


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, in the order of ``doc_id``: the id
    itself if all rows have one of their own. Rows without an id come last."""
    ids = docs.groupBy("doc_id").count()
    if ids.filter("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("bigint"))
    rows = stored(docs.withColumn("_place", F.monotonically_increasing_id()), "placed_rows")
    order = [F.asc_nulls_last("doc_id"), F.asc("_place")]
    numbers = (rows.select("doc_id", "_place").repartitionByRange(*order).sortWithinPartitions(*order)
               .select("_place", F.monotonically_increasing_id().alias(ROW)))
    return stored(rows.join(stored(numbers, "row_numbers"), "_place").drop("_place"), "numbered_rows")


def _by_number(rows: DataFrame) -> DataFrame:
    """Numbered rows as documents of their own."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality.accepted(docs, quality.fit_on_tables(docs, labels))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of several lines that stand in an earlier document.

    A document that would lose most of its text is a copy of others, not one that
    quotes them. It stays whole, since the next stage recognises copies by what
    they share and would not know them by their remains.
    """
    rows = _numbered(docs)
    cut = repeated_lines.remove_repeated_passages(_by_number(rows)).select(
        F.col("doc_id").alias(ROW), F.col("text").alias("_cut"))
    whole = F.length("_cut") * 2 < F.length("text")
    return (rows.join(cut, ROW).withColumn("text", F.when(whole, F.col("text")).otherwise(F.col("_cut")))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, and
    one row of those that share an id."""
    rows = _numbered(docs)
    found = near_duplicates.near_duplicates(_by_number(rows)).filter("kept")
    kept = rows.select("doc_id", ROW).join(found.select(F.col("doc_id").alias(ROW)), ROW)
    own = F.when(F.col("doc_id").isNull(), F.col(ROW))
    kept = stored(kept.groupBy("doc_id", own).agg(F.min(ROW).alias(ROW)).select(ROW), "kept_rows")
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def remove_repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 50 bytes or more that stand in an earlier document, and
    drops documents of which nothing is left."""
    rows = _numbered(docs)
    left = (repeated_substrings.remove_repeated_substrings(_by_number(rows), as_text=True)
            .filter("text != '' or n_bytes = 0").select(F.col("doc_id").alias(ROW), "text"))
    return (rows.drop("text", "n_chars").join(left, ROW)
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokenized documents into training sequences."""
    rows = _numbered(docs)
    packed = packing.pack_documents(_by_number(rows), tokens.read_vocabulary(tokens.default_vocabulary()))
    ids = rows.select("doc_id", ROW)
    return packed.withColumnRenamed("doc_id", ROW).join(ids, ROW).select(*packed.columns)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated substring removal", remove_repeated_substrings),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table under ``sf_dir``. What a stage keeps
    for itself is removed once its result is stored."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with WorkRun(spark) as work:
            result = stage(spark, docs, sf_dir)
        docs = stored(result, name.replace(" ", "_"))
        work.release()
    return docs
