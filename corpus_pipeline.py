"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the other tables. ``run`` writes what a stage returns as
Parquet and hands the next one what it reads back, so a stage that fails can be
run again from files and no plan spans two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.quality_rules import good_documents
from brewlake.llm.sequence_packing import packed
from brewlake.llm.simhash_duplicates import one_of_each_group
from brewlake.llm.source_mixing import mixed_documents
from brewlake.llm.toxicity_neighbours import civil_documents, held_out
from brewlake.session import new_work_dir
from brewlake.sources.tables import read_table

#: Rows of a file that are ranked together when documents are packed in order.
STRETCH_ROWS = 10_000


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic."""
    return civil_documents(docs, read_table(spark, data_dir, "labels").filter(~held_out()))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or a learned rule."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that sources keep their target weights throughout."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of fixed length that keep the order of the files and their rows."""
    row = F.col("_metadata.row_index")
    stretch = F.struct(F.col("_metadata.file_name").alias("file"), F.floor(row / STRETCH_ROWS).alias("stretch"))
    return packed(docs.withColumns({"_stretch": stretch, "_row": row}), order=("_stretch", "_row"))


STAGES = [
    ("toxicity", toxicity),
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("source mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = f"{new_work_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
