"""From raw documents to packed training windows, stage by stage.

Each stage gets what the one before it kept, as a table. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.llm import decontaminate, near_duplicates, ordinal, packing, passages
from uvlake.llm.queries import ratings, tokenizer_file
from uvlake.llm.tables import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than poor or toxic."""
    model = ordinal.fit_on(docs, ratings(read_table(spark, sf_dir, "labels")), n_grades=3)
    return (ordinal.grade_documents(docs, model, grade=2).where("tail_probability >= 0.5")
            .select(*docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each long passage stays in one place; documents with nothing else go."""
    return (passages.remove_repeated_passages(docs)
            .where((F.col("removed_lines") == 0) | F.col("text").isNull() | (F.trim("text") != ""))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs.where("doc_id is not null"))
    others = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their ids and their places in training windows."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``sf_dir``; each one's result is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
