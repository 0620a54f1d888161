"""Jobs over a folder of corpus tables, one for each operator.

Each takes a session and the folder with ``documents.parquet``, ``labels.parquet``
and ``benchmark.parquet``, and returns a narrow table that describes the full
result. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.llm import (
    count_tree_join,
    decontaminate,
    near_duplicates,
    ordinal,
    packing,
    passages,
    personal_data,
    rules,
    simple8b,
)
from uvlake.llm.tables import read_table
from uvlake.session import fresh_folder

# Documents longer than this need cutting for a 4k context.
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 toxic, 1 poor, 2 good. Rows without a verdict have no grade."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, packed into training windows of 2,048."""
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many words they cover."""
    found = decontaminate.find_contamination(read_table(spark, sf_dir, "documents"),
                                             read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules of its language keep it."""
    good = read_table(spark, sf_dir, "labels").where("quality = 1")
    return rules.judge(read_table(spark, sf_dir, "documents"), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "stratum")


def unrepeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in which every long passage stands only where it occurs first."""
    return passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of each document and its chance of being good."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = ordinal.fit_on(docs, ratings(read_table(spark, sf_dir, "labels")), n_grades=3)
    return (ordinal.grade_documents(docs, model, grade=2).drop("text")
            .withColumn("kept", F.col("tail_probability") >= 0.5))


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")


def _count_of(spans: Column, kind: int) -> Column:
    # The function given to filter has one parameter: a second one would get the place in the array.
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of the certain kinds."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    certain = F.filter("spans", lambda span: span["base"])
    counts = [_count_of(certain, k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts,
                        F.sha2(_joined(certain), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and digest what they hold."""
    path = fresh_folder(spark, "tokens")
    simple8b.write_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return (simple8b.read_tokens(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document; the first of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of documents that each one is linked to by shared word sequences."""
    return count_tree_join.similar_documents(read_table(spark, sf_dir, "documents"))
