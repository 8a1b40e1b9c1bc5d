"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the columns of ``documents``; the
last one returns where each piece of text goes. ``run`` writes every stage's result to the shared folder and
starts the next one from there, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import packing, quality, repeated_passages, simhash, toxicity
from tessera.llm.inputs import read_table, tokenizer_file, written
from tessera.llm.labelled_text import labelled_sample


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are unlikely to have the best quality grade."""
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", quality.TRAINING_DOCUMENTS)
    found = quality.quality_of(F.col("text"), quality.fit_quality(sample))
    return docs.where(found["tail_probability"] >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", toxicity.TRAINING_DOCUMENTS)
    return docs.where(toxicity.toxicity_of(F.col("text"), toxicity.fit_toxicity(sample)) < 0.5)


def with_plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered column names, so that a working column never meets one of its own, and each old name's new one."""
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if ids are equal or missing."""
    plain, names = with_plain_names(docs)
    numbered = written(plain.withColumn("row", F.monotonically_increasing_id()), "near-duplicates")
    groups = simhash.near_duplicate_groups(numbered, id_column="row", text_column=names["text"])
    members = numbered.select("row", F.col(names["doc_id"]).alias("id")).join(groups.withColumnRenamed("doc_id", "row"), "row")
    members = written(members.select("row", "id", "component_id"), "near-duplicates")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    others = written(members.select("row").join(kept.select("first.row"), "row", "left_anti"), "near-duplicates")
    return numbered.join(others, "row", "left_anti").drop("row").toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur again and have over 50 words, or 400 bytes or more; no document is dropped."""
    plain, names = with_plain_names(docs)
    cut = repeated_passages.remove_repeated_passages(plain, text_column=names["text"], words=repeated_passages.PASSAGE_WORDS + 1)
    cut = cut.withColumn(names["text"], F.when(F.col(names["text"]).isNotNull(), F.decode("cut.kept", "UTF-8")))
    if "n_chars" in names:
        cut = cut.withColumn(names["n_chars"], F.length(names["text"]).cast(docs.schema["n_chars"].dataType))
    return cut.drop("cut").toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining texts in sequences of 1,024 tokens."""
    tokens = packing.DocumentTokens.from_file(tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_documents(docs, tokens)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline")
    return docs
