"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes what its predecessor kept, written as Parquet in between, so a lost
executor costs one stage at most. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontaminate, jaccard_join, kneser_ney, repeats
from tillroll.llm.columns import free_name
from tillroll.session import materialize

#: From this length on, a repeated passage is cut out: fifty words have more bytes, even short ones.
PASSAGE_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the labelled good ones of their language.

    Texts are joined with the verdicts at the end only, so no other copy of them is written.
    """
    key = free_name(docs, "row")
    keyed = docs.withColumn(key, F.xxhash64("lang", "doc_id", "text"))
    judged = kneser_ney.classify(keyed.select(key, "doc_id", "lang", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"), with_text=False)
    return keyed.join(judged.where("keep").select(key), key, "left_semi").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest id, one without an id last.

    Rows are told apart by a key of their own, as ids may be missing or shared.
    """
    key = free_name(docs, "row")
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    groups = jaccard_join.group_similar(rows.select(F.col(key).alias("doc_id"), "text"))
    first = groups.select(F.col("doc_id").alias(key), "component_id").join(rows.select(key, "doc_id"), key) \
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key))
    return rows.join(first.select(key), key, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str, spared: DataFrame | None = None) -> DataFrame:
    """Take passages that occur more than once out of the texts; a character cut in two goes too."""
    cut = repeats.remove_repeats(docs, whole_characters=True, window=PASSAGE_BYTES, spared=spared)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_repeats_but_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages, but leave texts that hold a benchmark passage whole: the next stage must still find it."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    leaked = decontaminate.find_overlaps(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cut_repeated_passages(spark, docs, sf_dir, leaked.select(F.col("doc_id").alias("row")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text as the ids give it back."""
    decoded = byte_bpe.encode(docs, byte_bpe.default_ranks_file(), decoded="decoded")
    return decoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeats_but_leaks),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
