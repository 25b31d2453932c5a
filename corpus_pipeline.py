"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and all documents that the stage before it kept,
and returns documents of the same columns; the last returns their pieces. Documents need the
columns ``doc_id``, ``text`` and ``source``; others are carried along, whatever their names.

Odd rows: a null or empty text fails the quality rules; the later stages keep one as it is, except
that mixing takes no document without words. Rows without an id or with a repeated one are judged
by their own text, so no text is lost because another has its id. Of rows equal in id and text,
one stays. A text may have any length, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.llm.host_quality import judge_documents
from retailforge.llm.mixing import mix_sources, word_count
from retailforge.llm.piece_sampling import model_path, sample_pieces
from retailforge.llm.repeated_spans import remove_repeated_spans
from retailforge.llm.similar_texts import link_similar
from retailforge.llm.stored import stored
from retailforge.session import new_work_path
from retailforge.sources.parquet import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
NEEDED = ["doc_id", "text", "source", "n_chars"]


def beside_other_columns(stage: Stage) -> Stage:
    """Rename the columns that a stage does not need while it runs, so that its own results overwrite none."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        apart = {name: f"__own_{name}" for name in docs.columns if name not in NEEDED}
        return stage(spark, docs.withColumnsRenamed(apart), data_dir).withColumnsRenamed({new: old for old, new in apart.items()})
    return run_stage


@beside_other_columns
def keep_sound(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones."""
    found = link_similar(docs).where("n_shingles > 0").groupBy("doc_id", "text_hash", "kept").count()
    marked = stored(found.where("NOT kept OR count > 1"), "similar")
    named = docs.withColumn("__text_hash", F.xxhash64("text"))
    same = named["doc_id"].eqNullSafe(marked["doc_id"]) & (named["__text_hash"] == marked["text_hash"])
    # Rows that occur once as they are; of repeated rows, one.
    once = named.join(marked, same, "left_anti")
    repeated = named.join(marked.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*docs.columns)


@beside_other_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents hold; texts that were nothing else go."""
    cut = remove_repeated_spans(docs).where("n_removed < n_words OR n_words = 0")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


@beside_other_columns
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share."""
    mixed = mix_sources(docs, word_count(), F.col("source")).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sampled segmentation of every text."""
    return sample_pieces(docs, model_path())


STAGES = [
    ("quality rules", keep_sound),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each written to the shared folder before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{new_work_path(spark, 'corpus')}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
