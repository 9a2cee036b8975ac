"""From raw documents to token ids: a chain of stages, each written to Parquet before the next reads it.

Every stage takes (spark, docs, tables_dir), where ``docs`` has the columns of
``documents``, and returns what it keeps of them; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.columns import word_count
from bankmart.llm.language import UNKNOWN, identify_language
from bankmart.llm.mixing import mix_sources
from bankmart.llm.near_copies import near_copies
from bankmart.llm.pieces import piece_ids
from bankmart.llm.queries import sentencepiece_model
from bankmart.llm.toxicity import toxicity
from bankmart.session import new_work_dir, shared_root

LEAST_LANGUAGE_SCORE = 0.1


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ids are in ``kept``; those without an id stay."""
    ids = kept.select("doc_id").where("doc_id is not null").distinct()
    return docs.join(ids, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, as learned from all labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity(docs, labels)
    return _only(docs, scored.where("predicted = 0"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus declares: texts without letters or like none of them go."""
    found = identify_language(docs, docs.select("doc_id", "text", "lang"))
    return _only(docs, found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    shared_root(spark)
    first = near_copies(docs).where("kept").select("doc_id").distinct()
    # Rows that repeat an id are told apart before the join's partitioning is lost; those without an id stay.
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.union(docs.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: left out, once or repeated."""
    shared_root(spark)
    mixed = mix_sources(docs, word_count(docs["text"]))
    return mixed.where("copies > 0").select("document.*", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return piece_ids(docs, sentencepiece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
