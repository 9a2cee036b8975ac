"""One query per operator, each ``(spark, tables_dir) -> DataFrame`` over a whole table."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.alignment import align_tokens
from bankmart.llm.clusters import cluster_vectors
from bankmart.llm.columns import word_count
from bankmart.llm.labels import fold
from bankmart.llm.language import identify_language
from bankmart.llm.mixing import mix_sources
from bankmart.llm.near_copies import near_copies
from bankmart.llm.pages import main_text
from bankmart.llm.personal_data import KINDS, personal_data
from bankmart.llm.pieces import piece_ids, piece_texts
from bankmart.llm.token_files import read_token_files, write_token_files
from bankmart.llm.toxicity import toxicity
from bankmart.llm.vectors import near_vectors
from bankmart.session import new_work_dir, shared_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_root(spark)  # operators that iterate write checkpoints there
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, sources weighing 5, 2, 1."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(docs["text"]).alias("words"))
    mixed = mix_sources(sized, sized["words"])
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents to token files and returns place, length and checksum of each, as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_work_dir(spark, "token-files")
    tokenizer = Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            yield docs.drop(columns="ids").assign(ids_crc32=docs["ids"].map(crc32))

    read = read_token_files(spark, path)
    return read.mapInPandas(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_copies(_table(spark, tables_dir, "documents"), percent=85)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    found = toxicity(docs, labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    found = identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95, whatever their labels."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(_table(spark, tables_dir, "pages"))


def sentencepiece_model(folder: str | None = None) -> bytes:
    """The model used for documents, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and the length and checksum of the text they decode to."""
    model = sentencepiece_model()
    decoded = piece_texts(piece_ids(_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        F.char_length("text").cast("long").alias("decoded_chars"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all vectors, by ten rounds of exact k-means."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level tokenizer's tokens of all documents line up with a SentencePiece model's."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return align_tokens(_table(spark, tables_dir, "documents"), tokenizer, sentencepiece_model(tokenizer_dir))[0]


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of what the patterns find, and all spans."""
    found = personal_data(_table(spark, tables_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["pattern"])

    def number(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(written(by_pattern), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
