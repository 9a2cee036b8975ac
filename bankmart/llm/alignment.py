"""How the tokens of two tokenizers cover the same texts.

Texts are shuffled by their whole content, so that each distinct one is encoded
and aligned once, however many documents share it; its number of copies then
weighs what it adds to the corpus. Texts are handled in blocks: a block lists
its distinct pairs of linked ids once, and only these lists are shuffled to
count pairs over the corpus. Measures of texts are joined to the documents at
the end.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from bankmart.session import new_work_dir

BLANK = "\u2581"  # stands for a space inside pieces
# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_GAP = 5000  # the fast encoder's stack is too small for much longer runs of white space
GAP = re.compile(rf"\s{{{LONG_GAP}}}")
BLOCK_LINKS, BLOCK_TEXTS = 1 << 20, 4096
FREQUENT = 1000  # a text with a thousandth of all documents is frequent: there are at most a thousand such texts
SLICES = 64  # documents of a frequent text are joined in as many parts
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _byte_signs() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_encoding(tokenizer: str) -> Encoding:
    """Encoding without special tokens from the JSON text of a byte-level tokenizer whose ids follow its merges."""
    described, signs = json.loads(tokenizer), _byte_signs()
    special = {t["id"] for t in described["added_tokens"]}
    vocabulary = described["model"]["vocab"]
    merges = (m if isinstance(m, str) else " ".join(m) for m in described["model"]["merges"])
    ids = [vocabulary[m.replace(" ", "")] for m in merges]
    if ids != sorted(ids):
        raise ValueError("the tokenizer's ids do not follow its merges")
    ranks = {bytes(map(signs.__getitem__, name)): i for name, i in vocabulary.items() if i not in special}
    return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Aligned(NamedTuple):
    """Aligned texts: measures of each, and the linked pairs of all in order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]  # a1,a2|b1;a3|b2,b3
    pairs: np.ndarray  # a << 32 | b


class Aligner:
    """Aligns texts between a byte-level tokenizer (A, its JSON text) and a SentencePiece model (B)."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a = byte_level_encoding(tokenizer)
        self.slow_a = Tokenizer.from_str(tokenizer)
        self.slow_a.encode_special_tokens = True  # control strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model)
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in pieces]
        self.a_lengths, self.b_lengths = np.array([*map(len, a_bytes)]), np.array([*map(len, self.b_bytes)])
        self.written = [f"{i}{mark}" for i in range(max(len(a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Ids of a blank and each text by both; None where B does not give it back, as for an empty text."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = f" {text}"
            if not text or b"".join(map(self.b_bytes.__getitem__, b)) != whole.encode():
                out.append(None)
            elif len(text) > LONG_GAP and GAP.search(text):
                out.append((self.slow_a.encode(whole, add_special_tokens=False).ids, b))
            else:
                out.append((self.a.encode_ordinary(whole), b))
        return out

    def align(self, encoded: list[tuple[list[int], list[int]]]) -> Aligned:
        """Aligns all texts as one run of bytes: a stretch between two ends of tokens lies in one token of each."""
        n_a, n_b = (np.array([len(ids[k]) for ids in encoded]) for k in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(ids[k] for ids in encoded), np.int64) for k in (0, 1))
        ends_a, ends_b = self.a_lengths[a].cumsum(), self.b_lengths[b].cumsum()
        ends = np.zeros(ends_a[-1] + 1, np.uint8)
        ends[ends_a] = 1
        ends[ends_b] += 2
        cuts = np.flatnonzero(ends)
        ends = ends[cuts]
        on_a, on_b, on_both = ends & 1, ends >> 1, ends == 3
        pairs = a[on_a.cumsum(dtype=np.int64) - on_a] << 32 | b[on_b.cumsum(dtype=np.int64) - on_b]

        # Written group by group, first its A ids, then its B ids.
        groups = on_both.cumsum() - on_both
        group_a, group_b = groups[on_a == 1], groups[on_b == 1]
        until_a, until_b = (np.bincount(g).cumsum() for g in (group_a, group_b))
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, until_b)[group_a]] = 3 * a + on_both[on_a == 1]
        written[np.arange(len(b)) + until_a[group_b]] = 3 * b + 2 * on_both[on_b == 1]
        until = np.append(0, (n_a + n_b).cumsum())
        texts = ["".join(map(self.written.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(until[:-1], until[1:], strict=True)]

        last = np.searchsorted(cuts, ends_a[n_a.cumsum() - 1])
        return Aligned(n_a, n_b, np.diff(groups[last] + 1, prepend=0), np.diff(last + 1, prepend=0), texts, pairs)


@lru_cache(maxsize=1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """An aligner; a worker process that serves several tasks reads the vocabularies once."""
    return Aligner(tokenizer, model)


def _block(number: int, rows: list[tuple], pairs: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Rows of a block's texts with the places of their pairs in the block's list, and the row with this list."""
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in TEXT_SCHEMA.split(", ")])
    text = np.repeat(np.arange(len(rows)), out["n_links"])
    pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
    held, times = np.unique(text * len(pairs) + place, return_counts=True)
    text, place = np.divmod(held, len(pairs))
    documents = np.zeros(len(pairs), np.int64)
    np.add.at(documents, place, out["copies"].to_numpy()[text])
    ends = np.searchsorted(text, np.arange(len(rows) + 1))
    for name, values in (("places", place.astype("<u4")), ("times", times.astype("<u4"))):
        out[name] = [values[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
    yield out.assign(pairs=None, documents=None, block=number)
    yield pd.DataFrame({"pairs": [pairs], "documents": [documents], "block": number}).reindex(columns=[*out, "pairs", "documents", "block"]).replace(np.nan, None)


TEXT_SCHEMA = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK_SCHEMA = f"{TEXT_SCHEMA}, places binary, times binary, pairs array<long>, documents array<long>, block long"


def _align_texts(texts: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Blocks of aligned texts from rows with ``text``, its ``key`` and number of ``copies``."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(tokenizer, model)
        number = TaskContext.get().partitionId() << 32
        rows, pairs, held = [], [], 0
        for batch in batches:
            for first in range(0, len(batch), 100):
                some = batch.iloc[first : first + 100]
                encoded = both.encode(some["text"].tolist())
                known = [ids is not None for ids in encoded]
                if not any(known):
                    continue
                found = both.align([ids for ids in encoded if ids])
                hashes = [sha256(g.encode()).hexdigest() for g in found.groups]
                rows += zip(some["key"][known], some["copies"][known], *found[:4], hashes, strict=True)
                pairs.append(found.pairs)
                held += len(found.pairs)
                if held >= BLOCK_LINKS or len(rows) >= BLOCK_TEXTS:
                    yield from _block(number, rows, pairs)
                    number, rows, pairs, held = number + 1, [], [], 0
        if rows:
            yield from _block(number, rows, pairs)

    return texts.mapInPandas(align, BLOCK_SCHEMA)


def _sum_counts(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Adds up the corpus-wide counts of the pairs of each text of a block."""
    pairs = pairs.sort_values("pair")
    counts, best = pairs["count"].to_numpy(np.int64), pairs["best"].to_numpy(np.int64)
    sizes = texts["places"].map(len).to_numpy() // 4
    place = np.frombuffer(b"".join(texts["places"]), "<u4")
    times = np.frombuffer(b"".join(texts["times"]), "<u4").astype(np.int64)
    starts = np.cumsum(sizes) - sizes  # every text has a link
    out = texts.drop(columns=["places", "times", "block"])
    return out.assign(n_best=np.add.reduceat(times * best[place], starts), count_sum=np.add.reduceat(times * counts[place], starts))


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Measures of every row of ``docs`` (``doc_id``, ``text``), and the corpus's linked id pairs.

    ``tokenizer`` (A) is the JSON text of a byte-level tokenizer and encodes a
    blank and the text; ``model`` (B) is a SentencePiece model, which adds that
    blank itself. A token of A and one of B are linked where they share bytes.

    The first result has ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    of groups between places where tokens of both end (``n_groups``) and of
    links, ``n_best`` (links whose pair is the most frequent of its A id, ties
    included), ``count_sum`` (pair counts over all links) and
    ``groups_sha256``. Null and empty texts, and those that either tokenizer
    does not give back, have zeros and an empty hash. Repeated rows count as
    documents of their own. The second result has ``a_id``, ``b_id``, ``count``
    (documents that hold the pair linked) and ``best``.
    """
    spark = docs.sparkSession
    docs, path = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), new_work_dir(spark, "aligned-texts")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    _align_texts(texts.select("text", text_key(F.col("text")).alias("key"), "copies"), tokenizer, model).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/blocks")
    listed, aligned = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/blocks")

    listed = listed.where("pairs is not null").select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "documents")))
    counts = listed.groupBy("pair").agg(F.sum("documents").alias("count"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as B has pieces, at most
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_a))
    counts.write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs")

    aligned = aligned.where("key is not null").select("block", *[c.split()[0] for c in TEXT_SCHEMA.split(", ")], "places", "times")
    in_block = listed.select("block", "pair").join(counts, "pair")
    measures = aligned.groupBy("block").cogroup(in_block.groupBy("block"))
    measures = measures.applyInPandas(_sum_counts, f"{TEXT_SCHEMA}, n_best long, count_sum long")
    measures.write.parquet(f"{path}/texts")
    measures = spark.read.parquet(f"{path}/texts")

    frequent = F.col("copies") * FREQUENT >= F.lit(measures.agg(F.sum("copies")).first()[0] or 0)
    parts = measures.select("*", F.explode(F.sequence(F.lit(0), F.when(frequent, SLICES - 1).otherwise(0))).alias("slice"))
    keyed = docs.select("doc_id", F.when(F.col("text") != "", text_key(F.col("text"))).alias("key"))
    keyed = keyed.join(F.broadcast(measures.where(frequent).select("key", F.lit(True).alias("frequent"))), "key", "left").select(
        "doc_id",
        F.coalesce("key", F.unhex(F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256))).alias("key"),
        F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).otherwise(0).cast("int").alias("slice"),
    )
    found = keyed.join(parts, ["key", "slice"], "left").select(
        "doc_id", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
    ids = F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("b_id")
    return found, counts.select(*ids, "count", "best")
