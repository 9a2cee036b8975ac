"""Token ids of documents in compressed files that open one document at a time.

Documents lie in ascending order of id in Parquet files, packed into blocks.
A row is a block: the documents' ids, their numbers of tokens, the offsets of
their frames and the frames themselves. A frame is one document's token ids as
little-endian unsigned integers, compressed on its own with a zstandard
dictionary that all documents share, so a short document compresses well and
is read without its neighbours. Each block names its dictionary by hash; the
dictionary is stored beside the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_BYTES, BLOCK_DOCS = 4 << 20, 4096
DICTIONARY_BYTES = 64 << 10
HALF_CACHE_BYTES, ENTRY_BYTES = 48 << 20, 200
# The dictionary is trained on the first SAMPLE_IDS ids of SAMPLE_DOCS documents, chosen by a hash of their ids.
SAMPLE_DOCS, SAMPLE_IDS = 1000, 4096
BLOCK_SCHEMA = """part int, first_id long, last_id long, start_in_part long, doc_ids array<long>,
    n_tokens array<long>, offsets array<long>, frames binary, id_bytes int, dictionary string"""


class WordTokens(dict):
    """Serialized token ids of text, encoded word by word.

    Byte-level byte-pair encoding never joins a blank before a word with what
    stands before that blank. So a text's ids are those of its words, each with
    its blank, and each distinct word is encoded once while it is kept. Texts
    with several white space characters in a row are encoded whole. Words are
    kept in two halves: when the younger one is full, it becomes the older
    one, and words that have not been used since are forgotten.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        # A token is written with one sign for each of its bytes.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, self.type).tobytes() for f in found]

    def _add(self, words: set[str]) -> None:
        known = words.intersection(self.older)
        self.update(zip(known, map(self.older.__getitem__, known), strict=True))
        new = words.difference(known)
        first = [w for w in new if w[:1] != " "]  # of a text
        self.update(zip(first, self._encode(first), strict=True))
        new = list(new.difference(first))
        size = self.type.itemsize
        for i in range(0, len(new), 1000):  # many as one text, cut by their lengths in bytes
            some = new[i : i + 1000]
            data = self._encode(["".join(some)])[0]
            until = np.cumsum([len(w.encode()) for w in some])
            places = (np.searchsorted(np.cumsum(self.lengths[np.frombuffer(data, self.type)]), until) + 1) * size
            places = places.tolist()
            self.update(zip(some, [data[a:b] for a, b in zip([0, *places[:-1]], places, strict=True)], strict=True))
        self.held += sum(map(len, words)) * 3 + ENTRY_BYTES * len(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and a closing 0."""
        if self.held > HALF_CACHE_BYTES:  # bounds memory; ids do not change
            self.older = dict(self)
            self.clear()
            self.held = 0
        split = [t.replace(" ", "\0 ").split("\0") for t in texts]
        found = [list(map(self.get, words)) for words in split]
        new = {w for words, ids in zip(split, found, strict=True) for w, x in zip(words, ids, strict=True) if x is None}
        gaps = {w for w in new if (c := w[1:2]) <= " " or c > "~" and c.isspace()}
        self._add(new.difference(gaps))
        out, end = [], bytes(self.type.itemsize)
        for text, words, ids in zip(texts, split, found, strict=True):
            if "\0" in text or not gaps.isdisjoint(words):
                out.append(self._encode([text])[0] + end)
            else:
                out.append(b"".join([self[w] if x is None else x for w, x in zip(words, ids, strict=True)]) + end)
        return out


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """Serialized words; a worker process that serves several tasks keeps them."""
    return WordTokens(tokenizer)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the ids of sampled documents; empty if they are too few to train on."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.substring("text", 1, 4 * SAMPLE_IDS))
    words = WordTokens(tokenizer)
    ids = words.encode([row[0] for row in texts.limit(2 * SAMPLE_DOCS).collect()])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x[: SAMPLE_IDS * words.type.itemsize] for x in ids]).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encodes whole texts and writes ``path/blocks`` and ``path/dictionary``.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); ``tokenizer``
    is the JSON text of a byte-level tokenizer. Every document ends with id 0.
    Rows that repeat an id are written as documents of their own; rows without
    an id come first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer)
    name = dictionary_hash(dictionary)
    docs.sparkSession.createDataFrame([(name, dictionary)], "dictionary string, content binary").write.parquet(
        f"{path}/dictionary"
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        part, start, tokens = TaskContext.get().partitionId(), 0, 0
        ids, counts, frames, held = [], [], [], 0

        def block() -> pd.DataFrame:
            offsets = np.cumsum([0, *map(len, frames)])
            row = (part, ids[0], ids[-1], start, ids, counts, offsets, b"".join(frames), words.type.itemsize, name)
            return pd.DataFrame([row], columns=[x.split()[0] for x in BLOCK_SCHEMA.split(",")])

        for docs in batches:
            texts = docs["text"].tolist()
            for first in range(0, len(texts), 200):
                some = words.encode(texts[first : first + 200])
                for doc_id, data in zip(docs["doc_id"].iloc[first : first + 200], some, strict=True):
                    ids.append(None if pd.isna(doc_id) else int(doc_id))
                    counts.append(len(data) // words.type.itemsize)
                    frames.append(compressor.compress(data))
                    held, tokens = held + len(frames[-1]), tokens + counts[-1]
                    if held >= BLOCK_BYTES or len(ids) >= BLOCK_DOCS:
                        yield block()
                        start, ids, counts, frames, held = tokens, [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInPandas(pack, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None) -> DataFrame:
    """Documents from token files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian uint32).

    With ``doc_ids`` (first, last) only blocks that may hold these are read,
    and only their frames are decompressed.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.max(F.col("start_in_part") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    dictionaries = {row[0]: row[1] for row in spark.read.parquet(f"{path}/dictionary").collect()}
    if doc_ids:
        blocks = blocks.where(F.col("last_id").isNull() | ((F.col("first_id") <= doc_ids[1]) & (F.col("last_id") >= doc_ids[0])))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = {}
        for blocks in batches:
            for b in blocks.itertuples():
                if b.dictionary not in readers:
                    content = bytes(dictionaries[b.dictionary])
                    if dictionary_hash(content) != b.dictionary:
                        raise ValueError(f"the dictionary {b.dictionary} was altered")
                    shared = zstandard.ZstdCompressionDict(content) if content else None
                    readers[b.dictionary] = zstandard.ZstdDecompressor(dict_data=shared)
                counts = np.asarray(b.n_tokens)
                starts = b.before + b.start_in_part + np.cumsum(counts) - counts
                ids = pd.Series(b.doc_ids, dtype="Int64")
                wanted = range(len(ids)) if not doc_ids else np.flatnonzero(ids.between(*doc_ids).fillna(False))
                for some in np.array_split(np.asarray(wanted, int), len(wanted) // 500 + 1):
                    data = [readers[b.dictionary].decompress(b.frames[b.offsets[i] : b.offsets[i + 1]]) for i in some]
                    wide = [np.frombuffer(x, f"<u{b.id_bytes}").astype("<u4").tobytes() for x in data]
                    yield pd.DataFrame({"doc_id": ids.iloc[some], "start": starts[some], "n_tokens": counts[some], "ids": wide})

    return blocks.join(F.broadcast(starts), "part").mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")
