"""SentencePiece encoding and decoding in numpy.

A text is cut into words, each with the blanks before it, and every distinct
word is encoded once. Words of equal length advance together: hashes of all
their substrings are looked up in the sorted hashes of the model's pieces.
For a unigram model, Viterbi then finds each word's best split: at every place
the best score of all pieces that end there, with a pointer back. A model of
byte-pair merges does not choose the best sum of scores, so for it the best
neighbouring pair of each word is merged, step by step. Both give the ids that
the model's own library gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "\u2581"  # stands for a space inside pieces
WORD = re.compile(rf"{BLANK}*[^{BLANK}]*")
LONGEST = 48  # longer words are rare and go to the library one by one
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces(dict):
    """Piece ids of words (as little-endian int32), kept while there is room."""

    def __init__(self, model: bytes):
        self.library = sp = SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        normal = [i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        scores = np.array([sp.get_score(i) for i in every], np.float64)
        self.merges = bool((scores[normal] == np.round(scores[normal])).all())  # ranks of merges, not logarithms
        self.scores = np.append(scores, -np.inf).astype(np.float32)
        self.lowest = scores[normal].min() - UNKNOWN_PENALTY
        names = [sp.id_to_piece(i) for i in normal]
        lengths, keys = np.array([len(name) for name in names]), np.empty(len(names), np.uint64)
        for length in np.unique(lengths):
            some = np.flatnonzero(lengths == length)
            keys[some] = self._keys(self._codes([names[i] for i in some]))[:, -1]
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal, np.int32)[order]
        self.maybe = np.zeros(1 << 20, bool)  # most substrings are no pieces: their first 20 bits tell
        self.maybe[keys >> np.uint64(44)] = True
        self.longest = lengths.max()
        self.bytes = {sp.id_to_piece(i): i for i in every if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        self.texts = [
            bytes([int(p[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else p.replace(BLANK, " ").encode()
            for i, p in ((i, sp.id_to_piece(i)) for i in every)
        ]
        self.texts[self.unknown] = " \u2047 ".encode()

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)

    @staticmethod
    def _keys(codes: np.ndarray) -> np.ndarray:
        """Hashes of the first 1, 2, ... characters of each row."""
        out, h = np.empty(codes.shape, np.uint64), np.zeros(len(codes), np.uint64)
        for k in range(codes.shape[1]):
            h = (h + codes[:, k] + np.uint64(1)) * STEP
            h = h ^ (h >> np.uint64(29))
            out[:, k] = h
        return out

    def _spans(self, codes: np.ndarray) -> np.ndarray:
        """Id of the piece from place i to place j of each word, -1 where there is none."""
        n, length = codes.shape
        ids = np.full((n, length + 1, length + 1), -1, np.int32)
        for i in range(length):
            keys = self._keys(codes[:, i : i + self.longest])
            row, k = np.nonzero(self.maybe[keys >> np.uint64(44)])
            keys = keys[row, k]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ids[row, i, i + 1 + k] = np.where(self.keys[place] == keys, self.ids[place], -1)
        return ids

    def _viterbi(self, spans: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each word's best split: rows with as many pieces, and where these begin and end."""
        n, length = len(spans), spans.shape[1] - 1
        score = self.scores[spans]
        single = np.arange(length)
        score[:, single, single + 1] = np.maximum(score[:, single, single + 1], self.lowest)
        best, back = np.full((n, length + 1), -np.inf), np.zeros((n, length + 1), int)
        best[:, 0] = 0
        for end in range(1, length + 1):
            through = best[:, :end] + score[:, :end, end]
            back[:, end] = through.argmax(axis=1)
            best[:, end] = through.max(axis=1)
        cut, at = np.zeros((n, length + 1), bool), np.full(n, length)
        for _ in range(length + 1):
            cut[np.arange(n), at] = True
            at = back[np.arange(n), at]
        pieces = cut.sum(axis=1)
        for k in np.unique(pieces):
            rows = np.flatnonzero(pieces == k)
            yield rows, np.nonzero(cut[rows])[1].reshape(-1, k)

    def _merge(self, spans: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each word's split after all merges, as from ``_viterbi``."""
        width = spans.shape[1]
        rows, flat = np.arange(len(spans)), self.scores[spans].ravel()
        cuts = np.tile(np.arange(width), (len(spans), 1))
        while len(rows):
            pair = flat[(rows[:, None] * width + cuts[:, :-2]) * width + cuts[:, 2:]]
            going = pair.max(axis=1, initial=-np.inf) > -np.inf
            if not going.all():
                yield rows[~going], cuts[~going]
                rows, cuts, pair = rows[going], cuts[going], pair[going]
            if len(rows):
                keep = np.arange(cuts.shape[1]) != pair.argmax(axis=1)[:, None] + 1
                cuts = cuts[keep].reshape(len(rows), -1)

    def _add(self, words: list[str]) -> None:
        """Encodes words of one length."""
        spans = self._spans(self._codes(words))
        for rows, cuts in (self._merge if self.merges else self._viterbi)(spans):
            ids = spans[rows[:, None], cuts[:, :-1], cuts[:, 1:]]
            data, size = ids.astype("<i4").tobytes(), 4 * ids.shape[1]
            self.update(zip([words[r] for r in rows], [data[i : i + size] for i in range(0, len(data), size)], strict=True))
            for k in np.flatnonzero((ids < 0).any(axis=1)):
                word, ends = words[rows[k]], cuts[k]
                found = [self._or_bytes(i, word[a:b]) for i, a, b in zip(ids[k], ends[:-1], ends[1:], strict=True)]
                self[word] = np.concatenate(found).astype("<i4").tobytes()

    def _or_bytes(self, i: int, text: str) -> list[int]:
        if i >= 0:
            return [i]
        if not self.bytes:
            return [self.unknown]
        return [self.bytes[f"<0x{b:02X}>"] for b in text.encode("utf-8", "replace")]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts."""
        if len(self) > 1_000_000:
            self.clear()
        split = [WORD.findall(BLANK + t.replace(" ", BLANK))[:-1] if t else [] for t in texts]
        # Not ``difference``, which would go through all known words.
        new = sorted([w for w in set().union(*split) if w not in self], key=len)
        lengths = np.array([len(w) for w in new], int)
        for length in np.unique(lengths):
            first, last = np.searchsorted(lengths, [length, length + 1])
            if length > LONGEST:
                for w in new[first:last]:
                    # The library puts a blank before each text; a word starts with its own.
                    self[w] = np.asarray(self.library.encode(w.removeprefix(BLANK)), "<i4").tobytes()
                continue
            size = max(1, 400_000 // (length + 1) ** 2)
            for i in range(first, last, size):
                self._add(new[i : min(i + size, last)])
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids."""
        whole = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return whole.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def kept_pieces(model: bytes) -> Pieces:
    """Pieces and known words; a worker process that serves several tasks keeps them."""
    return Pieces(model)


def piece_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every row of ``docs`` (``doc_id``, ``text``).

    Whole texts are encoded as they are. Null and empty texts have no ids.
    Repeated rows are encoded alike.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = kept_pieces(model)
        for docs in batches:
            for i in range(0, len(docs), 200):
                some = docs.iloc[i : i + 200]
                ids = pieces.encode([t or "" for t in some["text"]])
                yield pd.DataFrame({"doc_id": some["doc_id"], "piece_ids": [np.frombuffer(x, "<i4") for x in ids]})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInPandas(encode, "doc_id long, piece_ids array<int>")


def piece_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``piece_ids``) with the ``text`` that its ids stand for.

    This is the encoded text, but for the sign U+2581, which comes back as a space. Null ids give an empty text.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = kept_pieces(model)
        for docs in batches:
            for i in range(0, len(docs), 200):
                some = docs.iloc[i : i + 200]
                ids = some["piece_ids"].map(lambda x: b"" if x is None else np.asarray(x, "<i4").tobytes())
                yield some.assign(text=ids.map(pieces.decode))

    return encoded.select("doc_id", "piece_ids").mapInPandas(decode, "doc_id long, piece_ids array<int>, text string")
