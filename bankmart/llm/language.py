"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to four
characters, present or not) that they have in common. A few landmark texts
stand for all (Nyström): similarities to them become features for one kernel
ridge regression per language. Scoring a batch of texts is a product of its
n-gram matrix with the landmarks' and one with the regressions' weights. Long
texts are scored in pieces of ``PIECE`` characters, and the pieces' scores are
averaged by length, so no text outgrows the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.labels import labelled_sample

COLUMNS, GRAMS, PIECE = 1 << 14, 4, 2000
SAMPLE_ROWS, LANDMARKS = 600, 160  # documents of each language to learn from; landmarks of all
UNKNOWN = "und"


def presence(pieces: list[str]) -> np.ndarray:
    """Which hashed n-grams each piece holds, as rows of length 1, whatever the other pieces are."""
    gap = " " * (GRAMS - 1)
    text = gap.join([*pieces, ""]).lower()
    if len(text) != sum(map(len, pieces)) + len(gap) * len(pieces):  # some letters have longer lower forms
        pieces = [p.lower() for p in pieces]
        text = gap.join([*pieces, ""])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(p) for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), lengths)
    begins = np.arange(len(owner)) + len(gap) * owner  # n-grams begin inside a piece and end in the gap at the latest
    has = np.zeros((len(pieces), COLUMNS), np.float32)
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, GRAMS + 1):
        gram = (gram[: len(codes) - n + 1] + codes[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(31)
        has[owner, (gram[begins] >> np.uint64(50)).astype(np.int64) % COLUMNS] = 1
    has /= np.sqrt(np.maximum(has.sum(axis=1, keepdims=True), 1))
    return has


def fit(texts: list[str], languages: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Landmarks' n-grams and the weight of each landmark for each language (a row of ``languages``)."""
    # Each text teaches one of its pieces, in turn the first, second, third and so on.
    begins = [i % max(len(t) // PIECE, 1) * PIECE for i, t in enumerate(texts)]
    pieces = [t[a : a + PIECE] for t, a in zip(texts, begins, strict=True)]
    landmarks = presence([pieces[i] for i in np.linspace(0, len(pieces) - 1, min(LANDMARKS, len(pieces))).astype(int)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    useful = values > 1e-6 * values.max()
    project = vectors[:, useful] / np.sqrt(values[useful])
    # Only similarities to landmarks are kept, so memory does not grow with the sample's n-grams.
    x = np.concatenate([presence(pieces[i : i + 100]) @ landmarks.T for i in range(0, len(pieces), 100)]) @ project
    share = languages / languages.sum(axis=1, keepdims=True)  # languages with few documents count as much
    weight = share.max(axis=0)[:, None] * len(texts) / len(languages)
    solved = np.linalg.solve((x * weight).T @ x + ridge * len(texts) * np.eye(x.shape[1]), (x * weight).T @ languages.T)
    return landmarks, project @ solved


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every row of ``docs`` (``doc_id``, ``text``), learned from ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; at most SAMPLE_ROWS
    documents of each language are used. Returns ``doc_id``, ``lang_pred`` (a
    language of ``labelled``) and ``score`` (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text when there is no labelled one. Repeated rows are scored alike.
    """
    sample = labelled_sample(labelled, "lang", SAMPLE_ROWS)
    names = sorted(sample["label"].unique())
    order = np.argsort(sample.groupby("label").cumcount().to_numpy(), kind="stable")  # languages take turns
    texts, label = sample["text"].to_numpy()[order].tolist(), sample["label"].to_numpy()[order]
    landmarks, weights = fit(texts, np.array([label == n for n in names], float)) if names else (None, None)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            texts = [t if names and t and any(map(str.isalpha, t)) else "" for t in docs["text"]]
            totals = np.zeros((len(texts), max(len(names), 1)))
            pieces = ((i, t[a : a + PIECE]) for i, t in enumerate(texts) for a in range(0, len(t), PIECE))
            while some := [p for _, p in zip(range(256), pieces, strict=False)]:
                found = presence([p for _, p in some]) @ landmarks.T @ weights
                np.add.at(totals, [i for i, _ in some], found * [[len(p)] for _, p in some])
            means = np.clip(totals / np.maximum([[len(t)] for t in texts], 1), 0, 1)
            best = means.argmax(axis=1)
            known = [names[b] if t else UNKNOWN for b, t in zip(best, texts, strict=True)]
            yield pd.DataFrame({"doc_id": docs["doc_id"], "lang_pred": known, "score": means.max(axis=1)})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInPandas(score, "doc_id long, lang_pred string, score double")
