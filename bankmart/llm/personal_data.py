"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers that
stand by themselves. They miss those that run into other numbers or lack a part,
such as a phone number without its country code. The field reads a stretch of
words that hold digits or an at sign. Each span of up to ``LONGEST`` tokens is a
candidate, scored as a whole by its shape, number of digits, checksum and
neighbours; dynamic programming over the stretch then chooses boundaries and
kinds together. Spans of the patterns are fixed members of every choice, and
only what looks like a span that was learned from can join them.

The field learns from the patterns: from stretches in which they found or did
not find something, from pairs of found spans set side by side, and from phone
numbers whose country code was taken away.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from math import exp, inf, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 1000  # distinct stretches learned from, those with the smallest hashes in the corpus
PIECE = 200  # characters of a stretch that are learned from at once; long ones give several pieces
LONGEST = 20  # tokens of a span
EPOCHS, RATE, DECAY = 6, 0.5, 1e-3

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s[^\s0-9@]*+[0-9@]\S*+)*+")
TOKEN = re.compile(r"[0-9]++|[A-Za-z]++|[^\W0-9_A-Za-z]++|.", re.S)


class Span(NamedTuple):
    kind: int  # place in KINDS
    begin: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others, as on payment cards."""
    doubled = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits)))
    return doubled % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= len(NOT_DIGIT.sub("", text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and place: the leftmost that do not overlap others of their kind.

    Takes time in proportion to the text, whatever it holds.
    """
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        # What stands before an at sign is read backwards, so no character is read for each place a match may begin.
        local = LOCAL.match(text[end:at][::-1]).end()
        match = DOMAIN.match(text, at) if local else None
        if match:
            end = match.end()
            found.append(Span(0, at - local, end))
        else:
            end = at + 1
        at = text.find("@", end)
    for kind, pattern, valid in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def _sign(character: str) -> str:
    """9 for a digit, a for another letter, a blank for white space; other characters and none stand for themselves."""
    return "9" if "0" <= character <= "9" else "a" if character.isalpha() else " " if character.isspace() else character


class Stretch:
    """The tokens of a text and the candidate spans among them, only those of known ``shapes`` if these are given."""

    def __init__(self, text: str, shapes: set[str] | None = None):
        self.text = text
        self.ends = [0, *(m.end() for m in TOKEN.finditer(text))]
        self.signs = "".join(_sign(text[i]) for i in self.ends[:-1])
        self.candidates = []  # (last token + 1, first token), in order of the last
        for j in range(1, len(self.ends)):
            if self.signs[j - 1] not in "9a":
                continue
            for i in range(max(j - LONGEST, 0), j):
                shape = self.signs[i:j]
                if shape in shapes if shapes is not None else shape[0] in "9a+(" and ("9" in shape or "@" in shape):
                    self.candidates.append((j, i))

    def features(self, j: int, i: int) -> list[str]:
        """What the span of tokens i to j - 1 looks like as a whole (the first feature sums it up), and what stands beside it."""
        begin, end, shape = self.ends[i], self.ends[j], self.signs[i:j]
        text = self.text[begin:end]
        digits = NOT_DIGIT.sub("", text)
        valid = "email" if "@" in text and pattern_spans(text) == [(0, 0, len(text))] else ""
        if shape == "9.9.9.9":
            valid = f"ip {is_ip(text)}"
        elif len(digits) > 15 and set(shape) <= set("9 -"):
            valid = f"card {is_card(text)}"
        size = min(len(digits), 20)
        sides = f"before {_sign(self.text[begin - 1 : begin])}", f"after {_sign(self.text[end : end + 1])}"
        return [f"{valid or shape} {size}", "any", f"shape {shape}", f"digits {size}", f"valid {valid}", *sides]


class SpanField:
    """A semi-Markov conditional random field over the tokens of a stretch; tokens outside spans score 0."""

    def __init__(self):
        self.places: dict[str, int] = {"": 0}  # of features among the weights; the first, 0, is for unknown ones
        self.weights = np.zeros((1, len(KINDS)))
        self.shapes: set[str] = set()  # of learned spans
        self.looks: dict[str, set[int]] = {}  # what sums up learned spans, with their kinds

    def _best(self, stretch: Stretch, scores: list[list[float]]) -> list[tuple[int, int, int]]:
        """(kind, first token, last token + 1) of the spans with the highest total score."""
        best, back, k = [0.0], [None], 0
        for j in range(1, len(stretch.ends)):
            top, way = best[j - 1], None
            while k < len(stretch.candidates) and stretch.candidates[k][0] == j:
                i, score = stretch.candidates[k][1], max(scores[k])
                if best[i] + score > top:
                    top, way = best[i] + score, (scores[k].index(score), i, j)
                k += 1
            best.append(top)
            back.append(way)
        spans, j = [], len(back) - 1
        while j > 0:
            if back[j]:
                spans.append(back[j])
            j = back[j][1] if back[j] else j - 1
        return spans[::-1]

    def spans(self, text: str, fixed: list[Span]) -> list[Span]:
        """The best spans of a stretch among which are all of ``fixed``, as long as these do not overlap each other."""
        stretch = Stretch(text, self.shapes)
        token = {end: i for i, end in enumerate(stretch.ends)}
        bound = {(token[s.end], token[s.begin]): s.kind for s in fixed}
        features = {c: stretch.features(*c) for c in stretch.candidates if c not in bound}
        stretch.candidates = sorted([*bound, *(c for c, f in features.items() if f[0] in self.looks)])
        scores = []
        for c in stretch.candidates:
            if c in bound:
                scores.append([1e6 if kind == bound[c] else -inf for kind in range(len(KINDS))])
            else:
                score = self.weights[[self.places.get(f, 0) for f in features[c]]].sum(axis=0).tolist()
                scores.append([s if kind in self.looks[features[c][0]] else -inf for kind, s in enumerate(score)])
        return [Span(kind, stretch.ends[i], stretch.ends[j]) for kind, i, j in self._best(stretch, scores)]

    def learn(self, examples: list[tuple[str, list[Span]]]) -> None:
        """Raises the likelihood of each text's spans among all choices, by stochastic gradient steps."""
        prepared = []
        for text, spans in examples:
            stretch = Stretch(text)
            features = [[self.places.setdefault(f, len(self.places)) for f in stretch.features(*c)] for c in stretch.candidates]
            token = {end: i for i, end in enumerate(stretch.ends)}
            true = np.zeros((len(features), len(KINDS)))
            for s in spans:
                if (token.get(s.end), token.get(s.begin)) in stretch.candidates:
                    place = stretch.candidates.index((token[s.end], token[s.begin]))
                    true[place, s.kind] = 1
                    self.shapes.add(stretch.signs[token[s.begin] : token[s.end]])
                    self.looks.setdefault(stretch.features(*stretch.candidates[place])[0], set()).add(s.kind)
            if features:
                prepared.append((stretch, np.array(features), true))
        self.weights = np.zeros((len(self.places), len(KINDS)))
        squares = np.full_like(self.weights, 1e-6)
        order = np.random.default_rng(0)
        for _ in range(EPOCHS):
            for k in order.permutation(len(prepared)):
                stretch, features, true = prepared[k]
                step = np.zeros((len(features), len(KINDS)))
                step += true - self._expected(stretch, self.weights[features].sum(axis=1))
                touched, place = np.unique(features, return_inverse=True)
                gradient = np.zeros((len(touched), len(KINDS)))
                np.add.at(gradient, place.reshape(features.shape), step[:, None, :])
                gradient -= DECAY * self.weights[touched]
                squares[touched] += gradient**2
                self.weights[touched] += RATE * gradient / np.sqrt(squares[touched])
        self.weights[0] = 0

    @staticmethod
    def _expected(stretch: Stretch, scores: np.ndarray) -> np.ndarray:
        """Probability of every candidate and kind over all choices of spans."""
        top = scores.max(axis=1)
        any_kind = (top + np.log(np.exp(scores - top[:, None]).sum(axis=1))).tolist()
        n = len(stretch.ends) - 1
        until, since = [0.0] * (n + 1), [0.0] * (n + 1)

        def total(terms: list[float]) -> float:
            largest = max(terms)
            return largest + log(sum(exp(t - largest) for t in terms))

        ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for (j, i), score in zip(stretch.candidates, any_kind, strict=True):
            ending[j].append((i, score))
            starting[i].append((j, score))
        for j in range(1, n + 1):
            until[j] = total([until[j - 1], *(until[i] + s for i, s in ending[j])])
        for i in range(n - 1, -1, -1):
            since[i] = total([since[i + 1], *(since[j] + s for j, s in starting[i])])
        rest = np.array([until[i] + since[j] - until[n] for j, i in stretch.candidates])
        return np.exp(scores + rest[:, None])


def _without_overlaps(spans: list[Span]) -> list[Span]:
    """Spans from left to right that do not overlap the ones taken before."""
    kept = []
    for s in sorted(spans, key=lambda s: (s.begin, s.kind)):
        if not kept or s.begin >= kept[-1].end:
            kept.append(s)
    return kept


def made_examples(pieces: list[str]) -> list[tuple[str, list[Span]]]:
    """Texts with their spans: the pieces, found spans side by side, and phone numbers without a country code."""
    examples = [(p, _without_overlaps(pattern_spans(p))) for p in pieces]
    alone = [(p[s.begin : s.end], s.kind) for p, spans in examples for s in spans]
    for text, kind in list(alone):
        national = re.sub(r"^\+[0-9]+[ .-]?", "", text)
        if kind == KINDS.index("phone") and len(NOT_DIGIT.sub("", national)) >= 8:
            examples.append((national, [Span(kind, 0, len(national))]))
            alone.append((national, kind))
    alone.sort(key=lambda span: blake2b(span[0].encode()).digest())
    for (a, kind_a), (b, kind_b) in zip(alone, alone[1:], strict=False):
        examples.append((f"{a} {b}", [Span(kind_a, 0, len(a)), Span(kind_b, len(a) + 1, len(a) + 1 + len(b))]))
    return examples


def sampled_pieces(docs: DataFrame, sample: int = SAMPLE) -> list[str]:
    """Distinct pieces of number-holding stretches with the smallest hashes, ``sample`` at most."""

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, str] = {}

        def cut() -> None:
            for piece in sorted(kept, key=kept.get)[sample:]:
                del kept[piece]

        for batch in batches:
            for text in batch["text"]:
                for m in STRETCH.finditer(text):
                    for i in range(0, len(m[0]), PIECE):
                        piece = m[0][i : i + PIECE]
                        kept[piece] = blake2b(piece.encode(), digest_size=8).hexdigest()
                if len(kept) > 4 * sample:
                    cut()
        cut()
        if kept:
            yield pd.DataFrame({"piece": list(kept), "hash": list(kept.values())})

    found = docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInPandas(smallest, "piece string, hash string")
    return [r["piece"] for r in found.distinct().orderBy("hash", "piece").limit(sample).collect()]


def personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in every row of ``docs`` (``doc_id``, ``text``).

    A span has its ``kind`` (see ``KINDS``), its ``begin`` and ``end`` in code
    points and whether a ``pattern`` found it; spans are ordered by kind and
    place. Whole texts are read. Null and empty texts have no spans; repeated
    rows give equal ones. Where the corpus holds nothing to learn from, the
    patterns decide alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    field = SpanField()
    field.learn(made_examples(sampled_pieces(docs, sample)))

    def find(text: str | None) -> list[dict]:
        stretches = list(STRETCH.finditer(text or ""))
        spans = sorted(pattern_spans(text), key=lambda s: s.begin) if stretches else []
        starts, added, beyond = [s.begin for s in spans], [], []
        for m in stretches:
            begin, end = m.span()
            mine = spans[bisect_left(starts, begin) : bisect_left(starts, end)]
            fixed = _without_overlaps([s for s in mine if s.end <= end])
            # Pattern spans that reach into the next stretch or overlap fixed ones keep their place too.
            beyond = [s for s in beyond if s.end > begin] + [s for s in mine if s.end > end]
            taken = beyond + list(set(mine).difference(fixed)) if len(mine) > len(fixed) else beyond
            known = {Span(s.kind, s.begin - begin, s.end - begin) for s in fixed}
            for s in field.spans(m[0], list(known)):
                found = Span(s.kind, begin + s.begin, begin + s.end)
                if s not in known and all(found.begin >= t.end or found.end <= t.begin for t in taken):
                    added.append(found)
        rows = [(s, True) for s in spans] + [(s, False) for s in added]
        return [{"kind": KINDS[s.kind], "begin": s.begin, "end": s.end, "pattern": pattern} for s, pattern in sorted(rows)]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [find(t) for t in batch["text"]]})

    return docs.mapInPandas(label, "doc_id long, spans array<struct<kind: string, begin: int, end: int, pattern: boolean>>")
