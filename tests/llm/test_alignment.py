"""Token alignment of small made-up texts against a plain comparison of byte ranges."""

import os
from collections import Counter
from hashlib import sha256
from itertools import product
from pathlib import Path

import pytest

from bankmart.llm import alignment
from bankmart.llm.alignment import MEASURES, align_tokens

TEXTS = [
    None, "", " ", "\n", "one", "two words", "unbelievable 12,345.67 don't", " a  b\n\n c ", "x▁y", "<|endoftext|> <s></s>",
    "é́ 日本 \U0001f642 ﬁ", "\x00 \x01", "tab\t end ", "z" * 3000, " " * 6000 + "x",
]


def plain_alignment(texts):
    """Expected measures of each text, and the pair counts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = Path(os.environ["TOKENIZER_DIR"])
    a_lib = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))

    def ranges(ids, size):
        end = 0
        for i in ids:
            yield i, end, end + size(i)
            end += size(i)

    def b_size(i):
        return 1 if b_lib.is_byte(i) else len(b_lib.id_to_piece(i).replace("▁", " ").encode())

    per_text = []
    for text in texts:
        if not text or "▁" in text:
            per_text.append(None)
            continue
        a = list(ranges(a_lib.encode(" " + text, add_special_tokens=False).ids, lambda i: len(a_lib.id_to_token(i))))
        b = list(ranges(b_lib.encode(text), b_size))
        assert a[-1][2] == b[-1][2] == len(text.encode()) + 1
        links = [(x[0], y[0]) for x, y in product(a, b) if x[1] < y[2] and y[1] < x[2]]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in (a, b)))
            start = end
        per_text.append((len(a), len(b), groups, links))
    counts = Counter(pair for found in per_text if found for pair in set(found[3]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for found in per_text:
        if not found:
            rows.append((0,) * 6 + ("",))
            continue
        n_a, n_b, groups, links = found
        n_best = sum(counts[pair] == best[pair[0]] for pair in links)
        rows.append((n_a, n_b, len(groups), len(links), n_best, sum(counts[p] for p in links), sha256(";".join(groups).encode()).hexdigest()))
    return rows, counts, best


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_byte_ranges(spark, monkeypatch, small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    if small:  # no text is frequent
        monkeypatch.setattr(alignment, "FREQUENT", 1)
    texts = TEXTS + ["the same text"] * 40 + [f"text number {i}, two words" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, copies int")
    folder = Path(os.environ["TOKENIZER_DIR"])
    model = (folder / "piece_bpe_32k.model").read_bytes()
    found, pairs = align_tokens(docs.repartition(3), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), model)
    rows, counts, best = plain_alignment(texts)
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(rows):
        assert tuple(got[i][m] for m in (*MEASURES, "groups_sha256")) == expected, texts[i]
    assert {(r["a_id"], r["b_id"]): (r["count"], r["best"]) for r in pairs.collect()} == {p: (n, n == best[p[0]]) for p, n in counts.items()}
    if small:
        none, pairs = align_tokens(docs.where("text is null or text = ''"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), model)
        assert [r["n_a"] for r in none.collect()] == [0, 0] and pairs.count() == 0
        assert align_tokens(docs.limit(0), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), model)[0].count() == 0
