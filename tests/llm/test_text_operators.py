"""Text operators on small made-up rows, odd ones included, against plain Python or exact round trips."""

import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bankmart.llm import labels, language, near_copies, toxicity, vectors
from bankmart.llm.chats import conversation_digest, read_turns, trained_text, training_examples
from bankmart.llm.columns import word_count
from bankmart.llm.fingerprints import fingerprint, likeness
from bankmart.llm.mixing import apportion, mix_sources
from bankmart.llm.pages import _compare, main_text, page_lines, shared_lines
from bankmart.llm.pieces import Pieces, kept_pieces, piece_ids, piece_texts
from bankmart.llm.shingles import shingle_sets, sketches
from bankmart.llm.token_files import read_token_files, write_token_files
from bankmart.session import new_work_dir

WORDS = np.array([f"w{i}" for i in range(5000)])
ODD_TEXTS = [None, "", " \t\n", "one", "a b c", "a  b\n\n c ", "é\u0301 日本 🙂 ﬁ", "x" * 3000, "don't 12,3 <|endoftext|> ##a b", "\x00 \x01"]


def some_text(seed: int, n: int = 120) -> str:
    return " ".join(WORDS[np.random.default_rng(seed).integers(0, len(WORDS), n)])


def documents(spark, texts):
    """Rows with clashing column names beside doc_id and text; the last row is repeated."""
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, size string, component long, n long")


def tokenizer_file(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], name)


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))}


def test_token_files_give_back_all_ids(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = ODD_TEXTS + [some_text(i) for i in range(20)]
    folder = new_work_dir(spark, "tokens")
    write_token_files(documents(spark, texts), folder, path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    rows = read_token_files(spark, folder).orderBy("start").collect()
    start = 0
    for row, text in zip(rows, [*texts, texts[-1]], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    some = read_token_files(spark, folder, (3, 5)).collect()
    assert sorted(r["doc_id"] for r in some) == [3, 4, 5]
    empty = new_work_dir(spark, "tokens")
    write_token_files(documents(spark, texts).limit(0), empty, path.read_text(encoding="utf-8"))
    assert read_token_files(spark, empty).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)  # components then span several blocks
    draw = np.random.default_rng(3)
    base = draw.standard_normal((60, 16))
    dense = base[0] + 0.1 * draw.standard_normal((40, 16))
    rows = [*base, *dense, base[1], base[1] * 3, *(base[2:20] + 0.05 * draw.standard_normal((18, 16)))]
    rows = [[float(np.float32(x)) for x in v] for v in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group, len(rows)).min(axis=1)
    got = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    for i in range(len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, group[i])
    for i in range(len(rows), len(rows) + len(odd)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_a_pair_beside_a_large_group_is_found(spark, monkeypatch):
    """No sort brings the pair together, and the large group has nearly all links."""
    sort = vectors._sorted_neighbours
    monkeypatch.setattr(vectors, "_sorted_neighbours", lambda *given: sort(*given).where("a < 200 and b < 200"))
    draw = np.random.default_rng(5)
    large, one = draw.standard_normal(32) + 0.05 * draw.standard_normal((200, 32)), draw.standard_normal(32)
    rows = [*large, one, one + 0.01]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["component_id"] for r in vectors.near_vectors(table).collect()}
    assert got == {i: 200 if i >= 200 else 0 for i in range(202)}


def test_tight_groups_with_one_link_are_joined(spark, monkeypatch):
    """Each vector has more links in its own group than its list holds; no audit helps."""
    monkeypatch.setattr(vectors, "AUDITED", 1)
    angles = np.radians([*np.linspace(0, 1, 60), 3.5, 21.5, *np.linspace(24, 25, 60)])  # only 3.5 and 21.5 are near enough
    table = spark.createDataFrame([(i, [float(np.cos(x)), float(np.sin(x))]) for i, x in enumerate(angles)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (0, 61 if i in (60, 61) else 60) for i in range(122)}


def test_piece_ids_equal_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    texts = ODD_TEXTS + [some_text(i) for i in range(5)]
    decoded = piece_texts(piece_ids(documents(spark, texts), model), model).collect()
    assert len(decoded) == len(texts) + 1
    library = Pieces(model).library
    for row in decoded:
        text = texts[row["doc_id"]] or ""
        assert row["text"] == text
        assert list(row["piece_ids"]) == library.encode(text)


def test_a_worker_keeps_the_model_and_known_words():
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    kept_pieces(model).encode(["a known word"])
    assert "\u2581known" in kept_pieces(bytes(bytearray(model)))


def test_viterbi_finds_the_best_split():
    """Logarithms as scores, made up for the pieces of a real model, against a search over all splits."""
    pieces = Pieces(tokenizer_file("piece_bpe_32k.model").read_bytes())
    pieces.merges = False
    scores = -np.random.default_rng(1).uniform(1, 12, len(pieces.scores) - 1)
    pieces.scores, pieces.lowest = np.append(scores, -np.inf), -30.0

    def best(word):
        ids = {"": (0.0, [])}
        for end in range(1, len(word) + 1):
            ways = []
            for begin in range(end):
                piece = pieces.library.piece_to_id(word[begin:end])
                if piece != pieces.unknown:
                    ways.append((ids[word[:begin]][0] + scores[piece], [*ids[word[:begin]][1], piece]))
            ids[word[:end]] = max(ways)
        return ids[word][1]

    for word in ("information", "banana", "a", "unbelievable", "the"):
        assert np.frombuffer(pieces.encode([word])[0], "<i4").tolist() == best("\u2581" + word)


@pytest.mark.parametrize("block", [1024, 8])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = list(ODD_TEXTS)
    for family in range(6):
        words = some_text(family).split()
        for copy in range(10):
            edited = list(words)
            for place in np.random.default_rng([family, copy]).integers(0, len(words), copy // 2):
                edited[place] = f"edit{copy}"
            texts.append(" ".join(edited))
    texts += ["A b C", "Ä b c", "ä b c"]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = near_copies.near_copies(documents(spark, texts)).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), group[i], group[i] == i), texts[i]
    assert near_copies.near_copies(documents(spark, texts).limit(0)).count() == 0


def test_sketches_are_full_and_concentrated():
    a, b, one = shingle_sets([some_text(1, 1000), some_text(1, 1000)[: 5 * 800], "one"], 5)
    found = sketches([a, b, one], 512)
    assert (found != 2**64 - 1).all()
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((found[0] == found[1]).mean() - true) < 0.08


def test_page_text(spark):
    """Made-up pages: one site frames its articles without naming the parts, another uses an article element."""
    frame = "<body><div class=x1>Home</div><div class=x1>All news</div>{}<div>Read more</div><p>About us</p></body>"
    pages = [(i, f"http://a.org/news/{i}", frame.format(f"<p>Story {i} is <b>lo</b>ng &amp; \n good.<p>End {i}</p>")) for i in range(6)]
    pages.append((6, "http://a.org/news/6", pages[5][2]))  # a copy of its neighbour keeps its text
    marked = '<nav><li>Menu</li></nav><div class="ad">Buy</div><article><h1>T&eacute;</h1><p>Same<br>line<div class="comments"><article>me</article></div></article><footer>f</footer>'
    pages += [(7, "http://b.org/1", marked), (8, "http://b.org/2", marked), (9, None, None), (10, "x", ""), (11, "http://c.org", "<script>if (a<b) '</p>'</script>plain <")]
    got = {r["page_id"]: r for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert got[i]["text"] == f"Story {i} is long & good.\nEnd {i}"
    assert got[6]["text"] == got[5]["text"]
    assert got[7]["text"] == got[8]["text"] == "Té\nSame line"
    assert (got[9]["text"], got[10]["n_chars"], got[11]["text"]) == ("", 0, "plain <")
    assert page_lines("<p class='cookie-notice'>x<p>y") == (["y"], False)
    topics = "<article><section id='social-policy'>a</section><p class='ad-hoc'>b</p><p class='x ad-slot-2'>c</p></article>"
    assert page_lines(topics) == (["a", "b"], True)
    assert page_lines("<a " * 300_000 + "<! " * 300_000)[1] is False  # unclosed tags take one pass
    assert shared_lines(list("abcbd"), list("bxcdb")) in ([1, 2, 3], [1, 2, 4])


def test_chats_are_read_back(spark):
    """Made-up turns; texts hold the template's own marks and backslashes."""
    hard = ["</turn>", "\\</turn>\n<turn user>\n", "a\\", "", None, "\\\\<turn ", "\n</turn>\n"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)]
    turns += [(2, 0, "a >\n<b", "x"), (2, 0, "a >\n<b", "x"), (None, 1, None, "y"), (3, 0, "assistant", "z")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("end", F.lit(1))
    examples = training_examples(table)
    rows = examples.select("*", read_turns(examples["text"]).alias("turns"), trained_text(examples).alias("reply"))
    first = rows.where("conv_id = 1").orderBy("example").collect()
    assert [len(r["turns"]) for r in first] == [2, 4, 6, 7]
    assert [r["reply"] for r in first] == [hard[1], "", hard[5], ""]
    assert [t["text"] for t in first[-1]["turns"]] == [t or "" for t in hard]
    got = {r["conv_id"]: r for r in conversation_digest(examples).collect()}
    assert got[2]["n_turns"] == 2 and got[None]["n_turns"] == 1 and got[3]["loss_chars"] == 1
    assert got[2]["turns_sha256"] == hashlib.sha256(b"a >\n<b\nx\n" * 2).hexdigest()
    assert training_examples(table.limit(0)).count() == 0


def test_copies_of_a_page_lose_the_same_lines():
    """A made-up site: one page, 25,000 copies of another, one more page."""
    lines = [["Home", "a long story"]] + [["Home", "another long story"]] * 25_000 + [["Home", "the last story"]]
    site = pd.DataFrame({"page_id": range(len(lines)), "host": "a.org", "lines": lines})
    found = pd.concat(_compare(iter([site[:12_000], site[12_000:]])))
    assert found["page_id"].tolist() == site["page_id"].tolist() and all(d == [0] for d in found["drop"])


def test_articles_are_compared_too(spark):
    """Made-up pages with an article element: the box that all share goes, the paragraph that they share stays."""
    page = "<nav>Menu</nav><main><div class=x1>Follow this site</div><p>Story {}, told at some length</p><p>As we said.</p><div>Note {}</div></main>"
    pages = [(i, f"http://a.org/{i}", page.format(i, i)) for i in range(3)] + [(3, "http://b.org/", page.format(3, 3))]
    site = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: r["text"] for r in main_text(site).collect()}
    assert got[1] == "Story 1, told at some length\nAs we said.\nNote 1"
    assert got[3] == "Follow this site\nStory 3, told at some length\nAs we said.\nNote 3"  # nothing to compare with


def test_length_makes_no_text_toxic():
    assert toxicity.noisy_or(np.full(100_000, -6.0)) < 0.01 < 0.5 < toxicity.noisy_or(np.array([-6.0, 1.0]))
    assert toxicity.noisy_or(np.array([])) == 0


def test_toxicity_finds_documents_and_sentences(spark):
    """Labels follow one made-up word, in forms that differ between the learned and the scored documents."""
    texts = [f"{some_text(i, 30)}. {'grumpf' + 'abcdefgh'[i % 8] if i % 3 == 0 else 'fine'} {some_text(-i + 900, 5)}. End" for i in range(400)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labelled = docs.where("doc_id < 300").withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))
    got = {r["doc_id"]: r for r in toxicity.toxicity(docs, labelled).collect()}
    held_out = range(300, 400)
    assert np.mean([got[i]["predicted"] == (i % 3 == 0) for i in held_out]) >= 0.95
    for i in held_out:
        if i % 3 == 0 and got[i]["predicted"]:
            assert any("grumpf" in texts[i][s["begin"] : s["end"]] for s in got[i]["offending"])
    assert got[400]["score"] == got[401]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["score"] for r in toxicity.toxicity(docs, labelled.limit(0)).collect()} == {0.0}


def test_labels_of_the_same_documents_need_no_text(spark):
    """The same rows are chosen as from labelled texts."""
    docs = documents(spark, [some_text(i, 9) for i in range(60)]).select("doc_id", "text")
    kinds = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in [*range(50), 3]], "doc_id long, kind int")
    apart = labels.labelled_sample(docs, "kind", 10, kinds)
    together = labels.labelled_sample(docs.join(kinds, "doc_id"), "kind", 10)
    assert apart.values.tolist() == together.values.tolist() and len(apart) >= 20


def test_samples_take_whole_texts_within_their_bounds(spark, monkeypatch):
    monkeypatch.setattr(labels, "CHARACTERS", 10_000)
    texts = ["x" * n for n in (900, 4000, 200, 20_000, 0, 300)] + ["y" * 50] * 30
    docs = documents(spark, texts).dropDuplicates(["doc_id"]).withColumn("kind", F.substring("text", 1, 1))
    found = labels.labelled_sample(docs, "kind", 20)
    lengths = {kind: sorted(map(len, some["text"])) for kind, some in found.groupby("label")}
    assert lengths.pop("", []) == [] and lengths == {"x": [200, 300, 900, 4000], "y": [50] * 20}


def test_languages_are_told_apart(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghija"}
    texts, langs = [], []
    for i in range(150):
        lang = sorted(letters)[i % 3]
        texts.append("".join(np.random.default_rng(i).choice(list(letters[lang] + " "), 60 if i else 9000)))
        langs.append(lang)
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labelled = docs.where("doc_id < 90").withColumn("lang", F.get(F.array(*map(F.lit, sorted(letters))), (F.col("doc_id") % 3).cast("int")))
    got = {r["doc_id"]: r for r in language.identify_language(docs, labelled).collect()}
    assert np.mean([got[i]["lang_pred"] == langs[i] for i in range(90, 150)]) >= 0.95
    assert [got[150 + i]["lang_pred"] for i in (0, 1, 2, 9)] == ["und"] * 4
    assert {r["lang_pred"] for r in language.identify_language(docs, labelled.limit(0)).collect()} == {"und"}


def test_fingerprints_estimate_likeness(spark):
    texts = [some_text(i, n) for i, n in enumerate([400] * 10 + [40] * 10)]
    pairs = [(t, " ".join(t.split()[: len(t.split()) * 3 // 4])) for t in texts]
    pairs += [("", None), ("a b", ""), ("a b", "A  b\n"), ("one", "two")]
    df = spark.createDataFrame(pairs, "a string, b string")
    a, b = fingerprint(df["a"]), fingerprint(df["b"])
    got = [r[0] for r in df.select(likeness(a, b)).collect()]
    true = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs[:20]]
    assert np.abs(np.array(got[:20]) - true).max() < 0.2 and abs(np.mean(np.array(got[:20]) - true)) < 0.03
    assert got[20:23] == [1, 0, 1] and got[23] < 0.05


def test_apportionment_follows_highest_quotients(spark):
    for seed, seats in ((1, 50), (2, 7), (3, 1000), (4, 0)):
        votes = np.random.default_rng(seed).pareto(1, 12) * 100
        quotients = sorted(((-v / (2 * s + 1), i) for i, v in enumerate(votes) for s in range(seats)))[:seats]
        expected = np.bincount([i for _, i in quotients], minlength=12).tolist() if seats else [0] * 12
        rows = [(i, 0, float(v), seats) for i, v in enumerate(votes)]
        df = spark.createDataFrame(rows, "party int, g int, votes double, seats long")
        got = {r["party"]: r["quota"] for r in apportion(df, ["party"], ["g"], "votes", "seats").collect()}
        assert [got[i] for i in range(12)] == expected


def test_mixing_meets_targets(spark):
    rows = [(i, some_text(i, 50 + i % 70), ("a", "b", "c", None)[min(i % 7, 3)]) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    mixed = mix_sources(docs, word_count(docs["text"]), slice_docs=100, slice_words=5000, block_words=64)
    got = mixed.select("document.*", *[F.col(c).alias(f"_{c}") for c in mixed.columns[1:]]).toPandas()
    assert len(got) == len(rows) and (got["_taken"] <= 2 * got["_size"]).all()
    total = got["_size"].sum()
    by = got.groupby(got["source"].fillna("~"))
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, "~": 2}
    limits, targets, left = by["_size"].sum() * 2.0, {}, total * 1.5
    while True:  # fills sources by weight until none is above its limit
        free = {s: weights[s] for s in weights if s not in targets}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in share if share[s] > limits[s]]
        if not full:
            targets |= share
            break
        for s in full:
            targets[s] = limits[s]
            left -= limits[s]
    for source, some in by:
        assert some["_target"].iloc[0] == pytest.approx(targets[source])
        assert abs(some["_taken"].sum() - targets[source]) <= 0.03 * targets[source] + 64
    again = mix_sources(docs.repartition(7), word_count(docs["text"]), slice_docs=100, slice_words=5000, block_words=64)
    assert sorted(again.select("document.doc_id", "taken").collect()) == sorted(zip(got["doc_id"], got["_taken"], strict=True))
    assert mix_sources(docs.limit(0), word_count(docs["text"])).count() == 0
