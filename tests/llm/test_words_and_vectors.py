"""Token counts, spelling variants and whitening against plain versions, on rows made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from telemetron.llm.spelling import spelling_variants, text_words
from telemetron.llm.token_counts import SLICE_BYTES, TokenCounter, count_tokens, vocabulary_file
from telemetron.llm.whitening import Spectrum, whiten


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_file())
    return lambda texts: [len(t.ids) for t in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(vocabulary_file())


PARTS = ["a", "b", "'", "'s", "re", "'ll", " ", "  ", "\n", "\t", "\x1c", "　", "1", "²", "é", "é", "中文", "!", "—", "the", " and", "<|endoftext|>", "<|end"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS) | st.characters(exclude_categories=["Cs"]), max_size=25).map("".join), max_size=6))
def test_token_counts_equal_the_library(counter, library, texts):
    assert list(counter(pa.array(texts, pa.string()))) == library(texts)


def test_long_words_and_long_texts(counter, library):
    rng = random.Random(4)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    texts = [word("abcdefghijklmnopqrstuvwxyz", 9000), word("aab", 9000), word("a" * 30 + "h", 9000), "a" * 5001,
             " ".join(word("etaoin\n", 5) for _ in range(SLICE_BYTES // 4))]
    assert list(counter(pa.array(texts))) == library(texts)


def test_token_counts_of_stored_documents(spark, sf001, library):
    docs = count_tokens(spark.read.parquet(f"{sf001}/documents.parquet"), vocabulary_file()).orderBy("doc_id").toPandas()
    stored = pq.read_table(f"{sf001}/documents.parquet").to_pandas().sort_values("doc_id")
    assert docs.n_tokens.tolist() == library(stored.text)
    assert docs.drop(columns="n_tokens").equals(stored.reset_index(drop=True))


def test_token_counts_of_odd_rows(spark):
    rows = [(None, "a b", 7), (1, None, 7), (1, None, 7), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")  # the last name clashes
    assert sorted(map(str, count_tokens(docs, vocabulary_file()).collect())) == sorted(
        ["Row(doc_id=None, text='a b', n_tokens=2)", *["Row(doc_id=1, text=None, n_tokens=0)"] * 2, "Row(doc_id=2, text='', n_tokens=0)"])
    assert count_tokens(docs.limit(0), vocabulary_file()).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force_variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(6)
    counts = {"aaaaaaa": 2, "aaaaaaaa": 25, "aaaabaaa": 2, "aaaaaaaaa": 300, "naïveté": 2, "naiveté": 40, "neïveté": 40, "x" * 3000: 3, "x" * 1500 + "y" + "x" * 1499: 30}
    for _ in range(300):  # few letters, so that many words are near each other
        counts["".join(rng.choice("abé") for _ in range(rng.choice((7, 8, 9))))] = rng.choice((2, 3, 21, 250, 2600))
    uses = [(w, "x") for w, n in counts.items() for _ in range(n)] + [("short", "x"), ("short", "x"), ("onlyonce", "x"), (None, "x"), (None, "x"), ("", "x")]
    got = spelling_variants(spark.createDataFrame(uses, "word string, n string")).collect()  # an extra column with a clashing name
    assert len(got) == len(counts) and {tuple(r) for r in got} == brute_force_variants(counts)


def test_words_of_texts_and_no_words(spark):
    texts = spark.createDataFrame([(1, "Über-ÜBER it's x2y ÉA", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, other string")
    words = text_words(texts)
    assert [r.word for r in words.collect()] == ["Über", "Über", "it", "s", "x", "y", "Éa"]
    assert spelling_variants(words.limit(0)).count() == 0


def test_rank_one_updates_give_the_eigendecomposition():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(90, 12)) * np.linspace(1, 30, 12)
    x[:, 3], x[:, 5], x[40:50] = x[:, 4], 0, x[0]  # equal and empty directions, repeated rows
    spectrum = Spectrum.empty(12)
    for part in np.split(x, 9):
        spectrum = spectrum.plus(len(part), part.mean(0), part - part.mean(0))
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, scatter, atol=1e-12 * scatter.max())
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(12), atol=1e-13)


VECTORS = "vec_id long, embedding array<float>, n string"  # an extra column with a clashing name


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(v) for v in row] for row in rng.normal(size=(400, 6)) * np.array([.1, 1, 2, 3, 4, 5])]
    vectors += [vectors[0]] * 200 + [vectors[1][:4]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    bad = [(900, None, "x"), (901, [1.0, None], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x")]
    got = whiten(spark.createDataFrame([*rows, *bad, (None, vectors[2], None)], VECTORS)).toPandas()

    x = np.floor(256 * np.float32([v + [0.0] * (6 - len(v)) for v in vectors]).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - fit.mean(0)) @ basis[:, :1:-1] / np.sqrt(values[:1:-1])
    table = got.dropna(subset="vec_id").pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(len(vectors))) and np.allclose(np.abs(table), np.abs(white), atol=1e-9)
    assert (got.n == len(fit)).all() and got.identity_error.max() < 1e-9 and got.vec_id.isna().sum() == 4
    assert got[got.component == 1].dropna(subset="vec_id").sort_values("vec_id").deviation.tolist() == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(got.explained[:4], values[:1:-1] / values.sum())


def test_whitening_without_spread_or_rows(spark):
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, VECTORS)).collect()
    assert [tuple(r) for r in one] == [(1, c, 1, 0, None, None, None) for c in (1, 2)] * 3
    assert whiten(spark.createDataFrame([(1, [], "x"), (2, None, "x")], VECTORS)).count() == 0
    far = whiten(spark.createDataFrame([(1, [1e30, 0.0], "x"), (2, [0.0, 0.0], "x")], VECTORS)).where("component = 1").collect()
    assert [r.deviation for r in far] == [None, None] and abs(abs(far[0].whitened) - 1) < 1e-9
