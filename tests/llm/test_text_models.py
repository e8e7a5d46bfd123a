"""Packing, chat windows, licences and the trained models, on rows made up for the tests."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from telemetron.llm.chat import chat_windows, formatting_report, read_turns, tokens
from telemetron.llm.language_model import SLOTS, START, count_words, known_words, neighbours, normalised, score_texts, train
from telemetron.llm.licences import scan_licences
from telemetron.llm.packing import UnitTokenizer, pack_documents, tokenizer_file
from telemetron.llm.quality import score_quality
from telemetron.llm.toxicity import score_toxicity
from telemetron.llm.word_vectors import ending_norms, fit_words, slot_features

DOCS = "doc_id long, text string, score string"  # an extra column with a clashing name
ODD_TEXTS = ["", " ", "a  b   c", " \n b ", "a\n ", "it's 'll 42x", "中文 字 ²", "x  \nb", "a <|endoftext|> b", "no" * 5000]


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(tokenizer_file().replace(".tiktoken", ".json"))
    got = [ids.tolist() for ids in UnitTokenizer(tokenizer_file())(pa.array([*ODD_TEXTS, None]))]
    assert got == [reference.encode(t, add_special_tokens=False).ids for t in [*ODD_TEXTS, ""]]


def test_ids_of_stored_documents_equal_the_tokenizers_library(sf001):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(tokenizer_file().replace(".tiktoken", ".json"))
    texts = pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].combine_chunks()
    expected = reference.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)
    for ids, other in zip(UnitTokenizer(tokenizer_file())(texts), expected, strict=True):
        assert ids.tolist() == other.ids


def test_tokenising_takes_little_memory_however_long_the_column_is():
    encode = UnitTokenizer(tokenizer_file())
    texts = pa.array([" ".join(str(i) for i in range(k, k + 1500)) for k in range(0, 450_000, 1500)])  # 3 MB of distinct numbers
    tracemalloc.start()
    try:
        assert sum(len(ids) > 0 for ids in encode(texts)) == 300
        assert tracemalloc.get_traced_memory()[1] < 25_000_000
    finally:
        tracemalloc.stop()


def test_packed_pieces_restore_every_document(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 37 % 3000), "x") for i in range(60)] + [(None, None, None)], DOCS).coalesce(1)
    rows = pack_documents(docs, tokenizer_file(), end_id=1).toPandas()
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 2048
    assert rows[rows.doc_id.isna()].ids.map(bytes).tolist() == [b"\x01\0\0\0"]


def test_chat_windows_keep_their_budgets_in_any_script(spark):
    # Made-up turns: Latin words, text without spaces, and many system turns.
    turns = [(None if c == 2 else c, t, "system" if t % 9 == 0 else "user" if t % 2 else "assistant", ("hello there " * 4, "你好" * 12, "ab|" * 9)[c])
             for c in range(3) for t in range(300)]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), 200, 60, 80)
    sizes = windows.select("conv_id", tokens(F.col("formatted")).alias("n"), F.length("formatted").alias("chars")).collect()
    assert {r.conv_id for r in sizes} == {None, 0, 1}
    # Marks count as three tokens a turn in the budget and as up to eight here.
    assert max(r.n for r in sizes) < 2 * (200 + 60 + 80)
    assert sum(r.chars for r in sizes) < 5 * sum(len(t[3]) + 20 for t in turns)


def test_formatting_report_equals_a_plain_digest(spark):
    import hashlib
    # Made-up turns, with texts that look like the template's marks.
    turns = [(1, 0, "system", "be <|end|> brief"), (1, 1, "user", "\\<|user|>hi"), (1, 2, "assistant", "a\\\\b"), (1, 3, "assistant", None), (None, 0, "assistant", "é")]
    got = {r.conv_id: r for r in formatting_report(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert set(got) == {1, None}
    for conv, r in got.items():
        own = [(t[2], t[3] or "") for t in turns if t[0] == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss) and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()


def test_chat_windows_read_back_every_turn_once(spark):
    texts = ["sys <|end|> \\", "a<", "|>b<\\|", "<|user|>x", "word " * 40, "q", "\\\\<|<|", None, "z"]
    turns = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(2, None, None, None)] * 2
    windows = chat_windows(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), 40, 12)
    assert windows.count() > 4
    for row in read_turns(windows).collect():
        own = [t for t in turns if t[0] == row.conv_id]
        assert [tuple(t) for t in row.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert row.targets == [t[3] or "" for t in own if t[2] == "assistant"]


def test_licences_by_phrase_and_by_notice(spark):
    texts = ["Under the MIT-License, under the mit license", "x This work is licensed under the GNU General Public License,\nversion 3!", "the license of the work", None]
    got = scan_licences(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (8, 2, 0, 4, "mit", "mit"), (13, 0, None, None, "", "gpl-3"), (5, 0, None, None, "", ""), (0, 0, None, None, "", "")]


def test_slot_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(1)
    slots = [rng.integers(1, 30, 50) for _ in range(40)]
    texts = spark.createDataFrame([(s.astype(np.int16).tobytes(),) for s in slots], "slots binary")
    model = normalised(train(texts, np.bincount(np.concatenate(slots), minlength=SLOTS)))
    for before, earlier in ((START, START), (5, 9), (29, START)):
        logs = model.one[before] + model.two[earlier] - model.norm[before, earlier]
        assert abs((10.0 ** logs.astype(float)).sum() - 1) < 1e-4


def test_neighbours_of_a_task_are_counted_before_they_are_shuffled(spark):
    frequent = " ".join(f"w{i}" for i in range(1000))
    texts = spark.createDataFrame([(f"{frequent} {frequent} w0 rare",)] * 50, "text string").coalesce(1)
    rows = neighbours(texts, known_words(count_words(texts))).groupBy("word", "before").agg(F.count("*").alias("parts"), F.sum("times").alias("n"))
    found = rows.collect()
    assert {r.parts for r in found} == {1}
    assert sorted(r.n for r in found)[:1] == [50] and sum(r.n for r in found) == 50 + 100 * (1000 - 958)


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(2)
    text = lambda i: " ".join(f"{'ab'[i % 2]}{rng.randrange(60)}" for _ in range(80))  # two languages
    docs = spark.createDataFrame([(i, text(i), "x") for i in range(400)] + [(400, None, "x")], DOCS)
    rows = score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) and all(r.n_tokens == 81 for r in rows if r.doc_id < 400)


def test_rare_words_score_higher_in_their_usual_phrase(spark):
    # Made-up phrases: a-words follow "left" and b-words follow "right".  a7 and b7 end alike, so they share a slot.
    rng = random.Random(3)
    phrases = [f"left a{i} right b{i}" for i in range(200)] * 12 + [f"f{i} g{i}" for i in range(600)] * 30
    rng.shuffle(phrases)
    docs = [(i, " ".join(phrases[i::300]), "x") for i in range(300)]
    usual, swapped = (" ".join(f"left {a}{i} right {b}{i}" for i in range(200)) for a, b in ("ab", "ba"))
    rows = score_texts(spark.createDataFrame([*docs, (-1, usual, "x"), (-2, swapped, "x")], DOCS), F.col("doc_id") < 0).where("held_out").collect()
    score = {r.doc_id: r for r in rows}
    assert score[-1].n_known == score[-2].n_known == 801 and abs(score[-1].base_score - score[-2].base_score) < 1e-6
    assert score[-1].score - score[-2].score > 400 * 0.3


def test_words_of_an_ending_and_one_unknown_word_sum_to_one(spark):
    rng = np.random.default_rng(5)
    features = slot_features(rng.normal(size=(40, 20)), np.ones(40))
    seen = spark.createDataFrame([(w, w % 3, int(b), 2) for w in range(300) for b in rng.integers(0, 40, 5)], "word long, ending short, before short, times int")
    words = fit_words(seen, features, np.ones(40))
    norms, rows = ending_norms(words, features, 3), words.toPandas()
    assert len(rows) == 300 and (rows.n == 10).all()
    weights = 11 * np.exp(np.stack(rows.vector) @ features.T)
    for ending in range(3):
        assert np.allclose((weights[rows.ending == ending].sum(0) + 1) / 10.0 ** norms[ending], 1, atol=1e-4)


def test_language_model_of_an_empty_table_and_of_nothing_to_learn(spark):
    assert score_texts(spark.createDataFrame([], DOCS), F.lit(False)).count() == 0
    rows = score_texts(spark.createDataFrame([(1, "a b", None), (None, None, None)], DOCS), F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]


def test_language_model_learns_from_every_document(spark):
    # Only one long document says "left right"; in all others the two words are apart.
    text = F.when(F.col("id") == 0, F.lit("left right " * 30_000)).otherwise(F.lit("left a b right c d"))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    asked = spark.createDataFrame([(-1, "left right left right left right"), (-2, "left right")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs.union(asked), F.col("doc_id") < 0).where("held_out").collect()}
    assert score[-1] - score[-2] > 4 * np.log10(0.2)  # of the four words more


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(f"word{rng.randrange(300)}" for _ in range(60)) + "."
    bad = lambda i: i % 4 == 0
    docs = spark.createDataFrame([(i, plain() + "\n" + (plain().upper() + "!! insultword" if bad(i) else plain()), "x") for i in range(400)]
                                 + [(400, None, "x")], DOCS).cache()
    labels = spark.createDataFrame([(i, int(not bad(i)), int(bad(i))) for i in range(400)] + [(401, None, None)], "doc_id long, quality int, toxic int")
    for found, expected in ((score_quality(docs, labels, F.col("id") < 300), lambda i: not bad(i)), (score_toxicity(docs, labels, F.col("id") < 300), bad)):
        rows = found.collect()
        held_out = [r for r in rows if 300 <= r.doc_id < 400]
        assert len(rows) == 401 and sum(r.predicted == expected(r.doc_id) for r in held_out) >= 95
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
