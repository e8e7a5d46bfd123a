"""Duplicate groups, benchmark leaks and web archives against plain versions, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from telemetron.llm.decontamination import leaked_items
from telemetron.llm.exact_duplicates import exact_duplicates
from telemetron.llm.near_duplicates import near_duplicates
from telemetron.llm.rows import stored, with_place, without_places
from telemetron.llm.web_archive import read_archive, write_archive
from telemetron.session import work_dir

DOCS = "doc_id long, text string, place string"  # an extra column with a clashing name


@pytest.fixture(scope="module")
def table(spark):
    """Writes rows as a table of files, as the operators expect."""
    def write(data, schema=DOCS):
        path = work_dir(spark, "test-table")
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(path)
        return spark.read.parquet(path)
    return write


def test_exact_duplicates_with_nulls_case_and_ties(table):
    docs = table([(1, "Same", "x"), (5, "sAME", None), (3, "same ", "x"), (4, None, "x"), (7, "", "x"), (None, "É", "x"), (8, "é", "x"), (8, "é", "x")])
    got = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 5, 2, False), (5, 5, 2, True), (3, 3, 1, True), (4, 7, 2, False), (7, 7, 2, True), (None, None, 1, True), (8, 8, 2, False), (8, 8, 2, True)], key=str)


def test_exact_duplicates_with_colliding_digests(table):
    docs = table([(i, f"text {i % 7}", "x") for i in range(40)])
    got = exact_duplicates(docs, digest=lambda text: F.length(text)).select("doc_id", "keep_id", "group_size").collect()
    same = {i: [k for k in range(40) if k % 7 == i % 7] for i in range(40)}
    assert {tuple(r) for r in got} == {(i, max(same[i]), len(same[i])) for i in range(40)}


def test_rows_are_found_again_when_files_are_split_otherwise(spark):
    path = work_dir(spark, "test-splits")
    spark.range(1200).selectExpr("id doc_id", "repeat(uuid(), 9) text").repartition(12).write.parquet(path)
    docs = spark.read.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        dropped = stored(with_place(docs).where("doc_id % 3 = 0").select("place"), work_dir(spark, "test-dropped"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.doc_id for r in without_places(docs, dropped).collect()} == {i for i in range(1200) if i % 3}


def brute_force_groups(docs):
    sets = {}
    for key, text in docs:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_near_duplicates_equal_brute_force(table):
    rng = random.Random(3)
    docs, words = [], [f"w{i}" for i in range(400)]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice((3, 7, 30, 120, 700)))]
        for _ in range(12):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(text) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append((len(docs), " ".join(copy), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "one two", "x"), (903, "ONE  two\n", "x")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(docs)).collect()}
    assert got == brute_force_groups([d[:2] for d in docs])


def test_leaks_are_found_with_replaced_words_and_not_elsewhere(table):
    rng = random.Random(5)
    prose = lambda n: [f"word{rng.randrange(500)}" for _ in range(n)]
    item = prose(30)
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = table([(1, " ".join(prose(50) + item + prose(9)), "x"), (2, " ".join(prose(20) + changed).upper(), "x"), (3, " ".join(prose(200)), "x"),
                  (4, None, "x"), (5, "before tiny item after", "x")])
    items = table([(7, " ".join(item)), (8, "Tiny item!"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()} == {(1, 7), (2, 7), (5, 8)}


def test_leaks_equal_brute_force_for_every_item_length(table):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(60)}"
    items, docs = [], []
    for length in range(1, 21):
        for replaced in range(4):
            item = [word() for _ in range(length)]
            copy = list(item)
            for i in rng.sample(range(length), min(replaced, length)):
                copy[i] = "other"
            items.append((len(items), " ".join(item)))
            docs.append((len(docs), " ".join([word() for _ in range(20)] + copy + [word() for _ in range(20)]), "x"))
    expected = set()
    for item_id, item in items:
        words = item.split()
        size = min(13, len(words))
        for doc_id, text, _ in docs:
            there = text.split()
            if any(5 * sum(a == b for a, b in zip(words[i:i + size], there[k:k + size], strict=True)) >= 4 * size
                   for i in range(len(words) - size + 1) for k in range(len(there) - size + 1)):
                expected.add((doc_id, item_id))
    got = {(r.doc_id, r.item_id) for r in leaked_items(table(docs), table(items, "item_id long, text string")).collect()}
    assert got == expected and len(expected) > 100


def test_archive_round_trip_with_revisits(spark, table):
    long = "<p>é</p>" * 200
    pages = table([(1, "http://a/ü", long), (9, None, long), (3, "u\r\nX: y", "small"), (4, "u", "small"), (5, "u", None)], "page_id long, url string, html string")
    got = {r.id: r for r in read_archive(write_archive(pages, work_dir(spark, "test-archive"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 9), 9: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert bytes(got[9].payload).decode() == long and got[1].payload_bytes == len(long.encode()) and bytes(got[5].payload) == b""


def test_empty_tables(table):
    none = table([], DOCS)
    items = table([(1, "a b c")], "item_id long, text string")
    assert exact_duplicates(none).count() == near_duplicates(none).count() == leaked_items(none, items).count() == 0
