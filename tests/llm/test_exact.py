"""Packing, token files, decontamination and top-k search against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm import decontam, packing, separators, topk
from gavel.llm.tokens import vocabulary_path

TEXTS = ["It's a test, isn't it?", None, "", "İ`é <|endoftext|> <|ENDOFTEXT|>", "word " * 3000, "word " * 3000, "日本語 text.", "x"]


def test_packed_sequences_hold_every_token_once(spark):
    rows = [(None if i == 3 else i % 7, t, "x") for i, t in enumerate(TEXTS * 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    pieces = packing.pack(frame, 512).cache()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t, _ in rows)
    stream = [np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(pieces).orderBy("sequence_id").collect()]
    assert all(len(s) == 512 for s in stream[:-1]) and 0 < len(stream[-1]) <= 512
    docs, parts = [], sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    for r in parts:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and stream[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == ids
        docs = [*docs, ids] if r["start"] == 0 else [*docs[:-1], docs[-1] + ids]
        assert len(docs[-1]) == r["start"] + r["length"] <= r["doc_tokens"]
    assert sorted(docs) == want
    assert packing.pack(frame.limit(0)).collect() == []


def test_document_lengths_in_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(separators, "BLOCK_BYTES", 16)  # documents cross many blocks
    r, want = random.Random(5), []
    for name in ("a", "b", "c", "d"):
        docs = [[r.randint(0, 8) for _ in range(r.choice([0, 1, 7, 8, 40]))] for _ in range(30)] if name != "d" else []
        ids = [x for d in docs for x in (*d, 9)]
        if name == "b":
            ids, docs = [*ids, 1, 2, 3], [*docs, [1, 2, 3]]
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
        want += [(name, i, len(d)) for i, d in enumerate(docs)]
    got = separators.document_tokens(separators.token_blocks(spark, str(tmp_path)), 9).collect()
    assert sorted((r["file"].rsplit("/", 1)[1], r["document"], r["n_tokens"]) for r in got) == want


ITEM = "A farmer named Alice has 12 sheep and buys 30 more sheep from Alice in spring, how many kg of wool will 42 sheep give?"


@pytest.mark.parametrize(("text", "leaked"), [
    (f"Intro words first. {ITEM} And more.", True),
    (ITEM.replace("12", "17").replace("30", "5").replace("Alice", "Bob"), True),
    (ITEM.replace("Alice has", "Bob has"), True),  # a copy but for one mention
    (ITEM.replace("12", "20").replace("30", "20").replace("42", "40"), True),  # different numbers become equal
    ("A farmer has sheep and will buy more of them when spring has come to the valley again", False), ("", False), (None, False)])
def test_questions_with_other_values_are_found(spark, text, leaked):
    documents = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 0)], "doc_id long, text string, words int")
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "too short")], "item_id long, text string")
    assert [r["item_id"] for r in decontam.leaked_items(documents, items).collect()] == [7] * leaked


def test_values_that_do_not_correspond_are_another_question(spark):
    text = "the dog of {} met the cat of {} and then the dog of {} saw the cat of {} again"
    names = [("Ann", "Bob", "Ann", "Bob"), ("Eva", "Tom", "Eva", "Tom"), ("Eva", "Tom", "Tom", "Eva"), ("Eva", "Eva", "Eva", "Eva")]
    documents = spark.createDataFrame([(i, text.format(*n)) for i, n in enumerate(names)], "doc_id long, text string")
    found = decontam.leaked_items(documents, documents.where("doc_id = 0").withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted(r["doc_id"] for r in found) == [0, 1, 3]


def test_short_items_and_items_of_many_numbers_are_found(spark):
    items = ["Who wrote the novel War and Peace?", "Add 12, 7, 45, 9 and 3 to 8.", "Is 7 prime?", "Add 1, 2, 3, 4, 5, 6, 7, 8, 9 and 10 up."]
    rows = [(i, f"Some words before. {t} Some words after.") for i, t in enumerate(items)]
    rows += [(10, "Who wrote the novel War and"), (11, "Add 12, 7, 45, 9 and 3 to 9."), (12, "")]
    found = decontam.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                  spark.createDataFrame([*enumerate(items), (8, ""), (9, None)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(4)]


def test_what_items_share_is_no_leak(spark):
    asked = "Read the question below with care and then choose the one best answer from the list."
    own = ["Which river flows through the old capital of the northern province in spring?",
           "How many legs does a healthy spider have when it leaves its first web?",
           "What do bees bring home from the flowers on the hill behind the farm?"]
    items = [*enumerate(f"{asked} {q}" for q in own), (3, "Yes"), (4, "The end"), (5, asked)]
    texts = [f"Our form said: {asked} Nobody did.", "Yes, that is the end of it. The end", f"{asked} {own[1]}", f"So: {own[2]} Honey.", "", None]
    found = decontam.leaked_items(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 5), (2, 1), (2, 5), (3, 2)]
    assert decontam.leaked_items(spark.createDataFrame([(1, texts[2])], "doc_id long, text string"),
                                 spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 16)
    monkeypatch.setattr(topk, "BINS", 8)
    r = np.random.default_rng(3)
    vectors = r.integers(-9, 9, (150, 5))
    vectors[40:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 5), (900, None), (901, [1, None, 1, 1, 1]), (902, [1]), (910, []), (920, [])]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 10 = 0", 5).collect()
    scores = vectors @ vectors.T
    want = []
    for q in range(0, 150, 10):
        best = sorted((i for i in range(150) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        want += [(q, n + 1, i, scores[q, i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_k(empty, "true").collect() == []


def test_few_candidates_give_few_ranks(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (2, [-5])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(rows.withColumn("score", F.lit(1)), "vec_id = 0").collect())) == [(0, 1, 1, 2), (0, 2, 2, -5)]
