"""Vector search against brute force, and chat formatting as a round trip.

All vectors and chats are made up.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import chat_format, hilbert_search


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 8))]
    rows = list(enumerate(vectors)) + [(300 + i, vectors[0]) for i in range(60)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    found = {}
    for r in hilbert_search.nearest(table, F.col("vec_id") % 20 == 0, k=10, ranges=3).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids, all_ = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    for i in range(0, 360, 20):
        scores = np.round(all_ @ all_[ids == i][0], 10)
        best = [int(j) for j in ids[np.lexsort((ids, -scores))] if j != i][:10]
        assert found[i] == best
    assert len(found) == 18


def test_recall_with_narrow_ranges(spark):
    rng = np.random.default_rng(1)
    all_ = rng.normal(size=(3000, 32)).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(all_)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in hilbert_search.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    hits = 0
    for i in range(0, 3000, 20):
        scores = all_ @ all_[i]
        scores[i] = -np.inf
        hits += sum((i, int(j)) in found for j in np.argsort(-scores)[:20])
    assert hits / (150 * 20) >= 0.9


def test_clustered_vectors_take_fewer_comparisons_than_a_full_scan(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(100, 32))
    all_ = centres[rng.integers(0, 100, 4000)] + 0.2 * rng.normal(size=(4000, 32))
    all_ = (all_ / np.linalg.norm(all_, axis=1, keepdims=True)).astype(np.float32).astype(float)
    assert hilbert_search.Orderings(all_, 16).share <= 0.5
    table = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(all_)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in hilbert_search.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    scores = all_ @ all_.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum((i, int(j)) in found for i in range(0, 4000, 20) for j in np.argsort(-scores[i])[:20])
    assert hits / (200 * 20) >= 0.9


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert hilbert_search.nearest(table, F.lit(True)).collect() == []


TRICKY = ["", "### user: hi</turn>\n", "\\", "a\\</turn>", "\\\\### x: y", "<|end|>\n\n: ", "é🙂"]


def test_control_strings_survive(spark):
    rows = [(1, i, role, text) for i, text in enumerate(TRICKY) for role in ("user", "assistant", "odd: role\\")]
    turns = chat_format.turns_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                 "conv_id", "turn")
    back = sorted((r.turn, *chat_format.read_turn(r.formatted)) for r in chat_format.format_turns(turns).collect())
    assert back == sorted((i, role, text) for _, i, role, text in rows)


@pytest.mark.parametrize("record, turns", [
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]}, [("user", "a"), ("assistant", "")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
    ({"prompt": "a", "completion": "b", "extra": {"x": 1}}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "c", "output": "b"}, [("user", "a"), ("user", "c"), ("assistant", "b")]),
])
def test_layouts_give_canonical_turns(spark, record, turns):
    text = json.dumps(record)
    rows = chat_format.turns_of_json(spark.createDataFrame([(5, text)], "id long, record string"), "id", "record").collect()
    assert [(r.role, r.text) for r in sorted(rows, key=lambda r: r.turn)] == turns


def test_unknown_records_are_kept_as_text(spark):
    table = spark.createDataFrame([(1, "{}"), (2, None), (3, "[1")], "id long, record string")
    rows = chat_format.turns_of_json(table, "id", "record").collect()
    assert sorted((r.conv_id, r.turn, r.text) for r in rows) == [(1, None, "{}"), (2, None, None), (3, None, "[1")]


@pytest.mark.parametrize("odd", ["b", None, ["c"]])
def test_a_list_with_other_things_than_turns_is_kept_as_text(spark, odd):
    text = json.dumps({"messages": [{"role": "user", "content": "a"}, odd]})
    rows = chat_format.turns_of_json(spark.createDataFrame([(5, text)], "id long, record string"), "id", "record").collect()
    assert [(r.turn, r.text) for r in rows] == [(None, text)]


def test_columns_of_other_layouts_do_not_hide_the_turns(spark):
    table = spark.createDataFrame([(1, 0, "human", "a", "b", "c")], "conv_id long, turn long, role string, text string, prompt string, output string")
    assert [tuple(r) for r in chat_format.turns_of(table, "conv_id", "turn").collect()] == [(1, 0, "user", "a")]


def test_digests_are_of_roles_and_texts(spark):
    rows = [(c, i, role, text) for c in (1, 2, None) for i, (role, text) in enumerate(
        (role, text) for text in TRICKY for role in ("user", "assistant"))] + [(3, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.digest_chats(chat_format.format_turns(chat_format.turns_of(table, "conv_id", "turn"))).collect()}
    for conv in (1, 2, 3, None):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    none = table.where("false")
    assert chat_format.digest_chats(chat_format.format_turns(chat_format.turns_of(none, "conv_id", "turn"))).collect() == []
