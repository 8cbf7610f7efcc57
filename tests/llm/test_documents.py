"""The document operators against plain versions, on small made-up rows.

The rows hold nulls, empty and repeated texts, ties and extra columns whose names
clash with those of the results.  Personal data in them is invented.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import (context_tree, exact_dedup, language_id, ngram_join, packing, pii, source_mix, token_counts)
from keyfold.llm.tokens import piece_counts, piece_model, vocabulary_path

WORDS = "the quick brown fox jumps over a lazy dog while nine grey owls watch from an old oak".split()
LONG = " ".join(WORDS[i * i % 17] + str(i % 29) for i in range(400))
TEXTS = [
    None, "", "  \n ", "one", "One", "two words", LONG, LONG, LONG.replace("fox", "hen", 1), LONG + " end",
    LONG[: len(LONG) // 2], "a  b\tc\n\nd ", "naïve 日本語 🙂 <|endoftext|> x", "x" * 5000, "1" * 3000 + " @" * 500,
    "mail bob@example.com, ip 10.0.0.256 or 010.0.0.25, card 4111 1111 1111 1111, tel +1 (017) 555-7713.",
]
SCHEMA = "doc_id long, text string, lang string, source string, component_id string, size int, taken string, `a.b` int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(i, t, "en" if i % 2 else "de", [None, "a", "b"][i % 3], "x", 1, "y", 2) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    assert len(rows) == len({r.doc_id for r in rows}) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def shingles(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + width]) for i in range(len(words) - width + 1)}


def linked(sets, percent):
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_are_those_of_all_pairs(docs, width, percent):
    sets = {i: shingles(t, width) for i, t in enumerate(TEXTS)}
    root = linked(sets, percent)
    found = by_id(ngram_join.link_documents(docs, width, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_blocks_cut_into_pieces_lose_no_link(docs, monkeypatch):
    whole = by_id(ngram_join.link_documents(docs, 3, 90))
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 100)
    assert by_id(ngram_join.link_documents(docs, 3, 90)) == whole


def test_a_batch_of_many_blocks_is_searched_in_parts(spark, monkeypatch):
    search = ngram_join.divide_skip
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 3000)
    rows = [(10 * i + j, LONG.replace("o", str(i)) + f" end{j}") for i in range(30) for j in range(2)]
    held = len(shingles(LONG + " end", 3))

    def counted(sets, *rest):
        assert sum(map(len, sets)) < 3000 + 2 * held
        return search(sets, *rest)

    monkeypatch.setattr(ngram_join, "divide_skip", counted)
    found = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 10 * 10 for i, _ in rows}


def test_a_block_longer_than_a_batch_is_searched_whole(spark, monkeypatch):
    near = spark.createDataFrame([(i, LONG + f" end{i}") for i in range(12)], "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 2000)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        found = ngram_join.link_documents(near, 3, 90).collect()
    finally:
        spark.conf.set(size, before)
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(12), 0)


def test_long_texts_link_at_low_similarity(spark):
    rows = []
    for pair in range(12):
        words = [f"w{pair}x{i}" for i in range(200)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:60]))]
    found = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 1, 30).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(24)}


def test_exact_copies(docs):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(text or "", []).append(i)
    for i, r in by_id(exact_dedup.duplicate_groups(docs)).items():
        same = groups[TEXTS[i] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()
    left = exact_dedup.drop_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


def test_token_counts_of_texts_and_prefixes(docs):
    path = vocabulary_path("piece_bpe_32k.model")
    model = token_counts.piece_model(path)
    for i, r in by_id(token_counts.count_tokens(docs, path, limit=50)).items():
        text = TEXTS[i] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        if r.over_limit:
            assert len(model.encode(text[: r.fitting_chars])) <= 50
    counter = token_counts.PrefixCounts(path)
    for word in ("internationalization", "Straße", "日本x", "a1🙂"):
        marked = " " + word
        assert counter.inside(word)[1:] == [len(model.encode(marked[1:i])) for i in range(2, len(marked) + 1)]


def test_tokens_of_random_texts_are_those_of_the_library():
    model, counts = piece_model(vocabulary_path("piece_bpe_32k.model")), piece_counts(vocabulary_path("piece_bpe_32k.model"))
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice(["▁", " ", " ", "3", "a", "the", "é", "\n", "日", ".", "\u00a0", "<s>"]) for _ in range(draw.randrange(1, 9)))
        assert sum(counts.of(text)) == len(model.encode(text)), repr(text)


def test_frequent_lengths_are_numbered_in_more_parts(docs, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 2)
    test_packed_pieces_hold_every_id_once(docs)


def test_packed_pieces_hold_every_id_once(docs):
    import tokenizers
    path = vocabulary_path("byte_bpe_50k.json")
    model = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, room=64, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in mine for x in r.ids]
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in mine)
    packs = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert packs.get(r.sequence_id, 0) == r.offset
        packs[r.sequence_id] = r.offset + r.length
    assert max(packs.values()) <= 64


def test_mix_meets_its_targets(docs):
    rows = by_id(source_mix.mix_sources(docs, block=1))
    total = sum(r.size for r in rows.values())
    assert total == sum(len((t or "").encode().split()) for t in TEXTS)
    for source in range(3):
        mine = [r for i, r in rows.items() if i % 3 == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
    assert by_id(source_mix.mix_sources(docs, block=1)) == rows


def test_rows_without_an_id_are_mixed_like_others(spark):
    texts = [f"{LONG} {i}" for i in range(6)]
    docs = spark.createDataFrame([(None if i % 2 else i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    taken = source_mix.take_mix(docs, share=2, repeats=2).collect()
    assert Counter(r.text for r in taken) == dict.fromkeys(texts, 2)


def test_small_sources_are_used_up_to_their_limit(spark):
    docs = spark.createDataFrame([(0, "one two three", "a"), (1, "four five", "a"), (2, LONG, "b")], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in source_mix.mix_sources(docs).collect()}
    assert (rows[0].taken, rows[1].taken) == (6, 4)
    assert abs(rows[2].taken - rows[2].target) <= 8


def test_highest_quotients_get_the_blocks():
    weights, most = np.array([53, 24, 23]), np.array([99, 99, 99])
    quotients = sorted(((w / (2 * k + 1), i) for i, w in enumerate(weights) for k in range(50)), reverse=True)
    for seats in range(40):
        expected = Counter(i for _, i in quotients[:seats])
        assert list(source_mix.sainte_lague(weights, seats, most)) == [expected[i] for i in range(3)]


def test_base_spans_of_personal_data(docs):
    text = TEXTS[-1]
    row = by_id(pii.find_personal_data(docs))[len(TEXTS) - 1]
    expected = [f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in [
        ("email", "bob@example.com"), ("ip", "010.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]]
    # 10.0.0.256 fails its check.
    expected[1] = f"ip:{text.index('010.0.0.25,')}:{text.index('010.0.0.25,') + 10}"
    assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
    assert set(expected) <= set(row.spans.split(","))


def test_numbers_with_every_digit_apart_are_found(spark):
    # Both numbers are made up for the test.
    texts = ["4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "+4 9 3 0 1 2 3 4 5"]
    found = pii.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(m) for m in r.base] for r in found} == {0: [(2, 0, 31)], 1: [(3, 0, 18)]}


def test_long_secrets_are_candidates(spark):
    # The token is made up for the test.
    docs = spark.createDataFrame([(0, "token = " + "aZ" * 100 + "7 end")], "doc_id long, text string")
    loose = pii.candidates(docs).first().loose
    assert [(m.start, m.end, m.proven) for m in loose if m.proven] == [(8, 209, True)]


def test_scores_are_probabilities_and_match_the_word_model(docs):
    rows = by_id(context_tree.score_documents(docs, F.col("doc_id") % 2 == 0))
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    total = sum(counts.values())
    for i, r in rows.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert r.score <= 0


def whole_tree(texts):
    keys, n = np.unique(context_tree._grams(texts)[0], return_counts=True)
    return keys, context_tree.Levels.of_pairs(keys, n, top=0).mix()


class PlainTree:
    """Context-tree weighting as its definition reads, one node at a time."""

    def __init__(self, texts, depth=6):
        self.depth, self.counts, self.after, self.known = depth, Counter(), {}, {}
        for text in texts:
            padded = b"\n" * depth + text
            for i in range(depth, len(padded)):
                bits = f"{padded[i]:08b}"
                for n in range(depth + 1):
                    context = padded[i - n: i]
                    if n:
                        self.after.setdefault(context[1:], set()).add(context)
                    for b in range(8):
                        self.counts[context, bits[:b], bits[b]] += 1

    def evidence(self, context, bits):
        """The node's own estimate of all its bits, and that mixed with what lies below."""
        if (context, bits) not in self.known:
            ones, zeros = self.counts[context, bits, "1"], self.counts[context, bits, "0"]
            alone = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
            mixed = alone
            if len(context) < self.depth:
                below = sum(self.evidence(longer, bits)[1] for longer in self.after.get(context, ()))
                high = max(alone, below)
                mixed = high + math.log((math.exp(alone - high) + math.exp(below - high)) / 2)
            self.known[context, bits] = alone, mixed
        return self.known[context, bits]

    def chance(self, context, bits, bit):
        done, left = 0.0, 1.0
        for n in range(self.depth + 1):
            here = context[len(context) - n:]
            ones, zeros = self.counts[here, bits, "1"], self.counts[here, bits, "0"]
            if not ones + zeros:
                break
            guess = ((ones if bit == "1" else zeros) + 0.5) / (ones + zeros + 1)
            alone, mixed = self.evidence(here, bits)
            weight = math.exp(alone - mixed) / 2
            found = done + left * guess
            done, left = done + left * weight * guess, left * (1 - weight)
        return found if self.counts[b"", bits, "1"] + self.counts[b"", bits, "0"] else 0.5

    def score(self, text):
        padded = b"\n" * self.depth + text
        return sum(math.log10(self.chance(padded[i - self.depth: i], f"{padded[i]:08b}"[:b], f"{padded[i]:08b}"[b]))
                   for i in range(self.depth, len(padded)) for b in range(8))


def test_scores_are_those_of_the_definition(spark):
    texts = ["abracadabra abra", "Alakazam  abra", "banana bandana", "abra banana", "zebra é", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = [b" ".join((t or "").lower().encode().split()) + b"\n" for t in texts]
    tree = PlainTree(plain[:3])
    for r in context_tree.score_documents(table, F.col("doc_id") < 3).collect():
        assert r.score == pytest.approx(tree.score(plain[r.doc_id]), rel=1e-9)


def test_bytes_after_a_context_sum_to_one():
    _, tree = whole_tree([b"abracadabra abracadabra\n", b"alakazam\n"])
    for context in (b"adabra", b"zzzzzz", b"xxxlak"):
        pairs = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert (10 ** tree.score(pairs)).sum() == pytest.approx(1, abs=1e-9)


def test_the_sixth_byte_back_counts():
    _, tree = whole_tree([b"1abcde2\n", b"3abcde4\n"] * 20)
    seen, unseen = tree.score(np.array([int.from_bytes(x, "big") for x in (b"1abcde2", b"3abcde2")]))
    assert seen > unseen + 0.5


def test_spread_tree_and_rare_pairs_score_as_one_tree_does(docs, monkeypatch):
    # Nearly every pair and word is then found by the join.
    monkeypatch.setattr(context_tree, "COMMON_PAIRS", 50)
    monkeypatch.setattr(context_tree, "COMMON_WORDS", 20)
    monkeypatch.setattr(context_tree, "SUBTREE_PAIRS", 100)
    plain = [context_tree._normal((t or "").encode()) for t in TEXTS]
    _, tree = whole_tree(plain[::2])
    rows = by_id(context_tree.score_documents(docs, F.col("doc_id") % 2 == 0))
    for i, text in enumerate(plain):
        assert rows[i].score == pytest.approx(tree.score(context_tree._grams([text])[0]).sum(), rel=1e-9)
    test_scores_are_probabilities_and_match_the_word_model(docs)


def test_languages_of_held_out_texts(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 2
    found = language_id.identify(docs, ~held_out, per_language=60).join(docs.where(held_out), "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right / total > 0.95


def test_texts_without_letters_have_no_language(docs):
    rows = by_id(language_id.identify(docs))
    for i, text in enumerate(TEXTS):
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= rows[i].score <= 1


def test_numerals_are_no_letters():
    assert not language_id.has_letter("½ ² ① Ⅷ 12_")
    assert language_id.has_letter("½ ß") and language_id.has_letter("日")


def test_empty_tables(none):
    path = vocabulary_path("byte_bpe_50k.json")
    for result in (ngram_join.link_documents(none), exact_dedup.duplicate_groups(none), exact_dedup.drop_duplicates(none),
                   packing.pack_documents(none, path), source_mix.mix_sources(none), source_mix.take_mix(none),
                   pii.find_personal_data(none), language_id.identify(none), language_id.keep_identified(none),
                   context_tree.score_documents(none, F.lit(True)),
                   token_counts.count_tokens(none, vocabulary_path("piece_bpe_32k.model"))):
        assert result.collect() == []
