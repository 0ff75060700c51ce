"""Corpus operators against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import exact_dedup, mixing, near_dedup, near_vectors, packing, passages, sharding, token_files, tokens, tool_chats, toxicity, words
from zoneflow.llm.tables import WorkFolder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, digest string"


def made_up_texts() -> dict[int, str | None]:
    """Invented word salad: copies, edited copies, shared passages, one long text, blanks and a null."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(2, 6)))
    texts = [" ".join(word() for _ in range(pick.randint(1, 80))) for _ in range(60)]
    passage = " ".join(word() for _ in range(30))
    for i in range(20):
        words = texts[i].split()
        words[pick.randrange(len(words))] = "Edited,"
        texts += [texts[i], " ".join(words), f"{texts[i]}\n{passage}"]
    return dict(enumerate([*texts, "x " * 40_000, "", " \n\t", None, None, "one", "One"]))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, None, -1, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture
def work(spark):
    return WorkFolder(spark, "tests")


def groups(ids, linked) -> dict[int, int]:
    """The smallest id that links lead to, one pair after another."""
    low = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and low[a] != low[b] and linked(a, b):
                old, new = max(low[a], low[b]), min(low[a], low[b])
                low = {i: new if x == old else x for i, x in low.items()}
    return low


def test_shards_hold_near_equal_bytes_and_gapless_slots(docs, texts, work):
    rows = sharding.shard_documents(docs.where("length(text) < 1000 or text is null"), work, shards=5).toPandas()
    assert len(rows) == len(texts) - 1 and rows["shard"].nunique() == 5
    totals = rows.groupby("shard")["size"].sum()
    assert totals.max() - totals.min() <= 3 * rows["size"].max()
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in rows.groupby("shard"))
    assert all(c == zlib.crc32((texts[i] or "").encode()) for i, c in zip(rows["doc_id"], rows["text_crc32"], strict=True))


def test_exact_duplicates(docs, texts, work):
    same = {}
    for i, t in texts.items():
        same.setdefault(t or "", []).append(i)
    for row in exact_dedup.exact_duplicates(docs, work).collect():
        own = same[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
        assert row.text_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs.union(docs), work)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.select("doc_id").collect()) == sorted(map(max, same.values()))


def test_one_row_of_each_text_without_distinct_ids(spark, work):
    rows = [(None, "a"), (None, "b"), (None, "b"), (None, "c"), (1, "a"), (2, "d"), (2, "e"), (3, "d"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = exact_dedup.drop_exact_duplicates(docs, work).collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in left) == [("", 4), ("a", 1), ("b", 0), ("c", 0), ("d", 3), ("e", 2)]


def test_repeated_passages(docs, texts):
    words, first = {i: (t or "").encode().split() for i, t in texts.items()}, {}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    for row in passages.drop_repeated_passages(docs).collect():
        own = words[row.doc_id]
        gone = {p for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < row.doc_id for p in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text.encode() == b" ".join(w for p, w in enumerate(own) if p not in gone)


@pytest.mark.parametrize("batch_bytes", [100, 1 << 20])
def test_passage_stays_where_doc_id_is_missing(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(passages, "BATCH_BYTES", batch_bytes)
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(5, f"five {passage}"), (None, f"none {passage}"), (9, "nine"), (-3, passage)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in passages.drop_repeated_passages(docs).collect()}
    assert found == {None: 0, -3: 13, 5: 13, 9: 0}


def test_word_hashes_do_not_depend_on_slices(texts, monkeypatch):
    rows = pa.array([*texts.values(), "unbroken" * 9, "unbroken" * 9 + " unbroken", "é" * 20])
    whole = words.word_hashes(rows)
    for size in (1, 7, 8, 64):
        monkeypatch.setattr(words, "SLICE_BYTES", size)
        assert all((a == b).all() for a, b in zip(whole, words.word_hashes(rows), strict=True))


def test_words_longer_than_a_slice(spark, work):
    long = "unbroken" * (words.SLICE_BYTES // 8 + 1000)
    passage = f"{'some words '* 6}{long}"
    rows = [(1, f"first {passage}"), (2, f"{passage} last"), (3, f"{passage}x"), (4, long), (5, long.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs).collect()}
    assert found == {1: (14, 0), 2: (14, 13), 3: (13, 0), 4: (1, 0), 5: (1, 0)}
    near = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, work).collect()}
    assert near[5] == near[4] == 4 and near[3] != near[4]


@pytest.mark.parametrize(("n", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(4, 5))])
def test_near_duplicates(docs, texts, work, monkeypatch, n, threshold):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 3)
    sets = {}
    for i, t in texts.items():
        own = (t or "").lower().split()
        sets[i] = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} or ({tuple(own)} if own else set())
    near = lambda a, b: bool(sets[a] and sets[b]) and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    found = near_dedup.near_duplicates(docs, work, n, threshold).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(list(texts), near)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_chains_of_passages_are_divided(spark, work, monkeypatch):
    """Made-up texts that each share a passage with the next one are no family, apart from two near copies."""
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 4)
    texts = [" ".join(f"w{i}" for i in range(180 * k, 180 * k + 200)) for k in range(30)]
    docs = spark.createDataFrame([*enumerate(texts), (30, texts[7] + " end")], "doc_id long, text string")
    members = docs.selectExpr("doc_id", "0L AS component", "cast(octet_length(text) AS long) AS size")
    divided = near_dedup._divide(docs, members, work, 5, Fraction(4, 5))
    assert [(r.doc_id, r.component) for r in divided.orderBy("doc_id").collect()] == [(7, 7), (30, 7)]


def test_near_vectors(spark, work, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 20)
    pick = np.random.default_rng(3)
    base = pick.standard_normal((30, 8))
    rows = [v.tolist() for v in np.concatenate([base, base[:10], base[:20] + 0.2 * pick.standard_normal((20, 8))])]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    low = groups(range(len(rows)), lambda a, b: linked[a, b])
    for row in near_vectors.near_vectors(table, work).collect():
        known = row.vec_id < len(rows)
        assert row.n_links == (linked[row.vec_id].sum() - 1 if known else 0)
        assert row.component_id == low.get(row.vec_id, row.vec_id) and row.kept == (row.component_id == row.vec_id)


def test_mix_reaches_targets(docs, texts, work):
    rows = mixing.mix_sources(docs, work).toPandas()
    assert all(s == len((texts[i] or "").split()) for i, s in zip(rows["doc_id"], rows["size"], strict=True))
    assert (rows["taken"] <= 2 * rows["size"]).all()
    taken = rows.groupby(["source_size", "target"])["taken"].sum()
    assert all(abs(total - target) <= 1 and target <= 2 * size + 1e-6 for (size, target), total in taken.items())
    assert abs(sum(target for _, target in taken.index) - 1.5 * rows["size"].sum()) < 1e-3


def test_mixed_documents_without_distinct_ids(spark, work):
    rows = [(i, f"{t} b c d", "s") for i, t in zip([None, None, None, 1, 1, 2], "uvwxyz", strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    read = mixing.mixed_documents(docs, work, share=2.0).collect()
    assert sorted((r.text, r.doc_id or 0) for r in read) == sorted((t, i or 0) for i, t, _ in rows * 2)


@pytest.mark.parametrize(("name", "spaced"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_equals_the_library(name, spaced):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, own = Tokenizer.from_file(path), tokens.TextEncoder(open(path, encoding="utf-8").read(), spaced, most_parts=50)
    pick = random.Random(1)
    letters = ["a", "Zb", " ", " ", "\n", "\t", ".", ",", "'s", "é", "́", "ß", "½", "2", "\x1c", "\x85", " ", "漢", "the"]
    for _ in range(5000):
        text = "".join(pick.choices(letters, k=pick.randint(0, 12)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_and_packing_keep_every_id(spark, docs, texts, work):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    make = tokens.encoder_factory(spark, path, spaced=True)
    encode, start = make().encode, 0
    read = {r.doc_id: r for r in token_files.read_token_files(token_files.write_token_files(docs, work, make)).collect()}
    pieces = {}
    for r in packing.pack_documents(docs, make, capacity=64).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in sorted(texts.items()):
        ids = encode(text or "")
        assert (read[i].start, bytes(read[i].ids)) == (start, ids + b"\1\0\0\0")
        start += len(ids) // 4 + 1
        assert b"".join(bytes(p.ids) for p in sorted(pieces[i], key=lambda p: p.start)) == ids + b"\0\0\0\0"
    filled = {}
    for p in sorted((p for own in pieces.values() for p in own), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + len(p.ids) // 4
    assert max(filled.values()) <= 64


def test_token_block_round_trip():
    pick = np.random.default_rng(2)
    for ids in ([0], [7] * 100, [2**32 - 1, 0], pick.integers(0, 50_000, 8192), [*range(99), 2**31]):
        ids = np.array(ids, np.uint32)
        assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_toxicity_finds_unseen_texts():
    # Made-up insults in made-up prose.
    pick = random.Random(4)
    prose = lambda: [("".join(pick.choices("abcdefgh", k=pick.randint(2, 8)))) for _ in range(60)]
    toxic = [" ".join([*prose(), pick.choice(["Zounderkite", "mumblecrust"])]) for _ in range(200)]
    clean = [" ".join(prose()) for _ in range(400)]
    model = toxicity.train(toxic[:100], clean[:200])
    distance = model.distances()
    assert all(model.score(distance(t)) >= 0.5 for t in toxic[100:])
    assert sum(model.score(distance(t)) >= 0.5 for t in clean[200:]) <= 2
    assert toxicity.train([], []).score(0) < 0.5


def test_tool_calls(spark, work):
    # A made-up conversation with a good call, faulty ones, and two that wait for each other.
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    asked = [("b", "a", "add", '{"y": 2, "x": 1}'), ("a", None, "add", '{"x": "no", "z": 1}'), ("c", "d", "none", "{"), ("d", "c", "add", "{bad")]
    calls = spark.createDataFrame([(1, 1, *a) for a in asked], "conv_id long, turn long, call_id string, after string, name string, arguments string")
    results = spark.createDataFrame([(1, i, "3") for i in "abc"], "conv_id long, call_id string, content string")
    schema = "name string, parameters array<struct<name:string,type:string,required:boolean>>"
    tools = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", False)])], schema)
    rows = tool_chats.link_tool_calls(messages, calls, results, tools, work).orderBy("position").collect()
    assert [(r.position, r.role, r.call_id) for r in rows][:6] == [
        (0, "user", ""), (1, "assistant", ""), (2, "assistant", "a"), (3, "tool", "a"), (4, "assistant", "b"), (5, "tool", "b")]
    errors = {r.call_id: r.errors for r in rows if r.role == "assistant"}
    assert errors["a"] == ["unknown z", "wrong type of x"] and errors["b"] == []
    assert errors["c"] == ["unknown tool", "circular order"] and errors["d"] == ["arguments are not an object", "no result", "circular order"]
    assert rows[4].message == json.dumps(json.loads(rows[4].message), sort_keys=True, separators=(",", ":"))


def tool_tables(spark, calls, results):
    """Tables for made-up calls (conv_id, turn, call_id, after) and results, with columns that clash with the operator's own."""
    asked = spark.createDataFrame([(*c, "go", "{}", 7, "x") for c in calls],
                                  "conv_id string, turn long, call_id string, after string, name string, arguments string, level int, parameters string")
    given = spark.createDataFrame([(*r, 9) for r in results], "conv_id string, call_id string, content string, answers int")
    tools = spark.createDataFrame([("go", []), ("go", [])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    return spark.createDataFrame([], "conv_id string, turn long, role string, text string"), asked, given, tools


def test_tool_calls_stay_in_their_conversation(spark, work):
    calls = [("a", 0, "call_0", None), ("b", 0, "call_0", None), (None, 0, "call_0", None), ("", 0, "call_0", None), ("a", 0, None, "call_0"), ("b", 1, None, None)]
    results = [("a", "call_0", "for a"), (None, "call_0", "for none"), ("", "call_0", "for blank"), ("c", "call_0", "for nobody"), ("a", None, "lost")]
    rows = tool_chats.link_tool_calls(*tool_tables(spark, calls, results), work).collect()
    entries = {(r.conv_id, r.position): (r.role, json.loads(r.message).get("content"), r.errors) for r in rows}
    assert len(entries) == len(rows) and entries == {
        ("a", 0): ("assistant", None, []), ("a", 1): ("tool", "for a", []), ("a", 2): ("assistant", None, ["no identifier", "no result"]),
        ("b", 0): ("assistant", None, ["no result"]), ("b", 1): ("assistant", None, ["no identifier", "no result"]),
        (None, 0): ("assistant", None, []), (None, 1): ("tool", "for none", []), ("", 0): ("assistant", None, []), ("", 1): ("tool", "for blank", [])}


def test_a_long_chain_of_tool_calls(spark, work):
    chain = [("a", 0, f"c{i}", f"c{i - 1}" if i else None) for i in range(1000)]
    waiting = [("a", 0, "x", "y"), ("a", 0, "y", "x"), ("a", 0, "z", "x")]
    calls = tool_tables(spark, chain + waiting, [])[1].withColumn("conv", F.col("conv_id"))
    levels = {r.call_id: r.level for r in tool_chats.call_levels(calls, work).collect()}
    assert levels == {f"c{i}": i for i in range(1000)} | dict.fromkeys("xyz")
    assert len(work._written) <= 13


def test_tool_arguments_of_every_type(spark, work):
    # Made-up calls of a made-up tool.
    given = {"good": '{"l": [1, "a"], "o": {"k": 1}}', "bad": '{"l": {"k": 1}, "o": [1]}', "odd": '{"l": [], "o": {}, "d": "2024-01-01"}'}
    calls = spark.createDataFrame([(1, 1, i, None, "put", a) for i, a in given.items()], "conv_id long, turn long, call_id string, after string, name string, arguments string")
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = spark.createDataFrame([(1, i, "done") for i in given], "conv_id long, call_id string, content string")
    schema = "name string, parameters array<struct<name:string,type:string,required:boolean>>"
    tools = spark.createDataFrame([("put", [("l", "array", True), ("o", "object", True), ("d", "date", False)])], schema)
    rows = tool_chats.link_tool_calls(messages, calls, results, tools, work).where("role = 'assistant'").collect()
    assert {r.call_id: r.errors for r in rows} == {"good": [], "bad": ["wrong type of l", "wrong type of o"], "odd": ["unknown type of d"]}


def test_empty_tables(spark, docs, work):
    none = docs.where("false")
    for result in (
        sharding.shard_documents(none, work), exact_dedup.exact_duplicates(none, work), passages.drop_repeated_passages(none),
        near_dedup.near_duplicates(none, work), mixing.mix_sources(none, work),
        near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), work),
    ):
        assert result.count() == 0
