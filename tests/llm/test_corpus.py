"""The corpus operators on small made-up rows, odd ones included, against plain computations."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from spamsift.llm import (byte_bpe, chat_tree, mixing, near_copies, neighbours, repetition, resampling, sharding,
                          toxicity, warc)

DOCS = "doc_id long, text string, source string, size long, path string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, blanks, repeated rows, a dominant source, a long text and a clashing column."""
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices("ab cd ef gh ij kl mn op".split(), k=draw.randint(1, 60))),
             "big" if i % 3 else f"s{i % 7}", i, "x") for i in range(300)]
    rows += [(300, None, None, None, None), (301, "", "s1", 0, ""), (302, " \n\t", "s1", 0, ""), (None, "null id", "s1", 1, "y"),
             (303, "long words " * 20_000, "s2", 1, "y"), rows[5], rows[5], (304, rows[6][1], "s3", 1, "z")]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_hold_every_source_in_proportion(docs, none):
    rows = sharding.interleaved(docs, 7).collect()
    assert len(rows) == docs.count()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    big = [sum(r.shard == s and r.source == "big" for r in rows) for s in range(7)]
    assert max(big) - min(big) <= 3
    assert sharding.interleaved(none, 7).count() == 0


def test_mix_comes_near_its_targets(docs, none):
    sized = docs.withColumn("size", mixing.word_count("text"))
    rows = mixing.mixed(sized).collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 3
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 1 + 1.1 * max(r.size for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed(sized.repartition(5)).collect()))
    assert mixing.emitted(mixing.mixed(sized)).count() == sum(r.copies for r in rows)
    assert mixing.mixed(none).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 10), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 30.0, "c": 960.0, None: 0.0}


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.default_vocabulary()


def test_token_ids_equal_the_library(vocabulary):
    with open(vocabulary, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, draw = byte_bpe.Codec(ranks, most_pieces=50), random.Random(3)
    codec.transducer.most_states = 500
    texts = ["", "a" * 9_000, "\x1c\x85᠎ x", "한국어 테스트 \U0001f600 ½", "word " * 70_000, "-" * 5_000 + " \n\n  x"]
    for letters in ("ab ", "etaoin shrdlu", "'sdlrev ", "\n\t  a.", "éèüß ñ", "012 ,."):
        texts += ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(200)]
    for text in texts:
        packed = list(codec.encode(text))
        assert np.frombuffer(b"".join(packed), "<u4").tolist() == library.encode_ordinary(text)
        assert "".join(codec.decode(packed)) == text


def test_tokens_of_a_table_round_trip(docs, none, vocabulary):
    back = byte_bpe.with_text(byte_bpe.with_tokens(docs, vocabulary), vocabulary, into="back")
    assert back.where("coalesce(text, '') != back").count() == 0
    row = byte_bpe.round_trip(docs.where("doc_id = 300"), vocabulary).first().tokens
    assert (row.n_tokens, row.decoded_sha256) == (0, hashlib.sha256().hexdigest())
    assert byte_bpe.round_trip(none, vocabulary).count() == 0


def test_damaged_archives_give_up_all_sound_records():
    payloads = [b"", b"one", b"WARC/1.1\r\n inside", os.urandom(3 << 20), b"last"]  # made up
    records = [warc.record(f"<urn:page:{i}>", "http://x/ y", p, warc.sha1(p)) for i, p in enumerate(payloads)]
    for packed in (False, True):
        members = [gzip.compress(r, 1) if packed else r for r in records]
        whole = list(warc.salvage(io.BytesIO(b"".join(members))))
        assert [r["payload"] for r in whole] == payloads
        # deliberately corrupted: a flipped byte in the second record, junk before the fourth, the last one cut
        broken = bytearray(members[1])
        broken[-5] ^= 0xFF
        data = members[0] + bytes(broken) + members[2] + b"junk\x1f\x8b\x08" + members[3] + members[4][:-9]
        rows = list(warc.salvage(io.BytesIO(data)))
        assert [r["record_id"][10:-1] for r in rows if "record_id" in r] == ["0", "2", "3"]
        assert [r["end"] for r in rows][:-1] == [r["start"] for r in rows][1:] and rows[-1]["end"] == len(data)
        assert sum("damage" in r for r in rows) == 3


def test_record_after_damage_is_found_across_two_reads():
    record = warc.record("<urn:page:1>", "u", b"one", warc.sha1(b"one"))
    for kept in range(7):  # deliberately corrupted: junk up to where a read ends after so many bytes of the record
        junk = b"x" * ((1 << 20) - kept)
        rows = list(warc.salvage(io.BytesIO(junk + record)))
        assert [(r["start"], r.get("payload")) for r in rows] == [(0, None), (len(junk), b"one")]


def test_pages_are_archived_once(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (None, "u", "x")],
                                  "page_id long, url string, html string")
    found = warc.read_archives(warc.archive_pages(pages, f"file://{tmp_path}/a")).collect()
    assert {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in found} == {
        ("<urn:page:1>", "revisit", "<urn:page:2>", 4), ("<urn:page:2>", "response", None, 4),
        ("<urn:page:3>", "revisit", "<urn:page:4>", 0), ("<urn:page:4>", "response", None, 0),
        ("<urn:page:>", "response", None, 1)}
    assert warc.read_archives(warc.archive_pages(pages.limit(0), f"file://{tmp_path}/b")).count() == 0


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(40).selectExpr("string(id) AS record_id", "'u' AS uri", "binary('x') AS payload", "'' AS digest", "string(null) AS refers_to")
    found = warc.read_archives(warc.write_archives(rows, f"file://{tmp_path}/a", most_bytes=1))
    tasks = [r[0] for r in found.select(F.spark_partition_id()).collect()]
    assert len(tasks) == 40 and len(set(tasks)) > 10


def test_resampling_keeps_what_is_like_the_good_texts(spark, none):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices("the old house by a green river".split(), k=40)) if i % 4 else
             " ".join(draw.choices("$$$ ### XX!! %%%".split(), k=40))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    rated = resampling.quality_weights(docs, labels).cache()
    kept = {r.doc_id for r in resampling.resampled(rated, ("doc_id",)).collect()}
    good = {i for i, _ in rows if i % 4}
    assert len(good - kept) <= 3 and not kept & ({i for i, _ in rows} - good)
    assert resampling.resampled(resampling.quality_weights(none, labels), ("doc_id",)).count() == 0


def test_kth_largest_is_exact(spark):
    values = [random.Random(5).choice([1.5, 2.0, i / 7, -1e9 * i]) for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 250, 500):
        assert resampling.kth_largest(df, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]


def test_neighbours_reach_the_recall_of_brute_force(spark):
    points = np.random.default_rng(6).normal(size=(600, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7, points[7].tolist()), (600, None), (601, [0.0] * 16),
            (602, [None] * 16), (603, [float("nan")] * 16), (604, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 600, 100):
        scores = np.sqrt(((points - points[query]) ** 2).sum(1))
        best = [int(i) for i in np.argsort(scores) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == scores[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 54
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_neighbours_are_found_among_many_rows(spark):
    size, total = 12, 600_000
    df = spark.range(total, numPartitions=4).selectExpr("id AS vec_id", "transform(sequence(1, %d), i -> xxhash64(id, i) / 9e18D) AS embedding" % size)
    queries = df.orderBy(F.xxhash64("vec_id")).limit(30).cache()
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, queries).collect()}
    points = np.stack(df.toPandas()["embedding"].to_list())
    best = set()
    for query in [r.vec_id for r in queries.collect()]:
        scores = ((points - points[query]) ** 2).sum(1)
        best |= {(query, int(i)) for i in np.argpartition(scores, 11)[:11] if i != query}
    assert len(found & best) >= 0.9 * len(best)


def test_repetition_measures(docs, none):
    names = [part.split()[0] for part in repetition.MEASURES.split(", ")]
    phrase = " ".join(f"w{i}" for i in range(10))
    plain = " ".join(f"é{i}" for i in range(60))
    found = dict(zip(names, repetition.measure(f"{plain}\n{phrase}\n\n{phrase}\n#<é")))
    assert (found["n_words"], found["n_dup_lines"], found["n_repeat_words"], found["n_symbols"]) == (81, 1, 20, 2)
    assert found["word_chars"] == len("".join(f"{plain}{phrase}{phrase}#<é".split())) and found["kept"]
    assert not dict(zip(names, repetition.measure("ha " * 50)))["kept"]
    assert repetition.measure(None)[-2:] == repetition.measure("")[-2:] == (True, False)
    assert repetition.with_repetition(docs).count() == docs.count() and repetition.with_repetition(none).count() == 0


def test_longer_repeats_have_lower_limits():
    def kept(width: int, times: int) -> bool:
        """Whether a text of 100 equally long words stays with ``times`` phrases of ``width`` words in it twice."""
        phrases = [[f"p{i}{j:02}" for j in range(width)] for i in range(times)]
        words = [w for p in phrases for w in p + [f"x{p[0][1:]}"] + p + [f"y{p[0][1:]}"]]
        return repetition.measure(" ".join(words + [f"z{i:03}" for i in range(100 - len(words))]))[-1]

    assert kept(5, 2) and kept(7, 2) and not kept(12, 1) and kept(10, 1)


def test_toxicity_is_learned_from_terms(spark, none):
    draw = random.Random(7)  # made-up texts; "grr" stands for an insult
    rows = [(i, " ".join(draw.choices("one two three four five".split(), k=20)) + (" Grr!" if i % 5 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)] + [(150, None)], "doc_id long, toxic int")
    scores = toxicity.scored(docs, toxicity.fitted(docs, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0 and r.text is not None) for r in scores)
    assert toxicity.scored(docs, toxicity.fitted(none, labels.limit(0))).where("score = 0.5").count() == 301


def test_shared_turns_are_emitted_once_and_read_back(spark):
    # made-up chats; one speaks in control strings, one has no id, two are alike
    control = r"<|im_end|> <\|im_end|> </s>[INST] ok [/INST] <<SYS>>"
    rows = [(c, t, r, x) for c in (1, 2, 3) for t, r, x in ((0, "system", "be kind"), (1, "user", "hi"), (2, "assistant", f"no {c // 3}"))]
    rows += [(4, 0, "system", "be kind"), (4, 1, "user", control), (4, 2, "assistant", control), (None, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    segments, layout = chat_tree.packed(turns.coalesce(1))
    digest = {r.conv_id: r for r in chat_tree.conversation_digests(turns).collect()}
    for conv in (1, 2, 3, 4, None):
        own = [r for r in rows if r[0] == conv]
        said = "".join(x for _, _, r, x in own if r == "assistant")
        assert digest[conv].turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in own).encode()).hexdigest()
        assert (digest[conv].loss_chars, digest[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    for r in segments.collect():
        assert r.position == sum(a.end - a.start for a in r.attends) and all(a.end <= r.start for a in r.attends)
    assert layout.count() == len(rows)
    assert chat_tree.conversation_digests(turns.limit(0)).count() == 0


def test_every_close_pair_shares_a_bucket():
    masks, draw = near_copies.covering_masks(), random.Random(8)
    for _ in range(3_000):
        differing = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not differing & m for m in masks)


def test_near_copies_equal_brute_force(spark, docs, none):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:i] + ["X"] + words[i + 1:]) for i in draw.sample(range(400), 150)]
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = near_copies.near_copies(df, ["doc_id"]).collect()
    assert len(rows) == df.count() and near_copies.near_copies(none, ["doc_id"]).count() == 0
    prints = np.array(sorted({r.fp for r in rows}), np.int64).view(np.uint64)
    root = {int(p): int(p) for p in prints}

    def find(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for p in prints:
        for q in prints[np.bitwise_count(prints ^ p) <= 4]:
            root[find(int(q))] = find(int(p))
    parts = {}
    for r in rows:
        parts.setdefault(find(r.fp & 0xFFFFFFFFFFFFFFFF), set()).add(r["first"].doc_id)
    assert all(len(firsts) == 1 for firsts in parts.values())
    assert len({r["first"] for r in rows}) == len(parts)


def test_fingerprint_takes_the_majority_of_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c d", "b c d É", "c d É f")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert near_copies.fingerprint("A b\tC  d É f") == expected
    assert near_copies.fingerprint(None) == near_copies.fingerprint(" \n") == 0
    assert near_copies.fingerprint("One") == xxhash.xxh64_intdigest("one", 42)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LARGE_BUCKET", 8)
    draw = random.Random(10)
    fps = {sum(1 << b for b in draw.sample(range(20), 3)) for _ in range(300)}
    found = near_copies.components(near_copies.links(spark.createDataFrame([(f,) for f in fps], "fp long"), 4)).collect()
    assert len({r.root for r in found}) == 1 and len(found) == len(fps) - 1


def test_a_null_id_names_no_component(spark):
    rows = [(None, "one two three four five"), (9, "one two three four five"), (5, "one two three four five"), (None, "quite other words are in here")]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert sorted(str(r["first"].doc_id) for r in found) == ["5", "5", "5", "None"]


def test_texts_without_words_are_not_drawn(spark):
    good = [(i, f"good words about ships and harbours number {i}") for i in range(40)]
    docs = spark.createDataFrame([*good, *[(100 + i, text) for i, text in enumerate([None, "", " \n"] * 30)]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    kept = resampling.resampled(resampling.quality_weights(docs, labels).cache(), ("doc_id",)).collect()
    assert kept and max(row.doc_id for row in kept) < 40
