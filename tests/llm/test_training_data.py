"""Operators over training data, compared with brute force on small rows.
All texts, credentials and pages here are made up for the tests."""

import base64
import gzip
import hashlib
import tempfile
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import (decontamination, language_model, packed_ids, packing, quality_model, quality_rules, secrets,
                          sharding, similarity_join, warc)
from starling.llm.components import components
from starling.llm.tokens import WordIds, read_tokenizer_file

DOCS = "doc_id long, text string, score string, slot long"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards box quietly near the old river bank at dawn".split()


def _docs(spark, texts):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "a", "Ünïcode  çafé x", "same text here", "same text here", "w " * 9000, "\u0000 odd <|endoftext|> 's"]


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 24), sharding.jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(before).min() > 0.8 * len(keys) / 24


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_GROUP", 5)
    docs = _docs(spark, ODD * 20).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    rows = sharding.assign_shards(docs, "doc_id", "text", 4).toPandas()
    assert len(rows) == 180
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.assign_shards(docs.limit(0), "doc_id", "text", 4).count() == 0


def test_archive_addresses_with_line_breaks_and_references(spark):
    pages = spark.createDataFrame([(1, "http://a.example/\r\n\r\nx: y", "same"), (2, "http://b.example", "same")],
                                  "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/a"
    warc.write_archives(pages, folder)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 2, 2: None}
    text = "".join(gzip.decompress(file.read_bytes()).decode() for file in Path(folder).glob("*.gz"))
    referred = [line.split(": ")[1].strip() for line in text.splitlines() if line.startswith("WARC-Refers-To:")]
    assert len(referred) == 1 and f"WARC-Record-ID: {referred[0]}" in text


def test_packed_ids_rebuild_every_document(spark):
    docs = _docs(spark, ODD)
    rows = packing.pack_documents(docs, max_tokens=64, max_documents=3, max_attention=64.0**2, with_ids=True).toPandas()
    encoder = WordIds(read_tokenizer_file("word_bpe_49k.json"))
    for doc, text in enumerate(ODD):
        ids = b"".join(rows[rows["doc_id"] == doc].sort_values("piece")["ids"].map(bytes))
        expected = np.frombuffer(encoder.encode_batch([text.encode() if text else None])[0], "<u4")
        assert np.frombuffer(ids, "<u2").tolist() == [*expected, 1]
    assert rows.groupby("sequence_id").size().max() <= 3 and rows.groupby("sequence_id")["length"].sum().max() <= 64


def test_archives_round_trip(spark):
    payloads = ["<p>x</p>" * 4000, "<p>x</p>" * 4000, None, "", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb" * 900, "ß"]
    pages = spark.createDataFrame([(i, None if i == 3 else "http://a.example", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/a"
    warc.write_archives(pages, folder, segment_bytes=1000)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(payloads)
    for i, p in enumerate(payloads):
        data = (p or "").encode()
        assert got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {0: 1, 2: 3}


def test_broken_segments_are_errors():
    part = lambda n, total=None: {"segment": n, "total_length": total, "block": b"abc"}
    assert warc.reassemble([part(2, 6), part(1)]) == b"abcabc"
    for broken in ([part(1), part(3, 6)], [part(1), part(2, 7)], [part(1)]):
        with pytest.raises(ValueError):
            warc.reassemble(broken)


def test_classifier_on_held_out_documents(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(PROSE, 40)) + (" $$$ ***" * 5 if i % 4 == 0 else ".") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    rows = quality_model.score_documents(_docs(spark, texts), labels).toPandas()
    held = rows[rows["held_out"]]
    assert (held["held_out"] == [crc32(str(i).encode()) % 3 == 1 for i in held["doc_id"]]).all()
    assert (held["predicted"] == (held["doc_id"] % 4 > 0)).mean() > 0.95
    empty = quality_model.score_documents(_docs(spark, ODD), labels.limit(0)).toPandas()
    assert (empty["score"] == 0.5).all() and len(empty) == len(ODD)


def test_rules_find_planted_thresholds(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" + ("###" if i % 5 == 0 else "") for n in rng.integers(0, 9999, 80)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    rows = quality_rules.judge_quality(_docs(spark, texts + ODD), labels).toPandas().set_index("doc_id")
    assert all(rows["kept"][i] == (i % 5 > 0) for i in range(300))
    assert not rows["kept"][300:].any() and rows["n_repeat_words"][307] == 9000


def test_repeated_windows_by_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        words = [bytes([97 + x]) for x in rng.integers(0, 4, rng.integers(0, 14))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality_rules.repeated_window_words(words) == len(covered)


def test_word_ids_equal_those_of_whole_texts():
    definition = read_tokenizer_file("word_bpe_49k.json")
    ids = WordIds(definition)
    texts = [t for t in ODD if t] + ["It's 12.5% of Éa, é!! ... 'Tis <|endoftext|>. x…."]
    for text, got in zip(texts, ids.encode_batch([t.encode() for t in texts])):
        assert np.frombuffer(got, "<u4").tolist() == ids._tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_letters_are_encoded_as_one_text(monkeypatch):
    ids, lone = WordIds(read_tokenizer_file("word_bpe_49k.json")), []
    text = "Abcdefgh zzqx a the THE unbelievably, x1 été"
    expected = ids._tokenizer.encode(text, add_special_tokens=False).ids

    class Watched:
        def encode_batch_fast(self, words, tokenizer=ids._tokenizer, **options):
            lone.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    monkeypatch.setattr(ids, "_tokenizer", Watched())
    assert np.frombuffer(ids.encode_batch([text.encode()])[0], "<u4").tolist() == expected
    assert sorted(lone) == [",", "x1", "été"]


@pytest.mark.parametrize("choose", ["residual", "dot"])
def test_packing_keeps_every_capacity(choose):
    lengths = np.random.default_rng(4).integers(1, 101, 500)
    sequence, offset = packing.best_fit(lengths, 100, 5, 6000.0 + 4000, choose)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)[np.argsort(offset[sequence == s])]
        assert lengths[own].sum() <= 100 and len(own) <= 5 and np.square(lengths[own]).sum() <= 10_000
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]


def test_packed_documents_round_trip(spark):
    docs = _docs(spark, ODD)
    rows = packing.pack_documents(docs).toPandas()
    packed = packed_ids.pack_token_ids(docs).toPandas()
    ids = {}
    for r in packed.itertuples():
        row = np.frombuffer(r.input_ids, "<u2")
        for doc, piece, a, b in zip(r.doc_ids, r.pieces, r.cu_seqlens, r.cu_seqlens[1:]):
            ids[doc, piece] = row[a:b]
            assert np.frombuffer(r.position_ids, "<u2")[a:b].tolist() == list(range(b - a))
    assert len(ids) == len(rows) and rows.groupby("doc_id")["length"].sum()[7] == 9001
    for r in rows.itertuples():
        assert crc32(ids[r.doc_id, r.piece].astype("<u4").tobytes()) == r.ids_crc32
    assert packing.pack_documents(docs.limit(0)).count() == packed_ids.pack_token_ids(docs.limit(0)).count() == 0


def test_secrets_are_found_and_masked(spark):
    key = "q7Zx9LpT2vKe8RmW4bYc6NdH"
    texts = [f"password = hunter22 and {key}.", "digest " + "0123456789abcdef" * 2, None, "token:token:abcdef", "long-hyphenated-plain-words-2024"]
    docs = _docs(spark, texts)
    rows = docs.select("doc_id", secrets.secret_report(F.col("text")).alias("r")).select("doc_id", "r.*").toPandas()
    assert rows["spans"].tolist() == ["assign:0:19,random:24:48", "hex:7:39", "", "", ""]
    masked = secrets.without_secrets(docs).toPandas()["text"].tolist()
    assert masked[0] == "<secret> and <secret>." and masked[2] is None and masked[4] == texts[4]


def test_leaks_with_edits_are_found_and_others_left(spark):
    passage = " ".join(PROSE)
    edited = passage.replace("brown", "brwn").replace("wizards", "wizzards").upper()
    texts = [f"é before {edited} after", passage[:60] + " something else entirely follows here", passage, None, ""]
    benchmark = spark.createDataFrame([(5, passage), (6, None), (7, "short")], "item_id long, text string")
    docs = _docs(spark, texts)
    rows = decontamination.find_leaks(docs, benchmark).orderBy("doc_id").toPandas()
    assert rows[["doc_id", "item_id", "edits"]].to_numpy().tolist() == [[0, 5, 2], [2, 5, 0]]
    assert texts[0][rows["start"][0]:rows["end"][0]] == edited
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()] == [1, 3, 4]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_duplicate_groups_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BYTES_PER_PART", 20_000)
    monkeypatch.setattr(similarity_join, "SETS_PER_TREE", 8)
    rng = np.random.default_rng(5)
    texts = list(ODD)
    for size in (60, 60, 90, 12):
        base = [f"w{n}" for n in rng.integers(0, 99999, size)]
        for _ in range(25):
            copy = list(base)
            for at in rng.integers(0, size, rng.integers(0, 4)):
                copy[at] = f"x{rng.integers(0, 5)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = similarity_join.duplicate_groups(_docs(spark, texts)).toPandas().set_index("doc_id").sort_index()
    assert rows["n_shingles"].tolist() == [len(s) for s in sets]
    assert rows["component_id"].tolist() == root


def test_one_row_of_each_group_stays(spark):
    base = " ".join(PROSE)
    rows = [(1, base), (2, base + " x"), (2, "a text of its own under a repeated id"), (None, base), (3, "twice " + base[60:]),
            (3, "twice " + base[60:]), (None, "no id but a text found nowhere else"), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame([(i, t, 0, False) for i, t in rows], "doc_id long, text string, text_hash int, goes boolean")
    kept = similarity_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    expected = [rows[i] for i in (0, 2, 4, 6, 7, 8, 9)]
    assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["text"])) for r in kept.collect())
    unique = docs.where("doc_id < 3")
    assert similarity_join.one_of_each_group(unique).count() == 2
    assert similarity_join.one_of_each_group(docs.limit(0)).count() == 0


def test_short_benchmark_items_are_found_verbatim(spark):
    texts = ["Who wrote\tEmma? É", "somewho wrote emma?", "yes, YES and yesterday", "who wrote emmas?", None, "été yesé"]
    benchmark = spark.createDataFrame([(1, "who wrote Emma?"), (2, "yes"), (3, " "), (4, "yes"), (5, "name the four largest")],
                                      "item_id long, text string")
    docs = _docs(spark, texts + ["Name the four largest."])
    found = decontamination.find_leaks(docs, benchmark).select("doc_id", "item_id", "start", "end", "edits").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0, 15, 0), (2, 2, 0, 3, 0), (2, 2, 5, 8, 0), (2, 4, 0, 3, 0), (2, 4, 5, 8, 0), (6, 5, 0, 21, 0)]
    # Items of few words say too little for a document to go.
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()] == [0, 1, 2, 3, 4, 5]


def test_random_letters_are_found_and_long_words_left(spark):
    texts = ["key qTzXvLpTwKvGeRkWmHbYcJNdH.", "Donaudampfschifffahrtsgesellschaft", "pneumonoultramicroscopicsilicovolcanoconiosis", "=" * 40]
    rows = _docs(spark, texts).select(secrets.secret_report(F.col("text"))["spans"]).collect()
    assert [r[0] for r in rows] == ["random:4:29", "", "", ""]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}


def test_language_model_counts_and_gain(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(PROSE[(start + k) % len(PROSE)] for k in range(30)) for start in rng.integers(0, 20, 200)] + ODD
    rows = language_model.score_texts(_docs(spark, texts)).toPandas().sort_values("doc_id")
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    held = [crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    count = {}
    for words in (t for t, h in zip(tokens, held) if not h):
        for w in words:
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    assert rows["held_out"].tolist() == held and (rows["train_tokens"] == total).all()
    assert rows["n_known"].tolist() == [sum(w in count for w in t) for t in tokens]
    base = [sum(np.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in t) for t in tokens]
    assert np.allclose(rows["base_score"], base)
    prose = rows[rows["held_out"] & (rows["doc_id"] < 200)]
    assert (prose["score"] > prose["base_score"] / 2).all()


def test_predictive_probabilities_sum_to_one():
    count = np.arange(12).reshape(3, 4) % 5
    tables = np.minimum(count, 2)
    sent, distinct = tables.sum(axis=0), 4
    left = count - language_model.DISCOUNT[1] * tables
    none = np.zeros(4)
    for row, customers, own in [*zip(left, count.sum(axis=1), tables.sum(axis=1)), (none, 0, 0)]:
        seen = language_model.predictive(row, customers, own, sent, sent.sum(), distinct)
        unseen = language_model.predictive(none, customers, own, none, sent.sum(), distinct)
        assert abs(seen.sum() + unseen.sum() - 1) < 1e-9


@pytest.mark.parametrize("most", [60, 20])
def test_tables_follow_their_exact_distribution(most):
    discount, rate, n = language_model.DISCOUNT[1], np.array([0.5, 4.0, 30.0, 200.0]), 60
    # All ways to seat the customers one by one, each at a new or a taken table.
    weight = np.zeros((len(rate), n + 1))
    weight[:, 0] = 1
    for seated in range(n):
        weight = np.maximum(seated - discount * np.arange(n + 1), 0) * weight + rate[:, None] * np.pad(weight, ((0, 0), (1, 0)))[:, :-1]
        weight /= weight.sum(axis=1, keepdims=True)
    exact = weight @ np.arange(n + 1)
    drawn = language_model.draw_tables(np.full(80_000, n), np.repeat(rate, 20_000), language_model.log_stirling(most, discount),
                                       discount, np.random.default_rng(0)).reshape(4, -1).mean(axis=1)
    # Beyond the exact table the normal limit may be off by a table.
    assert np.allclose(drawn, exact, atol=0.15 if most == n else 1.0)


def test_rare_words_keep_their_own_context(spark):
    texts = [" ".join(f"a{i} b{i}" for i in range(k, k + 100)) for k in range(0, 40_000, 100)] * 3
    rows = language_model.score_texts(_docs(spark, texts)).toPandas()
    # Half of the words follow from the word before them.
    assert (rows["score"] > 0.75 * rows["base_score"]).mean() > 0.95


def test_groups_of_word_pairs_agree_with_one(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.5, 60) % 500) for _ in range(300)]
    one = language_model.score_texts(_docs(spark, texts)).toPandas().sort_values("doc_id")
    monkeypatch.setattr(language_model, "TOKENS_PER_GROUP", 4_000)
    many = language_model.score_texts(_docs(spark, texts)).toPandas().sort_values("doc_id")
    assert one["n_known"].tolist() == many["n_known"].tolist() and np.allclose(one["base_score"], many["base_score"])
    assert np.allclose(one["score"], many["score"], rtol=0.01)
