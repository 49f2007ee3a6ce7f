"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import math
import os
import random
import struct
import zlib

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from logsift.llm import decontamination, license_scan, line_chunks, packing, quality_model, quality_rules
from logsift.llm import simhash, token_counts, token_store, url_rules
from logsift.llm.components import connected_components
from logsift.llm.encoding import text_encoder, tokenizer_file

ODD_TEXTS = [
    None, "", " ", "\n", "a", " a  b\n\n c\t d", "x \n y", "a\nb\n c", "q\n", "z \n", "don't we'll 'S it 's", "a b  c",
    "a\x1c b\x1cc", "<|endoftext|> hi", "日本語 テスト", "é é É", "١٢٣ 12345 a1b2", "%%% ab%%% $$$ word!! end.\nNext", "▁ ▁a", "long " * 3000,
]
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "st", "ra", "vel", "dim", "po")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def table(spark, rows, schema="doc_id long, text string, score string, count int"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1)[: len(schema.split(", "))] for row in rows], schema)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, text) for k, text in enumerate(ODD_TEXTS)]
    return table(spark, [*rows, rows[4], rows[5], (None, None), (None, "a b c")])


def library_ids(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(name):
    encoder = text_encoder(tokenizer_file(name))
    for text in ODD_TEXTS:
        ids = library_ids(name, text)
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_token_store_round_trip(spark, odd, scratch):
    path = os.path.join(scratch, "store")
    token_store.write_tokens(odd, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    got = token_store.read_tokens(spark, path).collect()
    want = [(r["doc_id"], [*library_ids("word_bpe_49k.json", r["text"]), 1]) for r in odd.collect()]
    as_ids = sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in got)
    assert as_ids == sorted((str(doc_id), ids) for doc_id, ids in want)
    place = 0
    for row in sorted(got, key=lambda r: r["start"]):
        assert row["start"] == place
        place += len(row["ids"]) // 4
    ids_in_order = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"]) if r["doc_id"] is not None]
    assert ids_in_order == sorted(ids_in_order)


def test_any_token_is_read_directly():
    ids = np.random.default_rng(1).zipf(1.3, 5000).clip(0, 65_535).astype(np.uint32)
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels, len(ids)) == ids).all()
    assert [token_store.id_at(levels, k) for k in range(len(ids))] == ids.tolist()
    with pytest.raises(ValueError):
        token_store.encode_levels(np.array([1 << 16]))


def test_packing_is_gapless_and_whole(spark, odd):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    docs = odd.union(table(spark, [(100 + k, prose(k, 5 + 7 * k)) for k in range(40)]))
    rows = packing.pack(docs, tokenizer, capacity=256).collect()
    used = {}
    for row in rows:
        used.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    whole = {r["doc_id"]: [*library_ids("byte_bpe_50k.json", r["text"]), 0] for r in docs.where("doc_id >= 100").collect()}
    for row in rows:
        if row["doc_id"] in whole:
            part = whole[row["doc_id"]][row["start"] : row["start"] + row["length"]]
            assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == row["ids_crc32"]
    total = sum(r["length"] for r in rows)
    assert len(used) <= math.ceil(total / 256) + 2


def test_packing_places_every_rank_once():
    pick = np.random.default_rng(3)
    histogram = np.bincount(pick.integers(1, 101, 5000), minlength=101)
    plan = packing.Packing(histogram, 100)
    length = np.repeat(np.arange(101), histogram)
    rank = np.concatenate([np.arange(n) for n in histogram])
    sequence, offset = plan.places(length, rank)
    taken = np.zeros((plan.sequences, 101), int)
    for s, a, n in zip(sequence, offset, length):
        taken[s, a : a + n] += 1
    assert taken.max() == 1 and plan.sequences <= length.sum() / 100 * 1.01 + 1


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd):
    base = prose(1, 400)
    docs = odd.union(table(spark, [(200 + k, base + " " + prose(k, k % 3)) for k in range(12)]))
    rows = simhash.near_duplicates(docs).collect()
    texts = [(r["doc_id"], brute_fingerprint(r["text"])) for r in docs.collect()]
    want = {}
    for doc_id, own in texts:
        reached, todo = {own}, [own]
        while todo:
            now = todo.pop()
            more = {f for _, f in texts if (f ^ now).bit_count() <= 2} - reached
            reached |= more
            todo += more
        want[doc_id, own] = min(d for d, f in texts if f in reached and d is not None)
    assert {(r["doc_id"], r["fingerprint"] % (1 << 64)): r["component_id"] for r in rows} == want
    assert len(rows) == docs.count()


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("paired", [2, 64])
def test_links_join_all_similar_fingerprints(spark, monkeypatch, max_bits, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)  # crowded keys take the other way
    pick = random.Random(5)
    prints = {c ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)) for c in (pick.getrandbits(63) for _ in range(4)) for _ in range(25)}
    links = simhash.similar_fingerprints(spark.createDataFrame([(f,) for f in prints], "fingerprint long"), max_bits)
    root = {f: f for f in prints} | {r["node"]: r["root"] for r in connected_components(links).collect()}
    for own in prints:
        reached, todo = {own}, [own]
        while todo:
            now = todo.pop()
            more = {f for f in prints if (f ^ now).bit_count() <= max_bits} - reached
            reached |= more
            todo += more
        assert root[own] == min(reached)


def test_repeated_windows_equal_brute_force():
    pick = random.Random(2)
    for _ in range(200):
        words = [pick.randrange(3) for _ in range(pick.randrange(60))]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality_rules.repeated_window_words(np.array(words, dtype=np.int64)) == len(covered)


def test_binomial_tail_is_exact():
    for n, k, p in [(30, 2, 0.05), (500, 30, 0.05), (200, 0, 0.01), (50, 50, 0.3), (1000, 400, 0.4)]:
        exact = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def junk(text):
    return " ".join(word + "$$$" for word in text.split())


def test_quality_rules_and_model_tell_junk_from_prose(spark, odd):
    good = [(1000 + k, prose(k, 100 + k)) for k in range(500)]
    bad = [(2000 + k, junk(prose(k, 100 + 2 * k))) for k in range(200)]
    docs = odd.union(table(spark, good + bad))
    labels = spark.createDataFrame([(d, 1) for d, _ in good] + [(d, 0) for d, _ in bad] + [(None, 1), (5, None)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels)
    assert judged.where("doc_id >= 2000 and kept").count() == 0
    assert judged.where("doc_id between 1000 and 1999 and not kept").count() == 0
    assert judged.where("doc_id < 5 and not base_failed").count() == 0
    scored = quality_model.classify_quality(docs, labels).where(quality_model.held_out()).where("doc_id >= 1000")
    assert scored.where("(predicted = 1) != (doc_id < 2000)").count() == 0
    assert quality_model.classify_quality(odd, labels.limit(0)).where("score between 0 and 1").count() == odd.count()


def test_pairwise_part_equals_all_pairs():
    pick = np.random.default_rng(4)
    model = quality_model.FactorisationMachine(0.3, pick.normal(size=9), pick.normal(size=(9, 3)))
    index, value = np.array([0, 2, 5, 8]), pick.normal(size=4)
    slow = 0.3 + value @ model.linear[index]
    slow += sum(value[a] * value[b] * model.factors[index[a]] @ model.factors[index[b]] for a in range(4) for b in range(a))
    assert model.margin(index, value) == pytest.approx(slow)


def test_reordered_benchmark_passage_is_found(spark, odd):
    item = prose(77, 40).split()
    moved = " ".join(item[20:] + ["between"] + item[:20])
    docs = odd.union(table(spark, [(300, prose(1, 50) + " " + moved + " " + prose(2, 50)), (301, prose(3, 200)), (302, " ".join(item[:15]))]))
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(300, 7, 1.0)]
    assert sorted(t["text_word"] for t in found[0]["tiles"]) == [50, 71]
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_token_counts_equal_the_unigram_tokenizer(spark, odd):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.model_vocabulary("piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    rows = token_counts.count_tokens(odd.where("text is null or text not like '%▁%'"), pieces).collect()
    texts = dict(enumerate(ODD_TEXTS))
    for row in rows:
        if row["doc_id"] is not None:
            assert row["n_tokens"] == len(tokenizer.encode(texts[row["doc_id"]] or "").ids), repr(texts[row["doc_id"]])


def test_only_the_first_copy_of_a_passage_stays(spark, odd):
    long_line = prose(9, 60)
    passage = "\n".join(prose(k, 6) for k in range(50, 62))
    docs = odd.union(table(spark, [(400, f"start\n{long_line}\nend"), (401, f"other\n{long_line}\nlast"), (402, "one\n" + passage), (403, "two\nthree\n" + passage)]))
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).where("doc_id is not null").collect()}
    assert got[400] == f"start\n{long_line}\nend" and got[401] == "other\nlast"
    assert got[402] == "one\n" + passage and got[403].startswith("two\nthree") and len(got[403]) < 0.5 * len(passage)
    assert {k: got[k] for k in range(len(ODD_TEXTS))} == dict(enumerate(ODD_TEXTS))
    assert line_chunks.drop_repeated_chunks(docs).count() == docs.count()


def test_copies_made_of_short_lines_go_whole(spark):
    """However the chunks of a copied text fall, none of its lines stays."""
    texts = ["\n".join(prose(100 * k + n, 20) for n in range(3 + k % 5)) for k in range(40)]
    docs = table(spark, [(2 * k + copy, text) for k, text in enumerate(texts) for copy in (0, 1)])
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert [got[2 * k] for k in range(40)] == texts
    assert all(got[2 * k + 1] == "" for k in range(40))


@pytest.mark.parametrize("lines, words", [(2, 30), (3, 20), (4, 15), (17, 3)])
def test_repeated_passages_go_whatever_surrounds_them(spark, lines, words):
    passage = [prose(7000 + k, words) for k in range(lines)]
    docs = [[prose(100 * k + n, 8 + n) for n in range(3)] for k in range(1, 31)]
    texts = [(k, "\n".join([*rest[:2], *passage, rest[2]])) for k, rest in enumerate(docs)]
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(table(spark, texts)).collect()}
    assert got == {k: texts[0][1] if k == 0 else "\n".join(rest) for k, rest in enumerate(docs)}


def test_copies_of_long_and_short_lines_go_whole(spark):
    texts = ["\n".join(prose(50 * k + n, size) for n, size in enumerate(sizes)) for k, sizes in enumerate([(60, 9, 70), (5, 80, 3), (90, 49), (51, 2, 2, 55, 1, 60)])]
    docs = table(spark, [(10 * copy + k, text) for k, text in enumerate(texts) for copy in (0, 1)])
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert got == {k: text for k, text in enumerate(texts)} | {10 + k: "" for k in range(4)}


def test_first_copy_stays_whole_in_a_text_that_repeats_itself(spark):
    line = prose(5, 30)
    docs = table(spark, [(1, "\n".join([line] * 20))])
    assert line_chunks.drop_repeated_chunks(docs).first()["text"] == f"{line}\n{line}"


def test_one_document_of_each_group_stays(spark, odd):
    """The document with the smallest id stays, wherever the id column stands, and once however often it comes."""
    rows = [(7, prose(1, 80)), (5, prose(1, 80)), (6, prose(2, 80)), (None, prose(1, 80)), (None, prose(3, 80)), (5, prose(4, 80))]
    docs = table(spark, rows * 2).select("text", "doc_id")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == ["text", "doc_id"]
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(found) == 4 and set(found) == {(5, prose(1, 80)), (6, prose(2, 80)), (None, prose(3, 80)), (5, prose(4, 80))}
    assert simhash.keep_one_of_each(odd).columns == odd.columns


def test_licence_families(spark, odd):
    notices = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    docs = odd.union(table(spark, [(500 + k, f"{prose(k, 30)}\n{n}\n{prose(k + 9, 30)}") for k, n in enumerate(notices)]))
    found = license_scan.find_licences(docs).collect()
    assert [(r["doc_id"], r["line"], r["family"]) for r in sorted(found, key=lambda r: r["doc_id"])] == [(500, 2, "apache"), (501, 2, "mit"), (502, 2, "cc-by-nc")]


def test_licence_notices_inside_longer_lines(spark):
    notices = {
        "apache": "Licensed under the Apache License, Version 2.0.",
        "mit": "Released under the MIT License.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "reserved": "All rights reserved.",
        "gpl": "This work is licensed under the GNU General Public License, version 3.",
    }
    texts = [(n, f"{prose(n, before)}. {notice} {prose(n + 50, 45 - before)}") for before in (0, 13, 20, 45) for n, notice in enumerate(notices.values(), 10 * before)]
    plain = [(1000 + k, prose(k, 60)) for k in range(50)]
    found = license_scan.find_licences(table(spark, texts + plain)).collect()
    assert {r["doc_id"]: r["family"] for r in found} == {10 * before + k: family for before in (0, 13, 20, 45) for k, family in enumerate(notices)}
    assert len(found) == len(texts)


def test_url_rules(spark):
    urls = [f"http://{'bad' if k % 4 == 0 else 'fine'}.example.org/{k}/shop?ref=1" for k in range(200)]
    urls += ["HTTP://WWW.Example.COM/en/x", "http://a.net/es/1", None, "no address", "http://example.com", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, token int")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(200)], "doc_id long, quality int")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, labels, rules).collect()}
    assert all((got[k][3] == "block") == (k % 4 == 0) for k in range(200))
    assert [got[k] for k in range(200, 206)] == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("a.net", "/es/1", "net/es/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("example.com", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
    ]
    assert url_rules.judge_urls(pages.limit(0), labels, rules).count() == 0


def test_empty_tables_give_empty_results(spark, scratch):
    docs, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    token_store.write_tokens(docs, os.path.join(scratch, "empty"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    for result in (
        quality_rules.judge_quality(docs, labels),
        quality_model.classify_quality(docs, labels),
        token_store.read_tokens(spark, os.path.join(scratch, "empty")),
        packing.pack(docs, tokenizer_file("byte_bpe_50k.json")),
        simhash.near_duplicates(docs),
        simhash.keep_one_of_each(docs),
        line_chunks.drop_repeated_chunks(docs),
        license_scan.find_licences(docs),
        decontamination.find_benchmark_passages(docs, items),
        token_counts.count_tokens(docs, (("a", -1.0),)),
    ):
        assert result.count() == 0
