"""URL rules against brute force, and texts of very many lines. All rows are made up for the tests."""

import random
import time
import tracemalloc
from itertools import combinations

from logsift.llm import line_chunks, token_counts, token_store, url_rules
from logsift.llm.encoding import tokenizer_file


def test_rules_equal_brute_force(spark):
    pick = random.Random(2)
    urls = [f"http://{pick.choice('abc')}.test/{pick.choice('xyz')}/{pick.choice('pq')}" for _ in range(300)]
    quality = [int(pick.random() > (0.9 if "a.test" in url and "/x" in url else 0.3)) for url in urls]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    tokens = [frozenset([f"h:{url[7]}", "h:test", f"p:{url[14]}", f"p:{url[16]}"]) for url in urls]
    bad = [t for t, q in zip(tokens, quality) if not q]
    want = {}
    for subset in {frozenset(s) for t in set(tokens) for n in range(1, 5) for s in combinations(t, n)}:
        having = [t for t in bad if subset <= t]
        if len(having) >= 10:
            # Tokens that occur in the same bad pages as one of the set belong to it.
            rule = subset | {t for t in set().union(*bad) for own in subset if [t in b for b in bad] == [own in b for b in bad]}
            share = len(having) / sum(rule <= t for t in tokens)
            if share >= 0.6:
                want[tuple(sorted(rule))] = (round(share, 9), len(having))
    found = url_rules.mine_rules(pages, labels, min_pages=10).collect()
    assert {tuple(r["tokens"]): (round(r["confidence"], 9), r["support"]) for r in found} == want and want


def test_a_long_url_on_many_pages_is_one_rule(spark):
    """A bad host stays blocked however many good pages there are."""
    long_url = "http://bad.test/" + "/".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}w" for k in range(40))
    urls = [long_url] * 40 + [f"http://good{k % 7}.test/page" for k in range(3000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(k, int(k >= 40)) for k in range(len(urls))], "doc_id long, quality int")
    judged = url_rules.judge_urls(pages, labels, []).groupBy("verdict").count().collect()
    assert {r["verdict"]: r["count"] for r in judged} == {"block": 40, "allow": 3000}


def test_many_lines_are_cut_in_linear_time(spark):
    lines = [f"line number {k} of a long text that repeats elsewhere" for k in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines[:60_000])), (2, "\n".join(["an own line", *lines]))], "doc_id long, text string")
    start = time.monotonic()
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert got == {1: "\n".join(lines[:60_000]), 2: "\n".join(["an own line", *lines[60_000:]])}
    assert time.monotonic() - start < 60


def pieces_of(text, scores, unknown):
    """The fewest-cost pieces of a text by trying all ways to cut it: score and number of pieces."""
    ways = [(0.0, 0)] if not text else []
    for size in range(1, len(text) + 1):
        if text[:size] in scores or size == 1:
            score, count = pieces_of(text[size:], scores, unknown)
            ways.append((score + scores.get(text[:size], unknown), count + 1))
    return max(ways)


def test_best_path_equals_all_ways_to_cut():
    pick = random.Random(5)
    vocabulary = {"a": -2.03, "b": -3.11, "c": -2.57, "ab": -4.29, "bca": -5.83, "cab": -4.71, "aabb": -6.37, "▁a": -2.91, "▁": -3.43}
    counter = token_counts.PieceCounter(tuple(vocabulary.items()))
    for _ in range(300):
        text = "".join(pick.choice("▁abc") for _ in range(pick.randrange(12)))
        score, count = counter.best_path(text)
        want = pieces_of(text, vocabulary, counter.unknown)
        assert (round(score, 6), count) == (round(want[0], 6), want[1]), text


def test_counting_a_text_without_blanks_takes_little_memory():
    counter = token_counts.PieceCounter((("ab", -1.0), ("c", -2.0), ("abc", -2.5), ("▁", -3.0)))
    text = "abc" * 200_000
    tracemalloc.start()
    assert counter.best_path(text)[1] == 200_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * len(text)  # the automaton's own copy has 4 bytes a character


def test_reading_stored_tokens_moves_no_segments(spark, tmp_path):
    path = str(tmp_path / "store")
    docs = spark.range(100).selectExpr("id as doc_id", "concat('text number ', id) as text")
    token_store.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    plan = token_store.read_tokens(spark, path)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line and "chunks" in line]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and not moved
