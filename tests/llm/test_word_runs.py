"""Repetitive stretches against brute force. All texts are made up for the tests."""

import hashlib
import random

import pytest

from logsift.llm.word_runs import find_word_runs, run_digests, runs_in_texts


def brute_runs(words, min_words=6, min_repeats=4):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_text(pick):
    words = []
    for _ in range(pick.randrange(6)):
        unit = [b"%d" % pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randrange(1, 9))]
        words += (unit * pick.choice([1, 1, 2, 4, 5, 9]))[: pick.randrange(1, 60)]
    return words


@pytest.mark.parametrize("least", [(6, 4), (1, 4), (12, 5)])
def test_runs_equal_brute_force(least):
    pick = random.Random(3)
    for _ in range(300):
        texts = [looping_text(pick) for _ in range(pick.randrange(5))]
        assert [list(map(tuple, runs.tolist())) for runs in runs_in_texts(texts, *least)] == [brute_runs(t, *least) for t in texts]


def test_few_repeats_are_refused():
    with pytest.raises(ValueError):
        runs_in_texts([[b"a"] * 9], min_repeats=3)


def test_runs_of_documents(spark):
    texts = [None, "", " \n", "one", "a b " * 5 + "c", "x " * 7 + "é é " * 8, "no loop in here at all", "w " * 200_000, "a b " * 5 + "c"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "a a a a a a", "x")], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in find_word_runs(docs).collect()}
    assert len(rows) == len(texts) + 1
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        if k != 7:
            assert [tuple(run) for run in rows[k]["runs"]] == brute_runs(words)
    assert [tuple(run) for run in rows[7]["runs"]] == [(0, 200_000, 1)] and rows[7]["collapsed"] == "w"
    assert rows[4]["collapsed"] == "a b c" and rows[0]["collapsed"] == "" and rows[None]["collapsed"] == "a"
    digests = {r["doc_id"]: r for r in run_digests(find_word_runs(docs)).collect()}
    assert digests[5][1:6] == (2, 7, 8, 1, 8000)
    assert digests[5]["runs_sha256"] == hashlib.sha256(b"0,7,1\n7,8,1\n").hexdigest()
    assert digests[0][1:6] == (0, None, None, None, None) and digests[0]["collapsed_sha256"] == hashlib.sha256().hexdigest()
    assert find_word_runs(docs.limit(0)).count() == 0
