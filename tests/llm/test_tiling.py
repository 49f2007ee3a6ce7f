"""Benchmark passages against brute-force tiling. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from logsift.llm import decontamination as dec


def brute_tiles(item, text, least):
    """The longest common unmarked run, again and again; of equals, the first in the text, then in the item."""
    free_item, free_text, found = [True] * len(item), [code >= 0 for code in text], []
    while True:
        best = (least - 1, 0, 0)
        for b in range(len(text)):
            for a in range(len(item)):
                n = 0
                while a + n < len(item) and b + n < len(text) and free_item[a + n] and free_text[b + n] and item[a + n] == text[b + n]:
                    n += 1
                best = max(best, (n, a, b), key=lambda tile: tile[0])
        n, a, b = best
        if n < least:
            return found
        found.append((a, b, n))
        for k in range(n):
            free_item[a + k] = free_text[b + k] = False


@pytest.mark.parametrize("least", [1, 2, 5])
def test_tiles_equal_brute_force(least):
    pick = random.Random(3)
    for _ in range(150):
        kinds = pick.choice([1, 2, 3, 6])
        item = [pick.randrange(kinds) for _ in range(pick.randrange(1, 22))]
        text = [pick.randrange(-1, kinds) for _ in range(pick.randrange(1, 35))]
        assert dec.tiles(np.array(item), np.array(text), least) == brute_tiles(item, text, least)


def test_short_sentences_may_move():
    sentences = ["the ship came in late", "nobody saw it", "all of the lamps were out that night", "it rained", "the captain had gone home", "so we waited"]
    item = dec.Benchmark.of([(1, ". ".join(sentences))])
    pick = random.Random(4)
    for _ in range(50):
        pick.shuffle(sentences)
        text = "something else was written here before. " + ". ".join(sentences) + ". and something else after it"
        assert [hit[0] for hit in item.matches(text)] == [1]
    assert not list(item.matches("all of the lamps were out that night. then the ship left and we saw nobody at home"))


def test_short_items_and_scripts_without_blanks():
    items = dec.Benchmark.of([(1, "yes we can"), (2, "我们今天去学校上课吧"), (3, " ?! ")])
    found = sorted((item, share) for item, share, _ in items.matches("他说我们今天去学校上课吧！ YES, we can."))
    assert found == [(1, 1.0), (2, 1.0)]
    assert not list(items.matches("yes we often can 我们明天去学校")) and not list(items.matches("?!"))


def test_repetitive_texts_take_linear_time():
    same = "a " * 200_000
    items = dec.Benchmark.of([(1, same)])
    assert [len(tiles) for *_, tiles in items.matches(same + "b " + same)] == [1]


def test_several_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(dec, "BLOCK_BYTES", 60)
    texts = [f"item {k} is about the {k} things that were seen there" for k in range(6)]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate([*texts[:4], "a clean one", None])], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert sorted(r["doc_id"] for r in dec.drop_contaminated(docs, items, 1.0).collect()) == [4, 5]
