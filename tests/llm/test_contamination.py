import random
import re

import pytest

from dailycast.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for name, item in items:
            wanted = words_of(item)
            n = min(window, len(wanted))
            runs = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in runs:
                    hit |= set(range(i, i + n))
                    found.add(name)
        out.append((doc_id, len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [8 << 20, 300])
def test_occurrences_equal_a_plain_search(spark, block_bytes):
    rng = random.Random(7)

    def prose(n: int) -> str:
        return "".join(rng.choice(["a", "B", "the", "Łódź", "x1", "É"]) + rng.choice([" ", ", ", "\n", "--", "; "]) for _ in range(n))

    items = [(i, prose(rng.choice([0, 1, 2, 3, 4, 7, 12, 30]) + 4 * (i > 3))) for i in range(40)]
    items += [(3, "the"), (50, None), (51, ""), (None, "zebra crossing"), (52, items[20][1]), (20, items[20][1]), (53, "only here")]
    docs = [(i, prose(rng.randrange(60)) + (items[rng.randrange(40)][1] or "") + prose(3)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "ends with only"), (103, "here it begins"), (104, "a zebra-crossing"), (105, prose(900)), (1, docs[1][1]), (1, docs[1][1]), (None, "only HERE")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string").coalesce(2)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_test_items(table, tests, window=5, block_bytes=block_bytes)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()], key=str) == by_hand(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contamination.find_test_items(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination.find_test_items(docs, items.limit(0)).select("n_words", "n_hit", "items").collect()] == [(2, 0, [])]
