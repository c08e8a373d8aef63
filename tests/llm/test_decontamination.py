"""Benchmark passages against a plain search. All texts are made up."""

import random
import re

import pytest

from orderly.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def split(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(text, items, window):
    """Number of words, of hit words, and the items found."""
    words, hit, found = split(text), set(), set()
    for item, sought in items:
        sought = split(sought)
        size = min(window, len(sought))
        for i in range(len(sought) - size + 1) if size and item is not None else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == sought[i : i + size]:
                    found.add(item)
                    hit.update(range(j, j + size))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Documents and items over few words, with passages copied between them."""
    rng = random.Random(4)

    def some(n):
        return " ".join(rng.choice(["ab", "Ba", "cé", "d1"]) for _ in range(n))

    items = [(i, some(rng.randint(1, 30))) for i in range(20)]
    items += [(3, "short ONE"), (21, None), (22, ""), (23, " .,; "), (None, "ab ab ab"), items[5], (24, "x " * 300)]
    docs = [None, "", "...", "short. one", "x," * 700, some(400)]
    for _ in range(60):
        passage = split(rng.choice(items[:20])[1])
        docs.append(", ".join(split(some(rng.randint(0, 15))) + passage[rng.randint(0, 3) :] + ["end"]))
    return docs + docs[-2:], items


@pytest.mark.parametrize("window,block_bytes", [(6, 1 << 20), (10, 1500)])
def test_passages_match_a_plain_search(spark, texts, window, block_bytes):
    docs, items = texts
    rows = [(i, t, "kept", 7) for i, t in enumerate(docs)] + [(8, docs[8], "kept", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, items string, n_hit int")
    found = decontamination.with_overlap(table, spark.createDataFrame(items, ITEMS), window, block_bytes).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    known = dict(items[:20]) | {24: items[-1][1]}
    for row in found:
        assert (row["items"], row.n_hit) == ("kept", 7)
        n_words, n_hit, names = expected(row.text, items, window)
        assert (row.overlap.n_words, row.overlap.n_hit, sorted(row.overlap["items"])) == (n_words, n_hit, names)
        words = split(row.text)
        for m in row.overlap.matches:
            if m.item_id in known and m.item_id != 3:
                sought = split(known[m.item_id])[m.item_start : m.item_start + m.end - m.start]
                assert words[m.start : m.end] == sought


def test_long_matches_are_reported_whole(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "clean text")], "doc_id long, text string")
    items = spark.createDataFrame([(9, f"start {passage}")], ITEMS)
    [match] = decontamination.with_overlap(docs, items).where("doc_id = 1").first().overlap.matches
    assert tuple(match) == (1, 41, 9, 1)
    kept = decontamination.without_benchmark_passages(docs, items)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "a b c")], ITEMS)
    assert decontamination.with_overlap(docs.where("false"), items).count() == 0
    assert decontamination.with_overlap(docs, items.where("false")).first().overlap.n_hit == 0
