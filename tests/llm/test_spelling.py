"""Spelling variants against brute force. All words are made up."""

import random
import re
from collections import Counter

from orderly.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_brute_force(spark):
    rng = random.Random(7)
    words = {"".join(rng.choice("aé") for _ in range(rng.randint(7, 11))) for _ in range(500)}
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    found = Counter((r.word, r.near) for r in spelling.near_words(table).collect())
    assert found == Counter((a, b) for a in words for b in words if one_edit(a, b))


def test_variants_equal_brute_force(spark):
    rng = random.Random(9)
    base = ["aardvark", "élégance", "Éléphant", "zeppelin", "notation"]
    texts = [None, "", "short words only", "zeppelin" * 3000, "notation1notation " * 150, "notatio notatio notatiom " * 8, "notatiomm"]
    for _ in range(500):
        word = rng.choice(base)
        if rng.random() < 0.2:
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", "x", word[place] * 2]) + word[place + 1 :]
        texts.append(f"({word}) {word.upper() if word.isascii() else word}")
    texts += texts[-3:]
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, n string")
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    assert any(forms.values())
    assert Counter(map(tuple, spelling.spelling_variants(docs).collect())) == Counter(
        (w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()
    )


def test_forms_are_followed_to_the_last(spark):
    # Each word is one edit from the next, which is ten times as frequent.
    chain = ["abcdefgh", "abcdefgx", "abcdefyx", "abcdewyx", "abcdvwyx"]
    docs = spark.createDataFrame([(f"{w} " * (2 * 10**i),) for i, w in enumerate(chain)], "text string")
    found = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert {r.root for r in found.values()} == {chain[-1]}
    assert [found[w].form for w in chain] == chain[1:] + [None]
    assert spelling.spelling_variants(docs.where("false")).count() == 0
