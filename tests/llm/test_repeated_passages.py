"""Removal of repeated passages against plain Python, on made-up texts."""

import random

import numpy as np

from clickcart.llm import repeated_passages
from clickcart.llm.words import long_windows
from plain_text import words


def plain_removal(rows, width):
    """Kept words, and the removed positions, of each row."""
    last = float("inf")
    own = [(last if i is None else i, words(t or "")) for i, t in rows]
    first = {}
    for i, w in own:
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, last), i)
    out = []
    for i, w in own:
        gone = {k + d for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < i for d in range(width)}
        out.append((" ".join(v for k, v in enumerate(w) if k not in gone), sorted(gone)))
    return out


def longest_shared(rows, at, width):
    """The greatest ``width * 2^k`` of a window of row ``at`` that an earlier row has."""
    found, w = 0, words(rows[at][1] or "")
    while True:
        size = max(width, 2 * found)
        earlier = {tuple(v[k:k + size]) for i, t in rows if i is not None and (rows[at][0] is None or i < rows[at][0])
                   for v in [words(t or "")] for k in range(len(v) - size + 1)}
        if not any(tuple(w[k:k + size]) in earlier for k in range(len(w) - size + 1)):
            return found
        found = size


def check(spark, rows, width=13):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages.without_repeated_passages(docs, width).collect()
    expected = plain_removal(rows, width)
    assert len(got) == len(rows)
    told = lambda i, text, removed, n: (i is None, i, text, removed, n)
    assert sorted(told(r.doc_id, r.kept_text, [k for s in r.removed for k in range(s.start, s.start + s.length)], r.n_words)
                  for r in got) == sorted(told(i, kept, gone, len(words(t or "")))
                                          for (i, t), (kept, gone) in zip(rows, expected))
    return {r.doc_id: r for r in got}


def test_hashes_of_long_windows_tell_windows_apart():
    sequence = np.array([1, 2, 3, 1, 2, 3, 1, 2], np.uint64)
    a = long_windows(sequence, 5)
    assert len(a) == 4 and a[0] == a[3] and len(set(a.tolist())) == 3
    assert len(long_windows(sequence, 9)) == 0


def test_passages_of_earlier_documents_go(spark, odd_texts):
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 3)
    passages = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 40, 200)]
    texts = [t for t in odd_texts if len(t or "") < 5000]
    for _ in range(150):
        parts = [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(3)]
        texts.append(f" {rng.choice(passages)}\n".join(parts) + rng.choice(["", " " + rng.choice(passages)]))
    texts += [texts[-1]] * 20
    ids = rng.sample(range(-5, 1000), len(texts))
    rows = list(zip(ids, texts)) + [(None, passages[3]), (None, texts[-1]), (ids[3], texts[-2]), (ids[-3], texts[-3])]
    got = check(spark, rows)
    for at in range(0, len(rows) - 4, 9):
        if ids[at] not in (ids[3], ids[-3]):
            assert got[ids[at]].longest == longest_shared(rows, at, 13)


def test_other_widths_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (2, "x b c d y"), (3, "b c"), (4, None), (5, "c d e f")]
    check(spark, rows, 3)
    check(spark, rows, 2)
    assert repeated_passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_windows_of_twice_the_width_are_found_wherever_they_start(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    rows = []
    for i in range(0, 60, 2):
        passage = text(26 if i % 4 else 52)  # exactly one window of that length
        rows += [(i, f"{text(20)} {passage} {text(20)}"), (i + 1, f"{text(5)} {passage} {text(9)}")]
    got = check(spark, rows)
    assert [got[i].longest for i in range(60)] == [0 if i % 2 == 0 else 26 if (i - 1) % 4 else 52 for i in range(60)]
