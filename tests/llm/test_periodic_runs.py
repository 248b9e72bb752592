"""Periodic runs against a search over all periods, on made-up word sequences."""

import random

import numpy as np

from clickcart.llm import periodic_runs
from plain_text import words


def all_runs(w):
    """Every run, by trying each period at each place."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            length = i - start + q
            stretch = w[start:start + length]
            if i > start and length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences():
    rng = random.Random(1)
    for n in range(1500):
        own = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(40))]
        if n % 2 and own:
            a = rng.randrange(len(own))
            p = 1 + (len(own) - a) // rng.randint(3, 9)
            own = [own[i] if i < a else own[a + (i - a) % p] for i in range(len(own))] * rng.choice([1, 1, 3])
        yield own


def test_automaton_finds_exactly_the_runs():
    for own in sequences():
        assert periodic_runs.word_runs(own) == all_runs(own)


def test_no_run_lies_outside_the_repetitive_stretches():
    texts = list(sequences())
    hashes = np.array([w + 1 for own in texts for w in own], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    firsts = np.concatenate(([0], np.cumsum([len(own) for own in texts])))
    found = [[] for _ in texts]
    for text, start, stop in periodic_runs.repetitive_stretches(hashes, firsts):
        own = texts[text][start - firsts[text]:stop - firsts[text]]
        found[text] += [(start - firsts[text] + s, n, q) for s, n, q in periodic_runs.word_runs(own)]
    assert [sorted(f, key=lambda r: (r[0], r[2])) for f in found] == [all_runs(own) for own in texts]


def test_texts_are_collapsed_to_one_period(spark, odd_docs, odd_texts):
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(odd_docs, ("doc_id", "score")).collect()}
    for n, text in enumerate(odd_texts):
        own = words(text or "")
        runs = all_runs(own) if len(own) < 1000 else []
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[n].runs == runs and got[n].n_words == len(own) and got[n].score == "kept"
        assert got[n].collapsed == " ".join(w for k, w in enumerate(own) if k not in dropped)
    assert got[9].collapsed == "a b c" and got[9].runs == [(0, 150, 3)]


def test_report_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "x y x y x y x y z z z z z z z"), (2, "a b"), (3, None)], "doc_id long, text string")
    one, two, three = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 8, 7, 1, 7000)
    assert two[1:6] == three[1:6] == (0, None, None, None, None)
    assert three.runs_sha256 == three.collapsed_sha256 == two.runs_sha256
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
