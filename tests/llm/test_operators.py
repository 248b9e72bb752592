"""Text operators against plain Python versions, exact round trips and held-out rows."""

import io
import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickcart.llm import (archives, components, decontamination, language_model, languages, near_duplicates, packing,
                           quality, sharding, token_files, toxicity)
from clickcart.llm.words import Texts
from plain_text import EMPTY, lower, words


def test_quality_counts_match_plain_python(odd_texts):
    got = np.stack(quality.count_text(Texts(pa.array(odd_texts, pa.string())))[:5], axis=1)
    for text, counts in zip(odd_texts, got):
        text = text or ""
        w = words(text)
        grams = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + d for k in range(len(w) - 2) if grams[tuple(w[k:k + 3])] > 1 for d in range(3)}
        seen, again = set(), 0
        for line in text.split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        assert counts.tolist() == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)]


def test_allowed_rejections_are_exact():
    for n, p, error in ((500, 0.01, 0.05), (2000, 0.01, 0.001), (100, 0.01, 0.05)):
        tail = lambda k: sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        k = quality.allowed_rejections(n, p, error)
        assert (k < 0 or tail(k) <= error) and tail(k + 1) > error


def test_cutoffs_reject_bad_texts_but_hardly_any_good_ones(spark):
    rows = [("en", i % 97 == 0 and 300 or i % 50) for i in range(6000)]
    good = spark.createDataFrame([(s, *([v] * len(quality.SIGNALS))) for s, v in rows],
                                 "stratum string, " + ", ".join(f"{c} long" for c in quality.SIGNALS))
    cut = quality.safe_cutoffs(good, good, max_loss=0.1).first()
    for name in quality.SIGNALS:
        assert sum(v > cut[f"max_{name}"] for _, v in rows) <= 0.02 * len(rows)
        assert cut[f"max_{name}"] < 300
    assert quality.safe_cutoffs(good, good.limit(20)).first()["max_symbols"] is None


def test_a_few_hundred_good_texts_prove_cutoffs(spark):
    columns = "stratum string, " + ", ".join(f"{c} long" for c in quality.SIGNALS)
    table = lambda rows: spark.createDataFrame([(s, *([v] * len(quality.SIGNALS))) for s, v in rows], columns)
    good = table([(s, i % 50) for s in ("en", None) for i in range(450)])
    others = table([(s, 300 if i % 5 == 0 else i % 50) for s in ("en", None) for i in range(500)])
    found = quality.safe_cutoffs(others, good).collect()
    assert {r.stratum for r in found} == {"en", None}
    assert all(49 <= r[f"max_{name}"] < 300 for r in found for name in quality.SIGNALS)


def _components(texts):
    """Brute force over all pairs of shingle sets."""
    sets = []
    for t in texts:
        w = words(lower(t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root, [len(s) for s in sets]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    rng = random.Random(5)
    texts = list(odd_texts)
    for size in (8, 40, 120):  # families whose members drift away from the first one
        own = [rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(size)]
        for _ in range(15):
            own[rng.randrange(size)] = f"new{rng.random()}"
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    root, sizes = _components(texts)
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == sizes


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (None, 5)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_bins_hold_no_conflicts_and_nothing_is_lost(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, rng.randint(1, 260), rng.choice(["hot", "hot", "a", "b", "c", None]), rng.choice([None, 1, 2, i]))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    placed = packing.pack_documents(docs, capacity=100, group_rows=150).toPandas()
    by_id = {r[0]: r for r in rows}
    assert placed.groupby("doc_id")["size"].sum().to_dict() == {r[0]: r[1] for r in rows}
    for _, own in placed.groupby("bin_id"):
        assert own["size"].sum() <= 100
        own = own.sort_values("position")
        assert own["position"].tolist() == (own["size"].cumsum() - own["size"]).tolist()
        for column in (2, 3):
            values = [by_id[i][column] for i in own["doc_id"] if by_id[i][column] is not None]
            assert len(values) == len(set(values))
    assert packing.pack_documents(packing.measured(odd_docs)).select("doc_id").distinct().count() == odd_docs.count()


def test_tightest_compatible_bin_is_taken():
    bins, none, one = packing.Bins(10, 1, 0), -1, 0
    assert bins.place(70, one, none, 100) == (0, 0)
    assert bins.place(60, none, none, 100) == (1, 0)
    assert bins.place(30, one, none, 100) == (1, 60)  # bin 0 is tighter but has that source
    assert bins.place(30, none, none, 100) == (0, 70)


def test_packing_many_sources_equals_plain_best_fit(spark):
    rng = random.Random(8)
    rows = [(i, rng.randint(1, 60), f"s{rng.randint(0, 700)}", rng.choice([None, rng.randint(0, 300)])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    placed = packing.pack_documents(docs, capacity=100).toPandas()
    bins = []  # of each bin: room, time of its last change, sources, clusters, documents
    for turn, (doc, size, source, cluster) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))):
        fits = [b for b in bins if b[0] >= size and source not in b[2] and (cluster is None or cluster not in b[3])]
        if fits:
            best = min(fits, key=lambda b: (b[0], -b[1]))
        else:
            best = [100, 0, set(), set(), []]
            bins.append(best)
        best[0] -= size
        best[1] = turn
        best[2].add(source)
        best[3].add(cluster)
        best[4].append(doc)
    expected = {frozenset(b[4]) for b in bins}
    assert {frozenset(ids) for _, ids in placed.groupby("bin_id")["doc_id"]} == expected
    assert len(expected) <= 1.02 * sum(r[1] for r in rows) / 100 + 1


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(8**3).selectExpr("id div 64 AS x", "id div 8 % 8 AS y", "id % 8 AS z")
    rows = cells.withColumn("at", sharding.hilbert_index(["x", "y", "z"], 3)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z) == 1 for a, b in zip(rows, rows[1:]))


def test_sources_with_a_common_beginning_are_kept_apart(spark):
    rows = [(i, 10, None if i % 50 == 0 else f"https://host{i % 40:03d}.example/feed") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string")
    placed = sharding.with_name_order(docs, "source", "by_source")
    names = sorted(r[2] for r in rows if r[2])
    first = {name: names.index(name) for name in set(names)}
    assert {(r.source, r.by_source) for r in placed.collect()} == {*first.items(), (None, None)}
    shards = sharding.shard_along_curve(placed, ["by_source"], shards=8).toPandas()
    # A level is half a shard long, so a filter on one source reads two of eight shards at most.
    assert shards.groupby("source")["shard"].nunique().max() <= 2


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, 10 + i % 7, float(i % 5), None if i % 11 == 0 else float(i % 3)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, a double, b double")
    got = sharding.shard_along_curve(docs, ["a", "b"], shards=6).toPandas()
    assert sorted(got["doc_id"]) == list(range(3000))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * 17
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_languages_are_recognised_on_unseen_texts(spark, odd_docs):
    rng = random.Random(4)
    parts = {"xx": ["zor", "kva", "plim", "odd"], "yy": ["shu", "mei", "tao", "lin"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))
    train = spark.createDataFrame([(lang, text(lang)) for lang in parts for _ in range(40)] + [("xx", None), (None, "a")],
                                  "lang string, text string")
    learned = languages.learn_filter(train)
    unseen = spark.createDataFrame([(i, text("xx" if i % 2 else "yy")) for i in range(50)], "doc_id long, text string")
    got = languages.predict_languages(unseen, learned).collect()
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in languages.predict_languages(odd_docs, learned).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {0, 1, 2, 14}
    untrained = languages.learn_filter(train.limit(0))
    assert {r.lang_pred for r in languages.predict_languages(odd_docs, untrained).collect()} == {"und"}


def test_toxic_words_are_learned_with_their_forms(spark, odd_docs):
    rng = random.Random(6)
    rows = []
    for i in range(600):  # "grumf" stands for an insult; it is made up for this test
        text = [f"w{rng.randint(0, 80)}" for _ in range(30)]
        toxic = i % 5 == 0
        if toxic:
            text[rng.randrange(30)] = "grumf" + rng.choice(["", "er", "ling", "ed"])
        rows.append((i, " ".join(text), int(i % 7 == 0), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, low_quality int, toxic int")
    chain = toxicity.train_chain(labelled)
    test = spark.createDataFrame([(1, "Some w3 GRUMFISH, w9"), (2, "some w3 w9 w10"), (3, None)], "doc_id long, text string")
    assert [r.is_toxic for r in toxicity.score_texts(test, chain).orderBy("doc_id").collect()] == [True, False, False]
    assert not any(r.is_toxic for r in toxicity.score_texts(odd_docs, toxicity.train_chain(labelled.limit(0))).collect())


def test_questions_are_found_with_changed_values(spark, odd_docs):
    question = ("A train leaves the station at 40 km per hour while Anna waits near the old bridge for 3 hours "
                "before she calls Peter to ask how far the train has gone")
    changed = question.replace("40", "65").replace("Anna", "Maria").replace("Peter", "Jonas").replace("3 hours", "7 hours")
    mixed = question.replace("train has", "boat that Maria saw has")
    bench = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Intro text. " + question + " End."), (2, "Before. " + changed), (3, mixed[:40]),
                                  (4, None), (5, "nothing of the kind, but 40 km per hour")], "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_questions(docs, bench).collect()}
    assert set(got) == {1, 2} and not got[1].changed and got[2].changed
    assert {r.doc_id for r in decontamination.without_questions(docs, bench).collect()} == {3, 4, 5}
    assert decontamination.without_questions(odd_docs, bench).count() == odd_docs.count()
    assert decontamination.find_questions(docs, bench.limit(0)).count() == 0


def test_questions_with_names_at_the_start_of_sentences(spark):
    bench = spark.createDataFrame([(1, "Tom has 5 apples. Tom gives 2 to Anna. How many apples does Tom have?"),
                                   (2, "Who is the king of Spain?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Ben has 7 apples. Ben gives 3 to Lisa. How many apples does Ben have?"),
                                  (2, "Bob is the king of Spain.")], "doc_id long, text string")
    got = decontamination.find_questions(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.changed) for r in got] == [(1, 1, True)]


def test_questions_with_longer_names_and_spelled_numbers(spark):
    question = "Tom has 5 apples. Tom gives 2 to Anna. How many apples does Tom have?"
    changed = [question.replace("Tom", "Mary Ann"), question.replace("5", "seven").replace("2", "three"),
               question.replace("Tom", "Jean-Luc").replace("5", "twenty-five").replace("Anna", "Lisa May Brown")]
    other = "Mary Ann has seven brothers. Mary Ann wrote to three of them. How many letters did they ever answer?"
    bench = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"A short intro. {t} And the end.") for i, t in enumerate([*changed, other])],
                                 "doc_id long, text string")
    got = decontamination.find_questions(docs, bench).collect()
    assert {(r.doc_id, r.first_word, r.changed) for r in got} == {(0, 3, True), (1, 3, True), (2, 3, True)}
    assert [r.doc_id for r in decontamination.without_questions(docs, bench).collect()] == [3]


def test_exact_copies_of_short_questions_are_found(spark):
    questions = ["Who wrote Harry Potter?", "What is the capital of Peru?", "Is 3 + 4 + 5 = 12?",
                 "Add 1 2 3 4 5 6 7 8 9 10 11 12"]
    bench = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f'Quiz: 5) "{q}" Think.') for i, q in enumerate(questions)],
                                 "doc_id long, text string")
    got = decontamination.find_questions(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(len(questions))}
    assert not any(r.changed for r in got)


def test_slots_must_be_consistent():
    ours = np.array([1, 2, 1, 2, 1, 2], dtype=np.uint64)
    assert decontamination.Index._consistent(ours, ours + np.uint64(9))
    assert not decontamination.Index._consistent(ours, np.arange(6, dtype=np.uint64))


def test_elias_fano_finds_exactly_its_values():
    rng = np.random.default_rng(0)
    for values in (np.unique(rng.integers(0, 1 << 40, 3000)), np.arange(500), np.array([7]), np.array([], dtype=int)):
        values = values.astype(np.uint64)
        asked = np.unique(np.concatenate([values, values + np.uint64(1), np.array([0, 1 << 45], np.uint64)]))
        place = {int(v): k for k, v in enumerate(values)}
        assert language_model.EliasFano.build(values).find(asked).tolist() == [place.get(int(a), -1) for a in asked]


def test_language_model_scores(spark, odd_docs, odd_texts):
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice(["red fox runs", "blue sea waits", "rare" + str(rng.random())]) for _ in range(20))
    train = [text() for _ in range(200)]
    model = language_model.train(spark.createDataFrame([(t,) for t in train] + [(None,)], "text string"))
    counts = Counter(w for t in [*train, ""] for w in [*words(t), EMPTY])
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score_texts(odd_docs, model, ("doc_id",)).collect()}
    for i, t in enumerate(odd_texts):
        own = [*words(lower(t or "")), EMPTY]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert got[i].train_tokens == total and got[i].base_score == pytest.approx(base)
    unseen = spark.createDataFrame([(text(),) for _ in range(20)], "text string")
    assert all(r.score > r.base_score for r in language_model.score_texts(unseen, model).collect())


def test_language_model_keeps_rare_ngrams(spark):
    """In a large corpus too, an n-gram that occurs twice counts, with its exact back-off probability."""
    rows = ["red fox runs"] * 2 + [f"blue sea {i % 7}" for i in range(200_000)]
    model = language_model.train(spark.createDataFrame([(t,) for t in rows], "text string"))
    got = language_model.score_texts(spark.createDataFrame([("red fox runs",), ("fox red",)], "text string"), model,
                                     ("text",)).collect()
    total, distinct, d = 4 * len(rows), 3 + 2 + 7 + 1, language_model.DISCOUNT
    alone = lambda n: (n + 1) / (total + distinct + 1)
    share, rest = (2 - d) / 2, d / 2
    fox, runs = (share + rest * alone(2) for _ in range(2))
    end = share + rest * alone(len(rows))
    want = {"red fox runs": [alone(2), fox, share + rest * runs, share + rest * end],
            "fox red": [alone(2), rest * alone(2), rest * alone(len(rows))]}
    for r in got:
        assert r.score == pytest.approx(sum(map(math.log10, want[r.text])), abs=0.005)


def test_token_files_round_trip(spark, odd_docs, odd_texts, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in odd_texts]
    files = token_files.write_token_files(odd_docs, str(tmp_path), path).persist()
    got = token_files.read_token_files(files).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(w) for w in want]
    assert [r.start for r in got] == (np.cumsum([len(w) for w in want]) - [len(w) for w in want]).tolist()
    assert [r.ids_crc32 for r in got] == [zlib.crc32(w.tobytes()) for w in want]


def test_pieces_encoded_together_get_the_ids_they_have_alone():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    texts = ["a  b\n\n c", "it's 'then  x", "x\u00a0 y\u3000 z", "a\n", "\n\n", " \t b", "日本 語\n", "é!!'s", "\x1c a\x1fb",
             "a\r\nb   c\u180e", " word", "word", " ", "5kg+3"]
    ids, counts = encoder.pieces(texts)
    alone = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(a) for a in alone]
    assert ids.tolist() == [i for a in alone for i in a]
    assert [d.tolist()[:-1] for d in encoder.documents(Texts(pa.array(texts)))] == alone


def test_archives_round_trip_and_reject_damage(spark, tmp_path):
    pages = spark.createDataFrame([(5, "u", "same"), (3, "u\r\nv", "same"), (9, None, None), (1, "w", ""), (7, "é", "ü" * 9000)],
                                  "page_id long, url string, html string")
    listed = archives.write_archives(pages, str(tmp_path), b"").persist()
    got = {r.page_id: r for r in archives.read_archives(listed).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        5: ("revisit", 3, 4), 3: ("response", None, 4), 9: ("revisit", 1, 0), 1: ("response", None, 0),
        7: ("response", None, 18000)}
    assert got[7].payload_digest == archives.payload_digest(("ü" * 9000).encode())

    dictionary = archives.train_dictionary([archives.encode_record(i, "u", b"body %d" % i * 40, None) for i in range(300)], 4096)
    out = io.BytesIO()
    writer = archives.ArchiveWriter(out, dictionary)
    for i in range(3):
        writer.add(archives.encode_record(i, "u", b"text" * i, None))
    whole = out.getvalue()
    assert [b for _, b in archives.read_archive(io.BytesIO(whole))] == [b"", b"text", b"texttext"]
    for damaged in (whole[:-3], whole[4:], b""):
        with pytest.raises(archives.ArchiveError):
            list(archives.read_archive(io.BytesIO(damaged)))
    with pytest.raises(archives.ArchiveError):
        archives.decode_record(archives.encode_record(1, "u", b"text", None).replace(b"text", b"next"))


def test_archive_dictionary_sample(spark):
    pages = spark.createDataFrame([(i, None, None if i % 5 == 0 else f"<p>{i}</p>" * 4000) for i in range(40)],
                                  "page_id long, url string, html string")
    records = archives.sample_records(pages, 10)
    assert len(records) == 10 == len(set(records))
    assert all(len(r) < archives.SAMPLE_BYTES + 2000 for r in records)
    assert len(archives.sample_records(pages)) == 40
    assert archives.sample_records(pages.limit(0)) == []


def test_packed_words_return_unchanged():
    words = np.array([2, 1 << 33, 7, 1], dtype=np.uint64)
    numbers, *columns = language_model.unpack(language_model.pack(np.arange(4), words, words[::-1]))
    assert numbers.tolist() == [0, 1, 2, 3]
    assert [c.tolist() for c in columns] == [words.tolist(), words[::-1].tolist()]


def test_language_model_deals_common_pairs_to_several_tasks(spark):
    texts = spark.createDataFrame([(i, f"red fox runs {i % 9} times") for i in range(300)], "doc_id long, text string")
    texts = texts.repartition(6)
    model = language_model.train(texts)
    dealt = replace(model, copies={part: 3 for part in range(model.parts)})
    scores = [sorted(language_model.score_texts(texts, m, ("doc_id",)).collect()) for m in (model, dealt)]
    assert scores[0] == scores[1] and len(scores[0]) == 300


def test_language_model_without_training_rows(spark):
    texts = spark.createDataFrame([("red fox",), (None,)], "text string")
    model = language_model.train(texts.limit(0))
    assert [(r.n_known, r.base_score, r.score) for r in language_model.score_texts(texts, model).collect()] == [(0, 0, 0)] * 2
    assert language_model.score_texts(texts.limit(0), model).count() == 0
