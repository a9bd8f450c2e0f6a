"""Corpus operators against brute force and exact round trips, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from procurelens.llm import (chat_windows, decontamination, line_runs, near_duplicates,
                             piece_transducer, web_archive)
from procurelens.llm.components import connected_components
from procurelens.llm.tokens import Texts
from procurelens.session import fresh_work_path

DOCUMENT = "doc_id long, text string, lang string"
# Made up for the tests: rows that any corpus can hold.
ODD = [(900, None, None), (901, "", "en"), (902, " \n ", None), (903, "%%% !!!", "en"), (None, "no id", "x"),
       (904, "twice", None), (904, "twice", None)]


def sentence(rng, size):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(size))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(1)
    items = [("a", sentence(rng, 14)), ("b", sentence(rng, 10)), ("c", "short one"), ("d", ""), ("e", None)]
    items.append(("f", items[0][1]))
    documents = list(ODD)
    for number in range(80):
        text = sentence(rng, rng.randint(0, 30))
        if number % 3 == 0:
            part = items[number % 2][1].split()
            cut = rng.randint(0, 4)
            text += ". " + " ".join(part[cut:cut + rng.randint(8, 14)]).upper() + " - " + sentence(rng, 3)
        if number % 7 == 0:
            text += " short, one " * 2
        documents.append((number, text, "en"))
    frame = spark.createDataFrame(documents, DOCUMENT)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(frame, benchmark).collect()}
    for doc_id, text, _ in documents:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            tested = words(item)
            for start in range(max(1, len(tested) - 9) if tested else 0):
                phrase = tested[start:start + 10]
                for at in range(len(own) - len(phrase) + 1):
                    if own[at:at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        names.add(name)
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
    cleaned = decontamination.remove_benchmark_passages(frame, benchmark)
    assert cleaned.columns == frame.columns and cleaned.count() == len(documents)
    left = {r.doc_id: len(words(r.text)) for r in cleaned.collect()}
    assert all(left[i] == row.n_words - row.n_hit for i, row in found.items())
    assert sum(row.n_hit > 9 for row in found.values()) > 10
    assert decontamination.find_benchmark_passages(frame, benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_later_copies_of_line_runs_go(spark):
    rng = random.Random(2)
    run = [sentence(rng, size) for size in (20, 25, 3, 15)]
    own = [sentence(rng, 30) for _ in range(6)]
    rows = [(1, "\n".join([own[0], *run, own[1]]), "en"), (2, "\n".join([own[2], *run]), "en"),
            (3, "\n".join([*run[:2], own[3]]), "en"), (4, "\n".join([*run[:2], "", *run[2:], own[4]]), None),
            (5, "\n".join(["ab cd"] * 100), "en"), (6, "\n".join(run), "en"), *ODD]
    found = {r.doc_id: r for r in line_runs.remove_repeated_runs(
        spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[2].text == own[2] and found[2].n_removed == 4
    assert found[3].text == rows[2][1], "45 shared words are no run"
    assert found[4].text == own[4]
    assert found[5].text == "ab cd"
    assert found[6].text == ""
    assert all(found[i].text == text for i, text, _ in ODD)


def test_no_passage_disappears_from_all_documents(spark):
    rng = random.Random(12)
    line = {letter: sentence(rng, 20) for letter in "ABCXYZ"}
    texts = ["XAB", "XABC", "ABCZ", "YZAYZAYZA"]
    rows = [(number, "\n".join(line[letter] for letter in text), "en", "own", number)
            for number, text in enumerate(texts)]
    rows += [(None, rows[0][1], "en", "no id", 9), (None, sentence(rng, 60), None, None, None)]
    frame = spark.createDataFrame(rows, DOCUMENT + ", cuts string, n_removed long")
    found = line_runs.remove_repeated_runs(frame)
    assert found.columns == ["doc_id", "text", "lang", "cuts", "n_removed"]
    names = {text: letter for letter, text in line.items()} | {"": ""}
    kept = {row.doc_id: "".join(names[part] for part in row.text.split("\n")) for row in found.collect()
            if row.doc_id is not None}
    assert kept == {0: "", 1: "C", 2: "ABCZ", 3: "YZA"}, "a document without an id comes first"
    assert line_runs.remove_repeated_runs(frame.limit(0)).collect() == []


def test_repeated_runs_equal_all_pairs_of_runs(spark):
    rng = random.Random(21)
    line = [sentence(rng, size) for size in (1, 2, 3, 5, 8, 13, 30) for _ in range(2)]
    rows = []
    for number in range(40):
        lines = [rng.choice(line) for _ in range(rng.randint(1, 25))]
        if rows and rng.random() < 0.6:
            lines[2:2] = rng.choice(rows)[1].split("\n")[:rng.randint(5, 20)]
        rows.append((number, "\n".join(lines), None))
    rows.append(rows[0])
    where = {}
    for number, text, _ in rows:
        lines = text.split("\n")
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                sizes = [len(part.split()) for part in lines[start:end]]
                if sum(sizes) >= 50 > min(sum(sizes) - sizes[0], sum(sizes) - sizes[-1]):
                    where.setdefault(tuple(lines[start:end]), []).append((number, start, end - start))
    expected = sorted(sorted(places) for places in where.values() if len(places) > 1)
    found = {}
    for row in line_runs.find_runs(spark.createDataFrame(rows, DOCUMENT), 50).collect():
        found.setdefault(row.name, []).append((row.doc_id, row.line, row.n_lines))
    assert sorted(sorted(places) for places in found.values() if len(places) > 1) == expected
    assert len(expected) > 20


def test_near_duplicate_classes_equal_all_pairs(spark):
    rng = random.Random(3)
    rows, number = [], 0
    for _ in range(12):
        base = sentence(rng, 120).split()
        for copy in range(rng.randint(1, 6)):
            changed = list(base)
            for _ in range(copy % 3):
                changed[rng.randrange(120)] = sentence(rng, 1)
            rows.append((number, " ".join(changed), "en"))
            number += 1
    shingles = {i: {tuple(t.split()[j:j + 5]) for j in range(116)} for i, t, _ in rows}
    root = {i: i for i in shingles}
    for _ in range(4):
        for a in shingles:
            for b in shingles:
                if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                    root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(rows + ODD, DOCUMENT)
    found = near_duplicates.near_duplicate_classes(frame).collect()
    assert len(found) == len(rows) + len(ODD)
    assert {r.doc_id: r.class_id for r in found if r.doc_id in root} == root
    assert all(r.class_id == r.doc_id for r in found if r.doc_id not in root)
    kept = near_duplicates.keep_one_of_each_class(frame).where("doc_id < 900")
    assert {r.doc_id for r in kept.collect()} == set(root.values())


def test_near_copies_are_found_among_texts_that_share_a_long_passage(spark):
    rng = random.Random(8)
    passage, rows = sentence(rng, 84), []
    for number in range(0, 800, 2):
        own = sentence(rng, 36).split()
        changed = list(own)
        changed[8], changed[20] = sentence(rng, 2).split()
        rows += [(number, f"{passage} {' '.join(own)}", "en"),
                 (number + 1, f"{passage} {' '.join(changed)}", "en")]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _, _ in rows}


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    rng = random.Random(9)
    copied, other = sentence(rng, 40), sentence(rng, 40)
    rows = [(1, copied, "en"), (2, copied, "en"), (2, other, "en"), (2, other, "en"), (None, other, "en")]
    kept = near_duplicates.keep_one_of_each_class(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other), (1, copied), (2, other)]


def test_texts_at_the_least_similarity_are_near():
    left = np.arange(35)
    assert near_duplicates.aligned_similarity(left, left[:28]) == 0.8


def test_alignment_equals_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(60):
        left = [rng.randrange(60) for _ in range(rng.randint(1, 50))]
        right = [x for x in left if rng.random() > 0.05] + [rng.randrange(60)] * rng.randint(0, 3)
        table = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, x in enumerate(left, 1):
            for j, y in enumerate(right, 1):
                table[i, j] = table[i - 1, j - 1] + 1 if x == y else max(table[i - 1, j], table[i, j - 1])
        best = table[-1, -1] / (len(left) + len(right) - table[-1, -1])
        found = near_duplicates.aligned_similarity(np.array(left), np.array(right))
        assert found == pytest.approx(best) if best >= 0.8 else found < 0.8


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


@pytest.fixture(scope="module")
def vocabulary():
    return piece_transducer.default_vocabulary()


def test_pieces_equal_the_reference_encoder(spark, vocabulary):
    rng = random.Random(5)
    parts = ["th", "e", "é", "  ", " ", "\n", "ing", "X", "9", "%", "ß", "the", "'s", ".", "日本", "🙂", "\t"]
    texts = ["", " ", "a   b    c", None] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(800)]
    transducer, known = piece_transducer.PieceTransducer.load(vocabulary), SentencePieceProcessor(model_file=vocabulary)
    ids, bounds = transducer.encode(Texts.of(pa.array(texts, pa.string())))
    decoded = transducer.decode(ids, bounds)
    for row, text in enumerate(texts):
        assert ids[bounds[row]:bounds[row + 1]].tolist() == known.encode(text or "")
        assert decoded.text(row) == (text or "")
    frame = spark.createDataFrame([(1, "a ▁ b", None), *ODD], DOCUMENT)
    encoded = piece_transducer.encode_texts(frame, vocabulary)
    assert encoded.where("exact").count() == 1 + len(ODD)
    back = {r.doc_id: r.text for r in piece_transducer.decode_ids(encoded, vocabulary).collect()}
    assert back[1] == "a ▁ b" and back[900] == "" and back[903] == "%%% !!!"


def test_archives_hold_every_page(spark):
    rows = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>"), (3, None, None),
            (4, "http://a.example/x", ""), (5, "not a url\r\n", "WARC/1.1\r\n\r\nx"), (None, "http://c.example", "z")]
    path = fresh_work_path(spark, "warc-test")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    merged = web_archive.merge_index(web_archive.read_archives(spark, path)).collect()
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in merged}
    assert found == {1: (9, "response", None), 2: (9, "revisit", 1), 3: (0, "response", None),
                     4: (0, "revisit", 3), 5: (13, "response", None), None: (1, "response", None)}
    keys = [web_archive._key(r.asDict()) for r in merged]
    assert keys == sorted(keys)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(6)
    for count in range(6):
        runs = [sorted(rng.choices("abcdef", k=rng.randint(0, 9))) for _ in range(count)]
        rows = [[{"url_key": key, "captured_at": "", "page_id": 0} for key in run] for run in runs]
        merged = [row["url_key"] for row in web_archive.LoserTree([iter(run) for run in rows])]
        assert merged == sorted(key for run in runs for key in run)


def test_windows_read_back_exactly(spark):
    rng = random.Random(7)
    # Made up for the tests: turns that imitate the template and its escapes.
    tricks = ["</turn>", "<turn assistant>", "&lt;", "&amp;lt;", "\\", "", None, "a < b > c & d"]
    rows = []
    for conversation in range(30):
        for turn in range(rng.randint(1, 40)):
            role = "system" if turn == 0 and conversation % 2 else rng.choice(["user", "assistant"])
            rows.append((conversation, turn, role, rng.choice([*tricks, sentence(rng, rng.randint(1, 30))])))
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat_windows.format_windows(frame, budget=120, history=40).cache()
    read = {r.conv_id: r for r in chat_windows.read_windows(windows).collect()}
    for conversation in range(30):
        own = [(role, text or "") for c, _, role, text in rows if c == conversation]
        assert [tuple(t) for t in read[conversation].turns] == own
        assert read[conversation].learned == [text for role, text in own if role == "assistant"]
    assert windows.where("window > 0 and n_repeated > 0").count() > 10
    whole = windows.where("conv_id % 2 = 1").collect()
    assert all(r.text.startswith("<turn system>") for r in whole)


def test_pipeline_on_odd_documents(spark, data_root):
    documents = spark.createDataFrame(ODD, DOCUMENT)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, f"{data_root}/sf0.001")
        assert documents.columns == ["doc_id", "text", "lang"], name
        # One of the two equal rows goes with the near copies.
        left = len(ODD) - (name in ("near_dedup", "decontamination"))
        assert documents.count() == left, name
    assert corpus_pipeline.encode_pieces(spark, documents, "").where("exact").count() == left
