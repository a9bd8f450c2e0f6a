"""Statistics and classifiers on small made-up texts, odd rows included."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from procurelens.llm import language, quality_rules, rule_ensemble, toxic_spans
from procurelens.llm.samples import labelled_sample
from procurelens.llm.text_stats import text_stats, with_text_stats
from procurelens.llm.tokens import BLANK_SEPARATED, LOWER_ALPHANUMERIC, Texts, Tokens, slices

# Made up for the tests: blanks of all kinds, accents, symbols, repeats and odd rows.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "ab\tcd\x0bef\x0cgh\rij", "é ü ß — ñandú", "a b c d e a b c d e f",
             "x\nx\n \n \nx", "### $$$ 50% off!!", "one two three four five " * 40, "\x00nul\x1f sep",
             "Z" * 5000, "Línea\nLínea\nlínea", "end", "start"]
SCHEMA = "doc_id long, text string, label int, source string"


@pytest.fixture()
def odd_rows(spark):
    rows = [(i, text, 1, None) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", 0, "s"), (4, "a", 1, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_sample_holds_one_document_per_key(spark):
    documents = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    found = labelled_sample(documents, labels, "toxic", 2).collect()
    assert sorted(map(tuple, found)) == [(1, "text 0", 1), (2, "other", 0)]


def slow_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies,
            len(repeated))


def test_statistics_equal_a_plain_count():
    stats = text_stats(Texts.of(pa.array(ODD_TEXTS, pa.string())))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = list(zip(*[stats[name].tolist() for name in names]))
    assert found == [slow_stats(text) for text in ODD_TEXTS]


def test_words_equal_a_regular_expression():
    texts = Texts.of(pa.array(ODD_TEXTS, pa.string()))
    for classes, pattern in ((BLANK_SEPARATED, r"[^\x20\x09-\x0D]+"),
                             (LOWER_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words = Tokens(texts, classes)
        for row, text in enumerate(ODD_TEXTS):
            span = slice(words.bounds[row], words.bounds[row + 1])
            found = [texts.data[a:b].tobytes().decode()
                     for a, b in zip(words.starts[span], words.ends[span])]
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            source = lower if classes is LOWER_ALPHANUMERIC else text or ""
            found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) if source is lower else w for w in found]
            assert found == re.findall(pattern, source)


def test_hashes_do_not_depend_on_the_place_in_a_batch():
    alone = Tokens(Texts.of(pa.array(["Delta"])), LOWER_ALPHANUMERIC).hashes[0]
    later = Tokens(Texts.of(pa.array(["x y z", None, "q delta"])), LOWER_ALPHANUMERIC).hashes[-1]
    assert alone == later


def test_slices_keep_every_row_in_order():
    batch = pa.RecordBatch.from_pydict({"text": [t or "" for t in ODD_TEXTS], "n": list(range(len(ODD_TEXTS)))})
    parts = list(slices(iter([batch]), "text", 20))
    assert [n for part in parts for n in part.column("n").to_pylist()] == list(range(len(ODD_TEXTS)))
    assert len(parts) > 3


def test_decision_list_finds_separating_thresholds():
    random = np.random.default_rng(1)
    stats = {"a": random.random(900), "b": random.random(900)}
    bad = ((stats["a"] > 0.8) & (stats["b"] < 0.5)) | (stats["b"] > 0.9)
    rules = quality_rules.learn_decision_list(stats, bad)
    caught = np.logical_or.reduce([quality_rules.rule_covers(rule, stats) for rule in rules])
    assert (caught == bad).mean() > 0.97
    assert quality_rules.learn_decision_list(stats, np.zeros(900, bool)) == []


def test_quality_rules_on_odd_rows(odd_rows):
    rule = (quality_rules.Threshold("symbol_share", True, 0.2),)
    rows = quality_rules.apply_quality_rules(odd_rows, [rule]).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    by_id = {row.doc_id: row for row in rows}
    assert by_id[0].base_failed and not by_id[0].kept and by_id[0].n_words == 0
    assert by_id[9].rejected_by == 1
    assert quality_rules.apply_quality_rules(odd_rows.limit(0), []).count() == 0


def test_rule_ensemble_expression_equals_its_rules(odd_rows):
    random = np.random.default_rng(2)
    stats = {name: random.random(600) for name in ("symbol_share", "upper_share", "repeat_share")}
    good = (stats["symbol_share"] < 0.5) & (stats["repeat_share"] < 0.7)
    model = rule_ensemble.fit_rule_ensemble(stats, good)
    margin = model.intercept + sum(
        w * quality_rules.rule_covers(rule, stats) for w, rule in model.rules)
    assert ((margin > 0) == good).mean() > 0.97
    rows = rule_ensemble.score_quality(odd_rows, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and all(0 <= row.score <= 1 for row in rows)
    measured = with_text_stats(odd_rows, "doc_id").toPandas()
    values = {name: measured[name].to_numpy() for name in stats}
    margin = model.intercept + sum(
        w * quality_rules.rule_covers(rule, values) for w, rule in model.rules)
    assert np.allclose([row.score for row in rows], 1 / (1 + np.exp(-margin)))


def test_forward_backward_equals_enumeration():
    random = np.random.default_rng(3)
    bounds = np.array([0, 4, 4, 5, 11])
    emission, transition = random.random(11) * 3, random.random((2, 2)) + 0.1
    odds, joint = toxic_spans.forward_backward(emission, transition, bounds)
    expected = np.zeros((2, 2))
    for start, end in zip(bounds[:-1], bounds[1:]):
        size, mass, on = end - start, 0.0, np.zeros(end - start)
        moves = np.zeros((2, 2))
        for code in range(1 << size if size else 0):
            states = [code >> i & 1 for i in range(size)]
            weight = np.prod([emission[start + i] ** s for i, s in enumerate(states)])
            weight *= np.prod([transition[a, b] for a, b in zip(states, states[1:])])
            mass += weight
            on += weight * np.array(states)
            for a, b in zip(states, states[1:]):
                moves[a, b] += weight
        if size:
            assert np.allclose(odds[start:end] / (1 + odds[start:end]), on / mass)
            expected += moves / mass
    assert np.allclose(joint, expected)


def test_toxic_spans_point_at_the_words(spark, odd_rows):
    # Made up for the test: "grub" and words that begin with "vilz" stand for insults.
    random = np.random.default_rng(4)
    calm = ["señal", "river", "stone", "über", "field", "cloud", "lamp", "chair"]
    texts, labels = [], []
    for number in range(400):
        words = list(random.choice(calm, 30)) + [f"w{number}"]
        if number % 4 == 0:
            words[5:5] = ["grub" if number % 8 else f"vilz{number}"]
        texts.append(" ".join(words))
        labels.append(number % 4 == 0)
    model = toxic_spans.fit_toxicity(texts, np.array(labels))
    frame = spark.createDataFrame([(1, "señal ü grub, river"), (2, "vilzig stone"), (3, "river stone")],
                                  "doc_id long, text string")
    rows = {row.doc_id: row for row in toxic_spans.score_toxicity(frame, model).collect()}
    assert [tuple(span) for span in rows[1].spans] == [(8, 12)]
    assert [tuple(span) for span in rows[2].spans] == [(0, 6)]
    assert rows[1].score > 0.5 and rows[2].score > 0.5 and rows[3].score < 0.5 and not rows[3].spans
    odd = toxic_spans.score_toxicity(odd_rows, model).collect()
    assert len(odd) == len(ODD_TEXTS) + 2 and all(row.score < 0.5 for row in odd)
    assert toxic_spans.fit_toxicity([], np.zeros(0, bool)).document[0] < 0


def test_a_cue_that_some_clean_texts_share_still_counts():
    # Made up for the test: "grub" stands for an insult that is sometimes meant literally.
    random = np.random.default_rng(6)
    calm = ["river", "stone", "field", "cloud", "lamp", "chair"]
    texts = [" ".join([*random.choice(calm, n % 9 + 1), *["grub"] * (n < 220), *random.choice(calm, 12)])
             for n in range(2000)]
    model = toxic_spans.fit_toxicity(texts, np.arange(2000) < 200)
    words = next(toxic_spans._words(["field grub stone", "field stone"]))
    scores = model.scores(model.marginals(words), words.bounds)
    assert scores[0] > 0.5 > scores[1]


def test_toxic_texts_without_words_teach_nothing():
    model = toxic_spans.fit_toxicity(["", "%%", "calm words", "more calm words"], np.array([1, 1, 0, 0]) == 1)
    words = next(toxic_spans._words(["calm words here"]))
    assert model.scores(model.marginals(words), words.bounds)[0] < 0.6


def test_language_model_on_unseen_lines(spark, odd_rows):
    random = np.random.default_rng(5)
    # Made up for the test: two alphabets of syllables stand for two languages.
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ñe", "schr", "oux", "ver"]}

    def line(language):
        return " ".join("".join(random.choice(parts[language], 3)) for _ in range(8))

    labels = ["aa", "bb"] * 60
    model = language.fit_language_model([line(x) for x in labels], labels)
    frame = spark.createDataFrame([(i, line(x), x) for i, x in enumerate(labels)],
                                  "doc_id long, text string, lang string")
    truth = {row.doc_id: row.lang for row in frame.collect()}
    found = language.identify_languages(frame, model).collect()
    assert np.mean([truth[row.doc_id] == row.lang_pred for row in found]) > 0.98
    odd = {row.doc_id: row for row in language.identify_languages(odd_rows, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 3))
    assert odd[6].lang_pred in ("aa", "bb")


@pytest.mark.parametrize("job,column,truth", [
    (rule_ensemble.score_documents, "predicted", "quality"),
    (toxic_spans.score_documents, "predicted", "toxic")])
def test_held_out_accuracy(spark, data_root, job, column, truth):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = job(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 30
    assert np.mean([row[column] == row[truth] for row in rows]) > 0.93
