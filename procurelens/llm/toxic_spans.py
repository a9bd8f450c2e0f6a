"""Toxic spans by a linear-chain conditional random field.

The field gives every word a weight for being toxic from the word itself, its first
letters and the words beside it, and a weight for each pair of neighbouring states.
Labels say which documents are toxic, not which words.  Cues - words, or first
letters, that are much more common in toxic documents - therefore tag the toxic
documents' words first; words of clean documents are never toxic.  The weights are
learned from these tagged sequences by gradient ascent.  At scoring time
forward-backward passes give each word its marginal probability of being toxic; words
above one half form the offending spans, and a small logistic model turns the
marginals of a document into its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.samples import fold, labelled_sample
from procurelens.llm.tokens import LOWER_ALPHANUMERIC, Texts, Tokens, mix, slices

PREFIXES = (3, 4, 5)
# Weights are kept in a table of this many bits; features share a place by hash.
TABLE_BITS = 18
# Training sequences are stretches of a text of at most so many words.
STRETCH_WORDS = 64
_CONTINUATION = np.arange(256) // 64 == 2


@dataclass
class ToxicityModel:
    """Weights of word features, of the toxic state alone, of state pairs and of documents.

    ``transition[a, b]`` is the weight of state b after state a (1: toxic).
    """

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << TABLE_BITS, np.float32))
    bias: float = -4.0
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 0.0]))

    def marginals(self, words: Tokens) -> np.ndarray:
        """Probability of every word to be toxic, given its whole text."""
        weight = np.full(len(words), self.bias)
        for place in _places(words):
            weight += self.weights[place]
        odds, _ = forward_backward(np.exp(np.clip(weight, -30, 30)), np.exp(self.transition), words.bounds)
        return odds / (1 + odds)

    def scores(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_summary(marginals, bounds) @ self.document))


def _features(words: Tokens) -> list[np.ndarray]:
    """Hashes of each word and of its first bytes; the kinds cannot be mixed up."""
    return [words.hashes] + [words.prefix_hashes(size) + np.uint64(size) for size in PREFIXES]


def _places(words: Tokens) -> list[np.ndarray]:
    """Where the weights of each word's features are: its own, and those of the words beside it."""
    before, after = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    before[1:], after[:-1] = words.hashes[:-1], words.hashes[1:]
    filled = np.diff(words.bounds) > 0
    before[words.bounds[:-1][filled]] = after[words.bounds[1:][filled] - 1] = 0
    own = [*_features(words), mix(before + np.uint64(1)), mix(after + np.uint64(2))]
    return [(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for hashes in own]


def _summary(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: 1, the largest marginal and the log of the number of toxic words."""
    toxic = np.concatenate([[0], np.cumsum(marginals >= 0.5)])
    count = toxic[bounds[1:]] - toxic[bounds[:-1]]
    filled = np.flatnonzero(np.diff(bounds))
    largest = np.zeros(len(bounds) - 1)
    if len(filled):
        largest[filled] = np.maximum.reduceat(marginals, bounds[filled])
    return np.column_stack([np.ones(len(count)), largest, np.log1p(count)])


def forward_backward(emission: np.ndarray, transition: np.ndarray,
                     bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posterior odds of state 1 for every token, and expected transitions.

    ``emission`` holds each token's odds of state 1 alone.  All sequences are
    stepped together, longest first, so a step costs one pass over those that
    still have a token.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), "left")
    forward, backward = np.empty(len(emission)), np.ones(len(emission))
    (t00, t01), (t10, t11) = transition
    for step in range(longest):
        at = starts[:live[step]] + step
        if step:
            before = forward[at - 1]
            forward[at] = emission[at] * (t01 + before * t11) / (t00 + before * t10)
        else:
            forward[at] = emission[at]
    for step in range(longest - 2, -1, -1):
        at = starts[:live[step + 1]] + step
        after = emission[at + 1] * backward[at + 1]
        backward[at] = (t10 + t11 * after) / (t00 + t01 * after)
    inner = np.ones(len(emission), bool)
    inner[bounds[1:][np.diff(bounds) > 0] - 1] = False
    at = np.flatnonzero(inner)
    after = emission[at + 1] * backward[at + 1] if len(at) else np.zeros(0)
    joint = np.array([[np.full(len(at), t00), t01 * after],
                      [t10 * forward[at], t11 * forward[at] * after]])
    return forward * backward, (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def _words(texts: list[str]) -> Iterator[Tokens]:
    """The words of many texts, a few megabytes at a time."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    for part in slices(iter([batch]), "text"):
        yield Tokens(Texts.of(part.column("text")), LOWER_ALPHANUMERIC)


def _document_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every feature once per text, with the number of the text."""
    before = 0
    for words in _words(texts):
        found, rows = np.concatenate(_features(words)), np.tile(words.rows, 1 + len(PREFIXES))
        _, once = np.unique(found ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
        yield found[once], rows[once] + before
        before += len(words.bounds) - 1


def _find_cues(toxic: list[str], clean: list[str], least: int = 3, ratio: float = 5.0) -> np.ndarray:
    """Greedy cover of the toxic texts by features that are rarer in clean ones.

    A cue's share of the toxic texts is at least ``ratio`` times that of the clean ones.
    """
    found, rows = (np.concatenate(parts) for parts in zip(*_document_features(toxic)))
    features, inverse, hits = np.unique(found, return_inverse=True, return_counts=True)
    if not len(features):
        return features
    misses = np.zeros(len(features), np.int64)
    for other, _ in _document_features(clean):
        place = np.minimum(np.searchsorted(features, other), len(features) - 1)
        misses += np.bincount(place[features[place] == other], minlength=len(features))
    expected = misses * len(toxic) / len(clean)  # toxic texts it would be in, were it no cue
    useful = ((hits >= least) & (hits >= ratio * expected))[inverse]
    inverse, rows = inverse[useful], rows[useful]
    chosen: list[int] = []
    while len(inverse):
        gain = np.bincount(inverse, minlength=len(features)) - ratio * expected
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        left = ~np.isin(rows, rows[inverse == best])
        inverse, rows = inverse[left], rows[left]
    return np.sort(features[chosen])


def _carries(words: Tokens, cues: np.ndarray) -> np.ndarray:
    """Which words carry a cue."""
    found = np.zeros(len(words), bool)
    if len(cues):
        for hashes in _features(words):
            place = np.minimum(np.searchsorted(cues, hashes), len(cues) - 1)
            found |= cues[place] == hashes
    return found


def _train_field(places: np.ndarray, tags: np.ndarray, bounds: np.ndarray, steps: int = 60,
                 decay: float = 0.02) -> ToxicityModel:
    """Maximise the conditional likelihood of the tags, with steps sized by each weight's past."""
    model = ToxicityModel(bias=-3.0)
    inner = np.ones(len(tags), bool)
    inner[bounds[1:][np.diff(bounds) > 0] - 1] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * tags[at] + tags[at + 1], minlength=4).reshape(2, 2)
    used, own = np.unique(places, return_inverse=True)
    own = own.reshape(places.shape)
    weights, past = np.zeros(len(used)), np.full(len(used), 1.0)
    for _ in range(steps):
        odds, joint = forward_backward(np.exp(np.clip(model.bias + weights[own].sum(axis=0), -30, 30)),
                                       np.exp(model.transition), bounds)
        missing = tags - odds / (1 + odds)
        slope = np.bincount(own.ravel(), np.tile(missing, len(own)), minlength=len(used)) - decay * weights
        past += slope ** 2
        weights += 0.5 * slope / np.sqrt(past)
        model.bias += 2.0 * missing.mean()
        model.transition += (seen - joint) / max(len(at), 1) - 1e-3 * model.transition
    model.weights[used] = weights
    return model


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit random field and document model on labelled texts.

    Without toxic or without clean texts, every text gets the same score.
    """
    kept = {text: bool(label) for text, label in zip(texts, toxic)}
    toxic = np.array(list(kept.values()), bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(document=np.array([4.0 if len(toxic) and toxic.all() else -4.0, 0, 0]))
    cues = _find_cues([text for text in kept if kept[text]], [text for text in kept if not kept[text]])
    places, tags, sizes, before = [], [], [], 0
    for words in _words(list(kept)):
        marked = _carries(words, cues)
        # Stretches with a cue, and every 20th of the rest, hold all there is to learn.
        stretches = np.union1d(words.bounds, np.arange(0, len(words), STRETCH_WORDS))
        length, cued = np.diff(stretches), np.concatenate([[0], np.cumsum(marked)])
        chosen = (cued[stretches[1:]] > cued[stretches[:-1]]) | (np.arange(len(length)) % 20 == 0)
        inside = np.repeat(chosen, length)
        own = toxic[before:before + len(words.bounds) - 1]
        places.append(np.stack([place[inside].astype(np.int32) for place in _places(words)]))
        tags.append((marked & np.repeat(own, words.counts))[inside].astype(np.int64))
        sizes.append(length[chosen])
        before += len(own)
    model = _train_field(np.concatenate(places, axis=1), np.concatenate(tags),
                         np.concatenate([[0], np.cumsum(np.concatenate(sizes))]))
    summary = np.concatenate([_summary(model.marginals(words), words.bounds) for words in _words(list(kept))])
    weights = np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(summary @ weights, -30, 30)))
        curve = (summary * (chance * (1 - chance))[:, None]).T @ summary + 0.05 * np.eye(3)
        weights += np.linalg.solve(curve, summary.T @ (toxic - chance) - 0.05 * weights)
    model.document = weights
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the toxic ``spans`` of every whole text.

    A span has ``start`` and ``end`` in characters and joins neighbouring toxic
    words.  Null and empty texts have no spans and get the score of a text
    without evidence.  Repeated rows stay repeated; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches, "_text"):
            texts = Texts.of(batch.column("_text"))
            words = Tokens(texts, LOWER_ALPHANUMERIC)
            marginals = fitted.marginals(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fitted.scores(marginals, words.bounds)),
                 _spans(texts, words, marginals >= 0.5)], names=["doc_id", "score", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        score, f"doc_id {kind}, score double, spans array<struct<start: int, end: int>>")


def keep_clean(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches, "text"):
            words = Tokens(Texts.of(batch.column("text")), LOWER_ALPHANUMERIC)
            marginals = fitted.marginals(words)
            yield batch.filter(pa.array(fitted.scores(marginals, words.bounds) < threshold))

    return documents.mapInArrow(keep, documents.schema)


def _spans(texts: Texts, words: Tokens, toxic: np.ndarray) -> pa.Array:
    """Runs of toxic words of one text, as character offsets within it."""
    rows = words.rows
    at = np.flatnonzero(toxic)
    joined = (np.diff(at) == 1) & (rows[at[1:]] == rows[at[:-1]]) if len(at) else np.zeros(0, bool)
    first = at[np.concatenate([[True], ~joined])] if len(at) else at
    last = at[np.concatenate([~joined, [True]])] if len(at) else at
    inside = np.concatenate([[0], np.cumsum(_CONTINUATION[texts.data])])

    def characters(places: np.ndarray, row: np.ndarray) -> pa.Array:
        begin = texts.offsets[row]
        return pa.array(places - begin - (inside[places] - inside[begin]), pa.int32())

    pairs = pa.StructArray.from_arrays(
        [characters(words.starts[first], rows[first]), characters(words.ends[last], rows[last])],
        names=["start", "end"])
    offsets = np.searchsorted(rows[first], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def fit_on_labels(documents: DataFrame, labels: DataFrame, sample: int = 6000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents outside the held-out fold."""
    labels = labels.where(fold("doc_id", 5) != 0)
    rows = labelled_sample(documents, labels, "toxic", sample).toPandas().dropna()
    rows = rows.sort_values(["doc_id", "text"])
    return fit_toxicity(rows["text"].tolist(), rows["label"].to_numpy() == 1)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels.toxic``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
