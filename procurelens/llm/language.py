"""Language identification by averaged subword embeddings.

Words are cut into runs of three and four bytes, which hash into a table of
embeddings.  Their average feeds a linear softmax; both are trained by
stochastic gradient descent.  Since the model is linear, table and softmax then
fold into one weight per subword and language, which tasks sum per text.
A temperature fitted on unseen rows calibrates the scores, and a threshold on
them rejects texts whose language stays unclear.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.samples import fold, labelled_sample
from procurelens.llm.tokens import Texts, slices

UNDETERMINED = "und"
BUCKET_BITS = 16
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the three and four bytes from each byte on; word ends count as a byte.

    Where a run would hold nothing but separators its bucket is 0.
    """
    codes = np.concatenate([[0], _LETTERS[data], np.zeros(4)]).astype(np.uint32)
    size = len(data)
    key = codes[:size] * np.uint32(0x01000193) + codes[1:size + 1]
    key = key * np.uint32(0x01000193) + codes[2:size + 2]
    longer = key * np.uint32(0x01000193) + codes[3:size + 3] + np.uint32(7)
    shift = np.uint32(32 - BUCKET_BITS)
    live = codes[1:size + 1] > 0
    return [((k * np.uint32(0x9E3779B1)) >> shift) * live for k in (key, longer)]


@dataclass
class LanguageModel:
    """Subword weights per language, temperature and least score of a sure answer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    sure: float = 0.0

    def logits(self, texts: Texts) -> np.ndarray:
        buckets = subwords(texts.data)
        # Subwords that reach over the end of a text take the next text's bytes for blanks.
        for order, keys in enumerate(buckets, 3):
            for back in range(order - 1):
                ends = texts.offsets[1:] - 1 - back
                keys[ends[ends >= texts.offsets[:-1]]] = 0
        count = np.zeros(len(texts))
        scores = np.zeros((len(texts), len(self.languages)))
        for keys in buckets:
            live = np.concatenate([[0], np.cumsum(keys > 0)])
            count += live[texts.offsets[1:]] - live[texts.offsets[:-1]]
            for column, weights in enumerate(self.weights):
                total = np.concatenate([[0], np.cumsum(weights[keys], dtype=np.float64)])
                scores[:, column] += total[texts.offsets[1:]] - total[texts.offsets[:-1]]
        return scores / np.maximum(count, 1)[:, None] + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_language_model(texts: list[str], labels: list[str], size: int = 12, epochs: int = 4,
                       rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Train on the lines of labelled texts; every fifth text calibrates the scores."""
    languages = sorted(set(labels))
    known = {name: number for number, name in enumerate(languages)}
    random = np.random.default_rng(seed)
    table = random.uniform(-1, 1, (1 << BUCKET_BITS, size)).astype(np.float32) / size
    table[0] = 0
    softmax, bias = np.zeros((len(languages), size), np.float32), np.zeros(len(languages))
    examples = []
    for number, (text, label) in enumerate(zip(texts, labels)):
        if number % 5 == 4:
            continue
        for line in text.split("\n"):
            keys = np.concatenate(subwords(np.frombuffer(line.encode(), np.uint8)))
            keys, counts = np.unique(keys[keys > 0], return_counts=True)
            if len(keys):
                examples.append((keys, (counts / counts.sum()).astype(np.float32), known[label]))
    steps, total = 0, max(1, epochs * len(examples))
    for _ in range(epochs):
        for number in random.permutation(len(examples)):
            keys, share, label = examples[number]
            hidden = share @ table[keys]
            error = _softmax(softmax @ hidden + bias)
            error[label] -= 1
            step = rate * (1 - steps / total)
            table[keys] -= step * np.outer(share, error @ softmax)
            softmax -= step * np.outer(error, hidden)
            bias -= step * error * 0.1
            steps += 1
    weights = np.ascontiguousarray((softmax @ table.T).astype(np.float32))
    weights[:, 0] = 0
    model = LanguageModel(languages, weights, bias)
    return _calibrated(model, texts[4::5], np.array([known[x] for x in labels[4::5]], int))


def _calibrated(model: LanguageModel, texts: list[str], truth: np.ndarray) -> LanguageModel:
    if not len(truth):
        return model
    logits = model.logits(Texts.of(pa.array(texts, pa.string())))
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
            for t in np.geomspace(0.05, 4, 40)}
    model.temperature = float(min(loss, key=loss.get))
    scores = _softmax(logits / model.temperature)
    wrong = scores.argmax(axis=1) != truth
    model.sure = float(np.quantile(scores.max(axis=1)[wrong], 0.9)) if wrong.any() else 0.5
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``sure`` of every whole text.

    A null text and one without any letter give ``und`` with score 0.  ``sure``
    is false where the score is below the model's calibrated threshold.
    Repeated rows stay repeated; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("_text"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        ascii_letters = np.zeros(256, np.int8)
        ascii_letters[65:91] = ascii_letters[97:123] = 1
        for batch in slices(batches, "_text"):
            texts = Texts.of(batch.column("_text"))
            lettered = texts.count(ascii_letters) > 0
            for row in np.flatnonzero(~lettered).tolist():
                lettered[row] = any(c.isalpha() for c in texts.text(row))
            if fitted.languages:
                scores = fitted.scores(texts)
                names = np.array(fitted.languages, object)[scores.argmax(axis=1)]
                best = np.where(lettered, scores.max(axis=1), 0.0)
            else:
                names, best = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            names[~lettered] = UNDETERMINED
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()),
                 pa.array(best, pa.float64()), pa.array(lettered & (best >= fitted.sure))],
                names=["doc_id", "lang_pred", "score", "sure"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, sure boolean")


def identify_documents(spark: SparkSession, data_dir: str, sample: int = 2000) -> DataFrame:
    """Language of every row of ``documents``.

    The model is fitted on at most ``sample`` rows whose fold is not held out.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = documents.where(fold("doc_id", 4) != 2).select("doc_id", "lang")
    rows = labelled_sample(documents, labels, "lang", sample).toPandas().dropna()
    rows = rows.sort_values(["doc_id", "text"])
    model = fit_language_model(rows["text"].tolist(), rows["label"].tolist())
    found = identify_languages(documents, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        "lang_pred", "score", "sure")
