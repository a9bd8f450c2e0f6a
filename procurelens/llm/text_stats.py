"""Counts and shares that describe a whole text, for rules on text quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.tokens import BLANK_SEPARATED, LINES, Texts, Tokens, mix, slices, windows

REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbol_share", "upper_share", "digit_share", "mark_share", "accent_share",
          "repeat_share", "dup_line_share", "distinct_share", "mean_word_chars",
          "mean_line_words", "log_words"]


def _table(chars: bytes | range) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(chars)] = 1
    return table


SYMBOLS = _table(b"#*$%&|<>")
UPPER = _table(range(65, 91))
DIGITS = _table(range(48, 58))
MARKS = _table(b"!?.,;:")
MULTIBYTE_HEADS = _table(range(192, 256))
# The first byte of every character that is not a blank.
WORD_CHARACTERS = ((BLANK_SEPARATED != 0) & ~_table(range(128, 192)).astype(bool)).astype(np.int8)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys equal to an earlier one, and of keys that occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return later, repeated


def text_stats(texts: Texts) -> dict[str, np.ndarray]:
    """The columns of COUNTS and SHARES for each text."""
    words, lines = Tokens(texts, BLANK_SEPARATED), Tokens(texts, LINES)
    n_words = words.counts
    word_chars = texts.count(WORD_CHARACTERS)
    row_salt = mix(np.arange(1, len(texts) + 1).astype(np.uint64))

    keys, first = windows(words.hashes, words.bounds, REPEAT_WINDOW)
    _, repeated = _seen_before(keys ^ row_salt[words.rows[first]])
    edges = np.zeros(len(words) + 1, np.int64)
    edges[first[repeated]] += 1
    edges[first[repeated] + REPEAT_WINDOW] -= 1
    n_repeat_words = _per_text(np.cumsum(edges[:-1]) > 0, words.bounds)

    later_word, _ = _seen_before(words.hashes ^ row_salt[words.rows])
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    later_line, _ = _seen_before(lines.hashes ^ row_salt[lines.rows])
    n_lines = _per_text(filled, lines.bounds)
    n_dup_lines = _per_text(later_line & filled, lines.bounds)

    n_symbols = texts.count(SYMBOLS)
    chars, some_words = np.maximum(word_chars, 1), np.maximum(n_words, 1)
    some_lines = np.maximum(n_lines, 1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words,
        "symbol_share": n_symbols / chars, "upper_share": texts.count(UPPER) / chars,
        "digit_share": texts.count(DIGITS) / chars, "mark_share": texts.count(MARKS) / chars,
        "accent_share": texts.count(MULTIBYTE_HEADS) / chars,
        "repeat_share": n_repeat_words / some_words, "dup_line_share": n_dup_lines / some_lines,
        "distinct_share": 1 - _per_text(later_word, words.bounds) / some_words,
        "mean_word_chars": word_chars / some_words, "mean_line_words": n_words / some_lines,
        "log_words": np.log1p(n_words),
    }


def with_text_stats(documents: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """``keep`` and the statistics of every whole text; null texts count as empty."""
    rows = documents.select(*keep, F.col(text).cast("binary").alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema
                        if f.name in keep]
                       + [f"{name} bigint" for name in COUNTS]
                       + [f"{name} double" for name in SHARES])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            stats = text_stats(Texts.of(batch.column("_text")))
            columns = [batch.column(name) for name in keep]
            columns += [pa.array(stats[name], pa.int64()) for name in COUNTS]
            columns += [pa.array(stats[name], pa.float64()) for name in SHARES]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *COUNTS, *SHARES])

    return rows.mapInArrow(measure, schema)
