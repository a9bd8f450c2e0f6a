"""Removal of benchmark passages from documents.

A phrase is ten consecutive words of a benchmark item (a shorter item is one
phrase).  Tasks cut their documents into shards of a few megabytes and build an
FM-index for each: a suffix array, its Burrows-Wheeler transform in a wavelet
tree, and sampled suffix positions.  Backward search looks up all phrases at
once; located occurrences merge into spans.

Only stretches of words that all occur in the benchmark can hold a phrase, so
only these stretches enter an index.  The benchmark reaches the tasks in blocks
of bounded size; any number of blocks is searched, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.tokens import LOWER_ALPHANUMERIC, Texts, Tokens, slices

PHRASE_WORDS = 10
BLOCK_PHRASES = 200_000


class FmIndex:
    """Index over a sequence of symbols 1..n; 0 separates stretches."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        size = len(symbols)
        breaks = symbols == 0
        # Separators differ from each other, so no match or comparison passes one.
        rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + breaks.sum())
        order, step = np.argsort(rank, kind="stable"), 1
        while True:
            ahead = np.zeros(size, np.int64)
            ahead[:-step] = rank[step:] + 1
            key = rank * np.int64(max(size, int(rank.max()) + 1) + 1) + ahead
            order = np.argsort(key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            step *= 2
            if rank[order[-1]] == size - 1 or step >= size:
                break
        self.last = symbols[order - 1]
        self.first = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max()) + 2))
        starts = np.roll(breaks, 1)
        sampled = (order % sample_every == 0) | starts[order]
        self.sampled, self.positions = sampled, np.where(sampled, order, -1)
        # Wavelet tree, level by level from the highest bit.
        self.levels, column = [], self.last
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), size - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in ``last[:end]``."""
        starts = np.zeros(len(ends), np.int64)
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit) & 1 == 1
            starts = np.where(high, zeros + ones[starts], starts - ones[starts])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases; row p of ``phrases`` holds its symbols from the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        known = len(self.first) - 1
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (high > low))
            if not len(live):
                break
            symbol = phrases[live, lengths[live] - back]
            present = symbol < known
            high[live[~present]] = low[live[~present]]
            live, symbol = live[present], symbol[present]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the next sampled one."""
        found, steps = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        live, rows = np.arange(len(rows)), rows.copy()
        while len(live):
            known = self.sampled[rows]
            found[live[known]] = self.positions[rows[known]] + steps[live[known]]
            live, rows = live[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.first[symbol] + self.rank(symbol, rows)
            steps[live] += 1
        return found


@dataclass
class PhraseBlock:
    """Distinct phrases of some items, as symbols of a shared vocabulary."""

    vocabulary: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[np.ndarray]
    names: list[str | None]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]]) -> PhraseBlock:
        texts = Texts.of(pa.array([text for _, text in rows], pa.string()))
        words = Tokens(texts, LOWER_ALPHANUMERIC)
        vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        owners: dict[tuple[int, ...], set[int]] = {}
        for item in range(len(rows)):
            ids = (symbols[words.bounds[item]:words.bounds[item + 1]] + 1).tolist()
            for start in range(max(1, len(ids) - PHRASE_WORDS + 1) if ids else 0):
                owners.setdefault(tuple(ids[start:start + PHRASE_WORDS]), set()).add(item)
        phrases = np.zeros((len(owners), PHRASE_WORDS), np.int64)
        for row, phrase in enumerate(owners):
            phrases[row, :len(phrase)] = phrase
        return cls(vocabulary, phrases, np.count_nonzero(phrases, axis=1),
                   [np.array(sorted(items)) for items in owners.values()],
                   [name for name, _ in rows])

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Symbols of word hashes, 0 for words that no phrase holds."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)


def benchmark_blocks(benchmark: DataFrame) -> list[Broadcast]:
    """Broadcast the items in blocks of about BLOCK_PHRASES phrases each."""
    blocks, rows, size = [], [], 0
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for name, text in items.toLocalIterator():
        rows.append((name, text))
        size += text.count(" ") + 1
        if size >= BLOCK_PHRASES:
            blocks.append(PhraseBlock.of(rows))
            rows, size = [], 0
    if rows:
        blocks.append(PhraseBlock.of(rows))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(block) for block in blocks if len(block.lengths)]


def find_phrases(words: Tokens, block: PhraseBlock) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every occurrence in a shard."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbols = block.symbols(words.hashes)
    # Runs of known words within one document that are long enough for a phrase.
    known = np.concatenate([[False], symbols > 0, [False]])
    fresh = np.zeros(len(words) + 1, bool)
    fresh[words.bounds] = True
    starts = np.flatnonzero(known[1:] & (~known[:-1] | fresh))
    ends = np.flatnonzero(known[:-1] & (~known[1:] | fresh))
    long_enough = ends - starts >= block.lengths.min()
    starts, sizes = starts[long_enough], (ends - starts)[long_enough]
    if not len(starts):
        return none
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    places = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, sizes + 1)
    sequence = symbols[np.minimum(places, len(words) - 1)]
    sequence[offsets[1:] - 1] = 0
    index = FmIndex(sequence)
    low, high = index.search(block.phrases, block.lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    if not len(phrase):
        return none
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return places[index.locate(rows)], phrase


def _scan(texts: Texts, blocks: list[Broadcast]) -> tuple[Tokens, np.ndarray, list[set]]:
    """The words of a shard, which of them lie in a phrase, and each text's items."""
    words = Tokens(texts, LOWER_ALPHANUMERIC)
    edges = np.zeros(len(words) + 1, np.int64)
    items: list[set] = [set() for _ in range(len(texts))]
    for shared in blocks:
        block = shared.value
        first, phrase = find_phrases(words, block)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + block.lengths[phrase], -1)
        text = np.searchsorted(words.bounds, first, "right") - 1
        for row, number in np.unique(np.column_stack([text, phrase]), axis=0).tolist():
            items[row].update(block.names[i] for i in block.items[number])
    return words, np.cumsum(edges[:-1]) > 0, items


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark phrases, and the items they come from.

    Returns ``doc_id, n_words, n_hit, items``; ``items`` holds the distinct item
    ids, sorted.  Null and empty texts have no words; an empty benchmark hits
    nothing; items without an id mark words but are not listed.  Repeated rows
    stay repeated; other columns are not read.
    """
    blocks = benchmark_blocks(benchmark)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("_text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            words, hit, items = _scan(Texts.of(batch.column("_text")), blocks)
            total = np.concatenate([[0], np.cumsum(hit)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts, pa.int64()),
                 pa.array(np.diff(total[words.bounds]), pa.int64()),
                 pa.array([sorted(found - {None}) for found in items], pa.list_(pa.string()))],
                names=["doc_id", "n_words", "n_hit", "items"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>")


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without the words of benchmark phrases; all columns stay.

    A removed span runs from its first word to its last one.  Texts without a
    phrase, null ones included, stay as they are.
    """
    blocks = benchmark_blocks(benchmark)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text")
            texts = Texts.of(column)
            words, hit, _ = _scan(texts, blocks)
            total = np.concatenate([[0], np.cumsum(hit)])
            touched = np.flatnonzero(np.diff(total[words.bounds]))
            if len(touched):
                values = column.to_pylist()
                for row in touched.tolist():
                    span = slice(words.bounds[row], words.bounds[row + 1])
                    values[row] = _cut(texts.data, texts.offsets[row:row + 2],
                                       words.starts[span], words.ends[span], hit[span])
                place = batch.schema.get_field_index("text")
                batch = batch.set_column(place, batch.schema.field(place),
                                         pa.array(values, column.type))
            yield batch

    return documents.mapInArrow(clean, documents.schema)


def _cut(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray,
         hit: np.ndarray) -> str:
    """One text without its hit words and what lies between neighbouring ones."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    cut_from, cut_to = starts[edge[:-1] == 1], ends[np.flatnonzero(edge == -1) - 1]
    kept = zip([bounds[0], *cut_to], [*cut_from, bounds[1]])
    return b"".join(data[a:b].tobytes() for a, b in kept).decode("utf-8")


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every row of ``documents`` by the items of ``benchmark``."""
    found = find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
