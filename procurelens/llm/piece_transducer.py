"""Encoding and decoding with SentencePiece vocabularies as a weighted transducer.

The transducer reads a normalised text and writes pieces.  Its states remember
the last piece, because a piece may follow another only if merging their joined
text gives exactly these two; such an arc costs nothing and all others cost
infinity.  Characters that no piece holds leave through byte pieces.  Composed
with an input this is a lattice, and its shortest path is the one encoding that
the vocabulary's merge order produces.

No piece reaches over certain pairs of bytes, such as a letter before a blank.
Texts are cut there into units; equal units of a batch are encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from procurelens.llm.tokens import Texts, hash_spans, slices

VOCABULARY = "piece_bpe_32k.model"
BLANK = "▁"
CACHED_UNITS = 400_000


@dataclass
class PieceTransducer:
    """``ids`` maps piece texts (a plain blank for the blank mark) to ids, ``ranks`` to merge order.

    ``reach`` is the length of the longest piece with given first four characters;
    ``joins`` marks the pairs of bytes that lie next to each other in some piece.
    """

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    contents: list[bytes]
    joins: np.ndarray
    reach: dict[str, int]
    _arcs: dict[int, bool] = field(default_factory=dict)
    _edges: dict[tuple[str, int], list] = field(default_factory=dict)
    _units: dict[bytes, list[int]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """Compile a BPE vocabulary file with byte fallback and without text normalisation."""
        model = SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  x") != f"{BLANK}ﬁ{BLANK}{BLANK}x":
            raise ValueError("only vocabularies that keep texts as they are can be compiled")
        ids, ranks, byte_ids, contents = {}, {}, [0] * 256, []
        joins = np.zeros((256, 256), bool)
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                byte_ids[int(piece[3:5], 16)] = number
                contents.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number):
                contents.append(b"")
            else:
                text = piece.replace(BLANK, " ")
                ids[text], ranks[text] = number, -model.get_score(number)
                data = np.frombuffer(text.encode(), np.uint8)
                joins[data[:-1], data[1:]] = True
                contents.append(text.encode())
        joins[:, 128:192] = True
        reach: dict[str, int] = {}
        for text in ids:
            if len(text) > 3:
                reach[text[:4]] = max(len(text), reach.get(text[:4], 0))
        return cls(ids, ranks, byte_ids, contents, joins, reach)

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """Join neighbouring parts, lowest rank first, until none can be joined or few are left."""
        parts = list(text)
        while len(parts) > least:
            rank, place = min((self.ranks.get(a + b, np.inf), i)
                              for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[float, str]]:
        """Parts at the left (0) or right (-1) edge of a piece while it grows, with their ranks."""
        found = self._edges.get((piece, side))
        if found is None:
            inner = self._edge(self._merged(piece, 2)[side], side) if len(piece) > 1 else []
            found = self._edges[piece, side] = [*inner, (self.ranks.get(piece, 0.0), piece)]
        return found

    def _free(self, left: str, right: str) -> bool:
        """Whether the arc from one piece to the next costs nothing.

        Both pieces grow towards their border in the order of ranks; the arc is
        free if no merge over the border comes first.
        """
        before, after = self._edge(left, -1), self._edge(right, 0)
        i = j = 0
        while True:
            over = self.ranks.get(before[i][1] + after[j][1], np.inf)
            grow_left = before[i + 1][0] if i + 1 < len(before) else np.inf
            grow_right = after[j + 1][0] if j + 1 < len(after) else np.inf
            if over == min(grow_left, grow_right) < np.inf:
                return self._merged(left + right) == [left, right]
            if over < min(grow_left, grow_right):
                return False
            if grow_left == grow_right == np.inf:
                return True
            if grow_left < grow_right:
                i += 1
            else:
                j += 1

    def shortest_path(self, text: str) -> list[int]:
        """Ids of the only path through the lattice of ``text`` with finite cost.

        Each prefix has one such path, so a place that cannot be continued is
        left for good; longer pieces are tried first.
        """
        ids, arcs, reach, size = self.ids, self._arcs, self.reach, len(text)
        path: list[tuple[int, int, str]] = []
        dead: set[int] = set()
        place, last, last_id = 0, "", -1
        while place < size:
            for end in range(min(size, place + reach.get(text[place:place + 4], 3)), place, -1):
                piece = text[place:end]
                number = ids.get(piece, -1)
                if (number < 0 and end > place + 1) or end in dead:
                    continue
                if last_id >= 0 and number >= 0:
                    free = arcs.get(last_id << 32 | number)
                    if free is None:
                        free = arcs[last_id << 32 | number] = self._free(last, piece)
                    if not free:
                        continue
                path.append((place, last_id, last))
                place, last, last_id = end, piece, number
                break
            else:
                dead.add(place)
                if not path:
                    raise ValueError(f"no path through {text[:40]!r}")
                place, last_id, last = path.pop()
        found: list[int] = []
        for _, number, piece in [*path[1:], (place, last_id, last)]:
            found += [number] if number >= 0 else [self.byte_ids[b] for b in piece.encode()]
        return found

    def _unit(self, data: bytes) -> list[int]:
        found = self._units.get(data)
        if found is None:
            if len(self._units) >= CACHED_UNITS:
                self._units.clear()
            if len(self._arcs) >= 4 * CACHED_UNITS:
                self._arcs.clear()
            found = self._units[data] = self.shortest_path(data.decode())
        return found

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text; an empty text has none."""
        filled = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][filled], 32)
        offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        fresh = np.concatenate([[True], ~self.joins[data[:-1], data[1:]]])
        fresh[offsets[:-1][filled]] = True
        starts = np.flatnonzero(fresh)
        ends = np.append(starts[1:], len(data))
        _, some, units = np.unique(hash_spans(data, starts, ends), return_index=True,
                                   return_inverse=True)
        paths = [self._unit(data[a:b].tobytes())
                 for a, b in zip(starts[some].tolist(), ends[some].tolist())]
        sizes = np.fromiter(map(len, paths), np.int64, len(paths))
        flat = np.fromiter(chain.from_iterable(paths), np.int32, int(sizes.sum()))
        ids, bounds = _gathered(flat, np.cumsum(sizes) - sizes, sizes, units)
        return ids, bounds[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Texts:
        """The texts of id sequences; inverse of ``encode``."""
        sizes = np.fromiter(map(len, self.contents), np.int64, len(self.contents))
        flat = np.frombuffer(b"".join(self.contents), np.uint8)
        data, places = _gathered(flat, np.cumsum(sizes) - sizes, sizes, ids)
        offsets = places[bounds]
        # The blank that encoding puts before a text goes again.
        filled = offsets[:-1][np.diff(offsets) > 0]
        lead = filled[data[filled] == 32]
        shift = np.zeros(len(data) + 1, np.int64)
        shift[lead] = 1
        return Texts(np.delete(data, lead), offsets - (np.cumsum(shift) - shift)[offsets])


def _gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
              chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the chosen pieces of ``flat``; also the place where each begins."""
    counts = sizes[chosen]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return flat[np.arange(bounds[-1]) + np.repeat(starts[chosen] - bounds[:-1], counts)], bounds


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``exact`` of every whole text.

    ``exact`` tells that decoding the ids gives the text again, byte for byte.
    Null and empty texts have no ids.  Repeated rows stay repeated; other
    columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceTransducer.load(vocabulary))
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = shared.value
        for batch in slices(batches, "_text"):
            texts = Texts.of(batch.column("_text"))
            ids, bounds = transducer.encode(texts)
            again = transducer.decode(ids, bounds)
            exact = np.diff(again.offsets) == np.diff(texts.offsets)
            if not exact.all() or not np.array_equal(again.data, texts.data):
                exact = [again.text(row) == texts.text(row) for row in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                 pa.array(exact, pa.bool_())], names=["doc_id", "ids", "exact"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>, exact boolean")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceTransducer.load(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids").fill_null([])
            bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            texts = shared.value.decode(column.flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([texts.text(row) for row in range(len(texts))],
                                                  pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every row of ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(documents, default_vocabulary()).select(
        "doc_id", F.size("ids").alias("n_pieces"), "exact", "ids")
