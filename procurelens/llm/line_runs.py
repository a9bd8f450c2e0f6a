"""Removal of repeated runs of lines, found with a suffix array over line ids.

Documents are sequences of line ids, and every line begins a suffix.  Prefix doubling
sorts the suffixes by their first 1, 2, 4, ... lines: the order by 2k lines follows
from the ranks by k lines at a suffix and k lines further on.  Each round ranks the
different pairs of such ranks with one distributed sort and drops suffixes whose pair
occurs once, since they have no such prefix in common with any other.

Suffixes that share a prefix are neighbours in this order.  An interval of neighbours
whose common prefix holds MIN_WORDS words is a repeated run.  Sorting stops at that
depth: a longer run is the union of the overlapping intervals along it, so rounds depend
on MIN_WORDS alone, not on the length of the longest copy.

The first occurrence of a run stays and later copies are deleted, unless the first
one itself loses lines to a copy from another document: then the later ones stay
too, so that no passage disappears from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.llm.storage import stored
from procurelens.llm.tokens import BLANK_SEPARATED, LINES, Texts, Tokens, slices

MIN_WORDS = 50


def shortest_runs(bounds: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of every shortest run of ``min_words`` words.

    ``words`` holds the words of each line, ``bounds`` the first line of each document.
    A run is shortest when it loses the words needed by dropping its last or
    its first line; both kinds together cover every longer run to its ends.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    last = np.repeat(bounds[1:], np.diff(bounds))
    first = np.repeat(bounds[:-1], np.diff(bounds))
    line = np.arange(len(words))
    forward = np.searchsorted(total, total[:-1] + min_words, "left")
    backward = np.searchsorted(total, total[1:] - min_words, "right") - 1
    ahead, behind = forward <= last, (backward >= first) & (total[1:] >= min_words)
    runs = np.unique(np.concatenate([
        np.column_stack([line[ahead], forward[ahead]]),
        np.column_stack([backward[behind], line[behind] + 1])]), axis=0)
    return runs[:, 0], runs[:, 1] - runs[:, 0]


def _lines(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per line that holds words, of all documents with ``min_words`` words.

    ``row`` numbers the documents, ``line`` the lines of each, and ``lengths`` lists the
    numbers of lines of the shortest runs that begin there.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", _print().alias("print"),
                            F.col("text").cast("binary").alias("_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            texts = Texts.of(batch.column("_text"))
            lines, words = Tokens(texts, LINES), Tokens(texts, BLANK_SEPARATED)
            per_line = (np.searchsorted(words.starts, lines.ends)
                        - np.searchsorted(words.starts, lines.starts))
            filled = np.flatnonzero((per_line > 0) & (words.counts >= min_words)[lines.rows])
            bounds = np.searchsorted(filled, lines.bounds)
            starts, lengths = shortest_runs(bounds, per_line[filled], min_words)
            number = np.arange(len(filled))
            row = lines.rows[filled]
            parts = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(starts, np.arange(len(filled) + 1)), pa.int32()), pa.array(lengths, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name).take(pa.array(row)) for name in ("row", "doc_id", "print")],
                 pa.array(number - bounds[row], pa.int32()), pa.array(lines.hashes[filled].view(np.int64)), parts],
                names=["row", "doc_id", "print", "line", "id", "lengths"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"row bigint, doc_id {kind}, print bigint, line int, id bigint, lengths array<int>")


def _ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Replace ``keys`` by ``rank``, their place in sorted order; suffixes with keys of their own go.

    Equal keys are counted before they are sorted, so a common line is one row of the
    sort.  Ranks grow with the keys but leave gaps.  They are stored, since a second
    run of the sort could number them otherwise.
    """
    ranks = (suffixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").orderBy(*keys)
             .select(*keys, F.monotonically_increasing_id().alias("place")))
    return (suffixes.join(stored(ranks, "suffix-ranks"), list(keys)).drop(*keys)
            .withColumnRenamed("place", "rank"))


def find_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """Repeated shortest runs: ``name``, document, first line and number of lines.

    Runs of one name are one interval of the suffix array.  The name holds the ranks
    of two stretches of lines, at the run's start and at its end, which together cover it.
    """
    suffixes = _ranked(stored(_lines(documents, min_words), "lines"), "id")
    by_line = Window.partitionBy("row").orderBy("line")
    found, width = [], 1
    while True:
        ranks = F.map_from_entries(F.collect_list(F.struct("line", "rank")).over(by_line.rangeBetween(0, width)))
        reach = F.max(F.col("line") + F.array_max("lengths")).over(
            by_line.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        covered = F.filter("lengths", lambda n: (n >= width) & (n < 2 * width))
        level = stored(suffixes.withColumns({"ranks": ranks, "reach": reach}).select(
            "row", "doc_id", "print", "line", "lengths", "rank", "reach",
            F.try_element_at("ranks", F.col("line") + width).alias("next_rank"),
            F.transform(covered, lambda n: F.struct(
                n.alias("n_lines"), F.col("rank").alias("head"),
                F.try_element_at("ranks", F.col("line") + n - width).alias("tail"))).alias("runs")), "suffixes")
        found.append(level.select("doc_id", "print", "line", F.explode("runs").alias("name"))
                     .where("name.tail is not null"))
        longer = level.where((F.col("reach") >= F.col("line") + 2 * width) & F.col("next_rank").isNotNull())
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, found).withColumn("n_lines", F.col("name.n_lines"))
        suffixes = _ranked(longer.drop("runs", "reach"), "rank", "next_rank")
        width *= 2


def _print() -> Column:
    """Tells apart documents that share an id, or have none."""
    return F.xxhash64("text")


def _intact(firsts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Names of the runs in ``firsts`` that no cut made for another document's sake touches.

    Both are walked in line order within their document: a run is touched if a cut
    reaches into it from before, or begins inside it.
    """
    marks = (firsts.select("name", "kept.*", "n_lines").unionByName(
        cuts.where(~F.col("kept.doc_id").eqNullSafe(F.col("doc_id")) | (F.col("kept.print") != F.col("print")))
        .select("doc_id", "print", "line", "n_lines").distinct(), allowMissingColumns=True))
    by_line = Window.partitionBy("doc_id", "print").orderBy("line")
    is_cut, end = F.col("name").isNull(), F.col("line") + F.col("n_lines")
    reach = F.max(F.when(is_cut, end)).over(by_line.rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(is_cut, F.col("line"))).over(by_line.rangeBetween(1, Window.unboundedFollowing))
    return (marks.withColumn("reach", reach).withColumn("following", following).where(
        ~is_cut & (F.coalesce("reach", F.lit(0)) <= F.col("line"))
        & (F.col("following").isNull() | (F.col("following") >= end))).select("name"))


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents, without later copies of runs of lines that hold ``min_words`` words.

    The first copy, by document id and line, stays; if it loses lines itself, its
    later copies stay too.  Text that repeats itself without a break keeps its first
    round.  Lines must be equal byte for byte; lines without a word neither count nor
    interrupt a run, and go with the line before them.  Adds ``n_removed``, the number
    of deleted lines that hold words, in place of a column of that name.  All other
    columns are kept, null and empty texts too.  A row that is repeated whole counts
    as one document, so both copies keep their text.
    """
    runs = find_runs(documents, min_words)
    place = F.struct("doc_id", "print", "line")
    repeated = (runs.groupBy("name").agg(F.min(place).alias("kept"), F.max(place).alias("other"),
                                         F.first("n_lines").alias("n_lines"))
                .where("kept <> other").select("name", "kept", "n_lines"))
    repeated = stored(repeated, "repeated")
    cuts = stored(runs.join(repeated.select("name", "kept"), "name").where(place != F.col("kept")), "cuts")
    final = (cuts.join(_intact(repeated, cuts), "name").groupBy("doc_id", "print")
             .agg(F.collect_set(F.struct("line", "n_lines")).alias("cuts"))
             .select(F.col("doc_id").alias("id"), F.col("print").alias("of"), "cuts"))
    rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"),
                            "doc_id", _print().alias("print"), "text")
    marked = (rows.join(final, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("of")), "left")
              .select("row", "text", "cuts"))
    schema = T.StructType([marked.schema["row"], marked.schema["text"],
                           T.StructField("n_removed", T.IntegerType())])

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column, cuts = batch.column("text"), batch.column("cuts")
            removed = np.zeros(batch.num_rows, np.int64)
            touched = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False)).tolist()
            if touched:
                values = column.to_pylist()
                for row in touched:
                    values[row], removed[row] = _without(values[row], cuts[row].as_py())
                column = pa.array(values, column.type)
            yield pa.RecordBatch.from_arrays([batch.column("row"), column, pa.array(removed, pa.int32())],
                                             names=["row", "text", "n_removed"])

    kept = [F.col("text") if name == "text" else F.col(f"row.`{name}`")
            for name in documents.columns if name != "n_removed"]
    return marked.mapInArrow(delete, schema).select(*kept, "n_removed")


def _without(text: str, cuts: list[dict]) -> tuple[str, int]:
    """The text without the lines of ``cuts``, which count lines that hold words."""
    lines = text.split("\n")
    filled = np.cumsum([bool(line.strip(" \t\r\x0b\x0c")) for line in lines])
    edges = np.zeros(int(filled[-1]) + 2, np.int64)
    for cut in cuts:
        edges[cut["line"] + 1] += 1
        edges[cut["line"] + cut["n_lines"] + 1] -= 1
    gone = np.cumsum(edges) > 0
    return ("\n".join(line for line, number in zip(lines, filled.tolist()) if not gone[number]),
            int(gone[:-1].sum()))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` without later copies of repeated runs of lines."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_runs(documents).select("doc_id", "n_removed", "text")
