"""A training mix in which every source has its share, by a budget of words.

Documents get hash-random keys and are sorted by source and key across the
cluster.  Running totals of their sizes then tell how far each source's budget
reaches: documents before the cut are taken, the one at the cut in part, and a
budget beyond the source's size starts over with another pass over its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.llm.storage import stored

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_PASSES = 2
SEED = 12
WORD = r"[^\x20\x09-\x0D]+"


def with_running_total(rows: DataFrame, order: list[Column], amount: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all rows that come earlier in ``order``.

    Rows are sorted in ranges, one per task, and summed up there.  Only one total
    per range passes through the driver.  The result is stored, because ranges are
    drawn anew on each run.  ``amount`` must not be null.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("range", T.LongType()),
                           T.StructField("before", T.LongType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = total + np.cumsum(batch.column(amount).to_numpy(), dtype=np.int64)
            before = np.concatenate([[total], sums])[:-1]
            total = int(sums[-1]) if len(sums) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(before), number)), pa.array(before)],
                names=schema.names)

    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(add_up, schema), "running-total")
    totals = sorted(ranges.groupBy("range").agg(F.sum(amount)).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    offsets = rows.sparkSession.createDataFrame(
        [(number, start) for (number, _), start in zip(totals, starts)], "range long, start long")
    return (ranges.join(F.broadcast(offsets), "range")
            .withColumn("before", F.col("before") + F.col("start")).drop("range", "start"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: int = MOST_PASSES) -> DataFrame:
    """Add ``target``, the words each source gives to the mix.

    ``sources`` has one row per ``source`` with its ``source_size``.  In code-point
    order, null last, the sources weigh ``weights``, over and over.  They divide
    ``share`` times all words by weight; what would exceed ``most`` times a source's
    size goes to the others by their weights, until nothing exceeds it.
    """
    ranked = with_running_total(sources.withColumn("one", F.lit(1).cast("bigint")),
                                [F.col("source").asc_nulls_last()], "one")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
                    .drop("one", "before"), "source-weights")
    words, level = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:  # ``level`` is the words for each unit of weight; it only rises
        full = F.col("cap") < level * F.col("weight")
        given, open_weight = ranked.agg(F.sum(F.when(full, F.col("cap"))),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (share * words - (given or 0)) / open_weight
        if raised <= level:
            break
        level = raised
    return ranked.withColumn("target", F.least(F.col("cap").cast("double"), level * F.col("weight"))).drop(
        "weight", "cap")


def mix_sources(documents: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: int = MOST_PASSES,
                seed: int = SEED) -> DataFrame:
    """All columns of ``documents`` with source_size, target and ``taken``, the words to take.

    A source's ``taken`` add up to its target, rounded to whole words: the cut may
    fall inside one document.  A document is taken up to ``most`` times its size.

    A null source is a source of its own and comes last; a null size counts as 0.
    Repeated rows each count.  Documents without words take nothing, an empty
    table gives an empty mix, and columns that are called like an added one are
    replaced.  The same rows give the same mix on every run.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"),
        F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"), F.monotonically_increasing_id().alias("position"))
    placed = with_running_total(
        rows, [F.col("source").asc_nulls_last(), F.col("draw"), F.col("size"), F.col("position")], "size")
    sources = stored(placed.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                  F.min("before").alias("first")), "sources")
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "of")

    budget = F.floor(F.col("target") + 0.5)
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - (F.col("before") - F.col("first"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "taken": taken.cast("bigint")}
    kept = [F.col(f"row.`{name}`") for name in documents.columns if name.lower() not in added]
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select(*kept, *[value.alias(name) for name, value in added.items()]))


def mixed_texts(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """The mix written out: one row for each pass over a document, its last one cut to length.

    ``mixed`` comes from ``mix_sources``.  ``pass`` counts from 1.
    """
    passes = F.ceil(F.col("taken") / F.col(size)).cast("int")
    left = F.col("taken") - (F.col("pass") - 1) * F.col(size)
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                 F.lit(1), left.cast("int")), "")
    return (mixed.where("taken > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), passes)))
            .withColumn(text, F.when(left >= F.col(size), F.col(text)).otherwise(start)))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document in ``documents`` go into the mix."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = stored(documents.select("doc_id", "source", words.alias("size")), "document-sizes")
    return mix_sources(sizes).drop("source")
