"""Near duplicates by Order MinHash and banded alignment.

A document is the sequence of its five-word shingles.  Each of several sketches
samples the shingles with the smallest hashes, where repeated shingles are told
apart by their occurrence number, and keeps them in text order.  Documents with
an equal sketch are candidates; insertions and deletions rarely change a
sketch, while reordered text does.

Texts join classes step by step, and only texts of different classes are compared,
so a large group of copies costs about one comparison a text.  Of the texts in a
sketch group, the most central one meets the others: it has the sketches that most
texts share, as an original has among its edited copies.  Each text first meets
the most central text of all its groups, then, while they are in different classes,
those of its other groups.  A comparison aligns two shingle sequences inside a band.

Sketches can miss a pair, above all among texts that share a long passage.  Two near
copies always share one of the rarest fifth of their shingles.  So texts that do, and
are not in one class yet, are compared too: first one text of each class with the most
central text, then each text outside a class with a share of its members, and in the
end all that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.components import connected_components
from procurelens.llm.storage import stored
from procurelens.llm.tokens import LOWER_ALPHANUMERIC, Texts, Tokens, mix, slices, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
SAMPLED = 3
# A text outside a class meets one in so many of its members, and in the end all of them.
SHARES = (16, 1)
# Shingles are counted in so many buckets to tell rare from common ones.
BUCKET_BITS = 22
_PART_BITS = 16
_SEEDS = mix(np.arange(1, SKETCHES + 1).astype(np.uint64)) | np.uint64(1)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Shingles plus their occurrence number, so that repeated ones differ."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(len(ranked))
    labelled = shingles.copy()
    labelled[order] += (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64)
    return labelled


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """SKETCHES hashes of one document, each of SAMPLED shingles in text order."""
    labelled = label_occurrences(shingles)
    sampled = min(SAMPLED, len(shingles))
    least = np.empty((SKETCHES, sampled), np.int64)
    for number, seed in enumerate(_SEEDS):
        hashes = (labelled ^ seed) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        least[number] = np.argpartition(hashes * seed, sampled - 1)[:sampled]
    sketches = _SEEDS
    for shingle in labelled[np.sort(least, axis=1)].T:
        sketches = mix(sketches * np.uint64(31) + shingle)
    return sketches


def _sketch_documents(documents: DataFrame) -> DataFrame:
    """Per document with words: text fingerprint, sketches, and words as two bytes each."""
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("_text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            texts = Texts.of(batch.column("_text"))
            words = Tokens(texts, LOWER_ALPHANUMERIC)
            keys, first = windows(words.hashes, words.bounds, SHINGLE_WORDS)
            bounds = np.searchsorted(first, words.bounds)
            kept, prints, sketches, sequences = [], [], [], []
            short = (words.hashes >> np.uint64(48)).astype(np.uint16)
            for row in np.flatnonzero(words.counts).tolist():
                own = words.hashes[words.bounds[row]:words.bounds[row + 1]]
                shingles = keys[bounds[row]:bounds[row + 1]]
                if not len(shingles):
                    shingles = mix(np.array([_fold(own, 3)], np.uint64))
                kept.append(row)
                prints.append(_fold(own, 1).tobytes() + _fold(own, 2).tobytes())
                sketches.append(order_sketches(shingles).view(np.int64))
                sequences.append(short[words.bounds[row]:words.bounds[row + 1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(kept, pa.int64())),
                 pa.array(prints, pa.binary()), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(sequences, pa.binary())],
                names=["doc_id", "print", "sketches", "words"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        sketch, f"doc_id {kind}, print binary, sketches array<bigint>, words binary")


def _fold(hashes: np.ndarray, salt: int) -> np.uint64:
    """One hash of a whole word sequence."""
    place = np.arange(salt, len(hashes) + salt).astype(np.uint64) * np.uint64(2 * salt + 1)
    return mix(mix(hashes ^ mix(place)).sum(keepdims=True))[0]


def shingle_sequence(words: bytes) -> np.ndarray:
    """Shingles of a document stored as two bytes per word; a short one is one shingle."""
    own = np.frombuffer(words, np.uint16).astype(np.uint64)
    width = min(SHINGLE_WORDS, len(own))
    keys, _ = windows(own + np.uint64(1), np.array([0, len(own)]), width)
    return keys


def aligned_similarity(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order over all shingles of both; 0 once ``least`` is out of reach.

    Equal ends are aligned at once.  The rest is aligned row by row inside the
    band that ``least`` allows; a row is one big integer with a bit per column.
    """
    total = len(left) + len(right)
    needed = least / (1 + least) * total - 1e-6
    if min(len(left), len(right)) < needed or np.isin(left, right).sum() < needed:
        return 0.0
    size = min(len(left), len(right))
    differ = np.flatnonzero(left[:size] != right[:size])
    head = int(differ[0]) if len(differ) else size
    left, right, size = left[head:], right[head:], size - head
    differ = np.flatnonzero(left[::-1][:size] != right[::-1][:size])
    tail = int(differ[0]) if len(differ) else size
    left, right = left[:len(left) - tail], right[:len(right) - tail]
    aligned = head + tail
    if len(left) and len(right):
        # At ``least``, at most this many shingles of either side stay unaligned.
        band = int((1 - least) / (1 + least) * total) + 1
        columns: dict[int, int] = {}
        for place, shingle in enumerate(right.tolist()):
            columns[shingle] = columns.get(shingle, 0) | 1 << place
        full = (1 << len(right)) - 1
        window, state = (1 << 2 * band + 1) - 1, full
        for row, shingle in enumerate(left.tolist()):
            match = columns.get(shingle, 0)
            if match:
                match &= window << row - band if row >= band else window >> band - row
                shared = state & match
                state = (state + shared | state - shared) & full
        aligned += len(right) - state.bit_count()
    return aligned / (total - aligned)


def _verified(pairs: DataFrame) -> DataFrame:
    """The pairs whose alignment reaches SIMILARITY."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [aligned_similarity(shingle_sequence(x.as_py()), shingle_sequence(y.as_py()))
                    >= SIMILARITY for x, y in zip(batch.column("a_words"), batch.column("b_words"))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "a_words", "b_words").mapInArrow(align, "a binary, b binary")


def _links(pairs: DataFrame, sketched: DataFrame, texts: DataFrame) -> DataFrame:
    """The near pairs among ``pairs``, whose words are looked up."""
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()
              .join(texts.select("print", "least_id"), "print"))
    sequences = stored(
        sketched.select("print", "doc_id", "words").join(wanted, "print")
        .where(F.col("doc_id").eqNullSafe(F.col("least_id")))
        .select("print", "words").dropDuplicates(["print"]), "sequences")
    return stored(_verified(
        pairs.join(sequences.select(F.col("print").alias("a"), F.col("words").alias("a_words")), "a")
        .join(sequences.select(F.col("print").alias("b"), F.col("words").alias("b_words")), "b")),
        "verified")


def _shingle_levels(sketched: DataFrame) -> np.ndarray:
    """Per bucket of shingles, how common they are; 0 if the bucket holds one occurrence at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(1 << BUCKET_BITS, np.uint32), 1 << _PART_BITS
        for batch in batches:
            for words in batch.column("words"):
                buckets = _tokens(words.as_py()) >> np.uint64(64 - BUCKET_BITS)
                np.add.at(counts, buckets.astype(np.int64), np.uint32(1))
        for part in range(len(counts) // size):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([counts[part * size:(part + 1) * size].tobytes()])],
                names=["part", "counts"])

    def level(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(part.as_py(), np.uint32).astype(np.int64)
                     for part in table.column("counts"))
        levels = (4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        return pa.table({"part": table.column("part")[:1], "levels": pa.array([levels.tobytes()])})

    # A task's counts have a fixed size, so there are no more tasks than can run at once.
    tasks = sketched.sparkSession.sparkContext.defaultParallelism
    parts = (sketched.select("words").coalesce(tasks).mapInArrow(count, "part bigint, counts binary")
             .groupBy("part").applyInArrow(level, "part bigint, levels binary").collect())
    levels = np.zeros((1 << BUCKET_BITS - _PART_BITS, 1 << _PART_BITS), np.uint8)
    for part, found in parts:
        levels[part] = np.frombuffer(found, np.uint8)
    return levels.ravel()


def _tokens(words: bytes) -> np.ndarray:
    """Evenly spread hashes of a stored document's shingles, all different."""
    return mix(label_occurrences(shingle_sequence(words)))


def rarest_shingles(tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The rarest shingles of a text, rarest first, of which every near copy shares one.

    A near copy has at least SIMILARITY of the text's shingles, so it can lack all
    but one of those returned.  The order is the same for all texts.
    """
    level = levels[(tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
    ranked = level << np.uint64(56) | tokens >> np.uint64(8)
    size = len(ranked) - int(np.ceil(SIMILARITY * len(ranked) - 1e-6)) + 1
    return np.sort(np.partition(ranked, size - 1)[:size])


def _rare_entries(sketched: DataFrame) -> DataFrame:
    """A row per document and rare shingle that may occur elsewhere.

    ``size`` counts the document's shingles, ``rest`` those not rarer than this one.
    """
    shared = sketched.sparkSession.sparkContext.broadcast(_shingle_levels(sketched))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            for part in slices(iter([batch]), "words"):
                shingles, rests, sizes, counts = [], [], [], []
                for words in part.column("words"):
                    tokens = _tokens(words.as_py())
                    rarest = rarest_shingles(tokens, levels)
                    alone = int(np.searchsorted(rarest, np.uint64(1 << 56)))
                    shingles.append(rarest[alone:])
                    rests.append(len(tokens) - np.arange(alone, len(rarest)))
                    sizes.append(len(tokens))
                    counts.append(len(rarest) - alone)
                prints = np.frombuffer(b"".join(part.column("print").to_pylist()), ">i8")[::2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles).view(np.int64)),
                     pa.array(np.repeat(prints.astype(np.int64), counts)),
                     pa.array(np.repeat(sizes, counts), pa.int32()),
                     pa.array(np.concatenate(rests), pa.int32())],
                    names=["shingle", "text", "size", "rest"])

    return sketched.select("print", "words").mapInArrow(
        pick, "shingle bigint, text bigint, size int, rest int")


def _shared_entries(sketched: DataFrame) -> DataFrame:
    """The rare shingles that several texts hold, with these texts."""
    same = Window.partitionBy("shingle")
    return stored(
        _rare_entries(sketched)
        .withColumn("others", F.min("text").over(same) != F.max("text").over(same))
        .where("others").drop("others").dropDuplicates(["shingle", "text"]), "shared")


def _apart(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Entries of shingles that occur in several classes, with the most central text there.

    Extremes are aggregated before the shuffle, so a shingle that very many texts
    hold is no heavier than others.
    """
    # ``text`` is the first half of a print; should two be equal, both texts are compared.
    text = F.conv(F.hex(F.substring("print", 1, 8)), 16, -10).cast("bigint")
    members = shared.join(classes.withColumn("text", text), "text").drop("text")
    spans = (members.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"),
        F.max(F.struct("centrality", "print", "root")).alias("head")).where("low <> high"))
    return stored(members.join(spans.select("shingle", "head"), "shingle"), "apart")


def _first_pairs(apart: DataFrame) -> DataFrame:
    """For each shingle, the most central text with one text of every other class."""
    return (apart.where("root <> head.root").groupBy("shingle", "root", "head")
            .agg(F.max(F.struct("centrality", "print")).alias("own"))
            .select(F.least("own.print", "head.print").alias("a"), F.greatest("own.print", "head.print").alias("b"))
            .distinct())


def _remaining_pairs(apart: DataFrame, share: int) -> DataFrame:
    """Texts of different classes that share a rare shingle and enough others to align.

    Members of the most central text's class are not paired with each other, only
    with texts outside it.  Of those that a text may meet, one in ``share`` is taken.
    """
    left, right = apart.where("root <> head.root").alias("l"), apart.alias("r")
    if share > 1:
        right = apart.where(F.pmod(F.xxhash64("print"), F.lit(share)) == 0).alias("r")
    enough = (F.least("l.rest", "r.rest") + 1e-6
              >= SIMILARITY / (1 + SIMILARITY) * (F.col("l.size") + F.col("r.size")))
    return (left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & enough
                      & (F.col("l.root") != F.col("r.root")))
            .select(F.least("l.print", "r.print").alias("a"), F.greatest("l.print", "r.print").alias("b")).distinct())


def _join_classes(classes: DataFrame, pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """``classes`` (one row a text) after joining those that the near ones of ``pairs`` link."""
    pairs = stored(pairs, "pairs")
    links = None if pairs.isEmpty() else _links(pairs, sketched, classes)
    if links is None or links.isEmpty():
        return classes
    roots = classes.select("print", "root")
    edges = (links.join(roots.toDF("a", "left"), "a").join(roots.toDF("b", "right"), "b")
             .select(F.col("left").alias("a"), F.col("right").alias("b")))
    merged = connected_components(edges).toDF("root", "joined")
    return stored(classes.join(merged, "root", "left").select(
        "print", "least_id", "centrality", F.coalesce("joined", "root").alias("root")), "classes")


def _text_classes(sketched: DataFrame) -> DataFrame:
    """``print``, least document id and ``root`` of every different text; near copies share a root."""
    texts = stored(sketched.groupBy("print").agg(F.min("doc_id").alias("least_id"),
                                                 F.min("sketches").alias("sketches")), "texts")
    entries = texts.select("print", F.posexplode("sketches").alias("sketch", "value"))
    sizes = entries.groupBy("sketch", "value").agg(F.count("*").alias("texts")).where("texts > 1")
    grouped = stored(entries.join(sizes, ["sketch", "value"]), "grouped")
    central = grouped.groupBy("print").agg(F.sum("texts").alias("centrality"))
    classes = stored(texts.join(central, "print", "left").select(
        "print", "least_id", F.coalesce("centrality", F.lit(0)).alias("centrality"),
        F.col("print").alias("root")), "classes")

    ranked = grouped.join(central, "print")
    heads = ranked.groupBy("sketch", "value").agg(F.max(F.struct("centrality", "print")).alias("head"))
    met = stored(grouped.join(heads, ["sketch", "value"]).where("head.print <> print")
                 .select("head", "print").distinct(), "met")
    classes = _join_classes(classes, met.groupBy("print").agg(F.max("head").alias("head"))
                            .select(F.col("head.print").alias("a"), F.col("print").alias("b")), sketched)
    roots = classes.select("print", "root")
    others = (met.select(F.col("head.print").alias("a"), F.col("print").alias("b"))
             .join(roots.toDF("a", "left"), "a").join(roots.toDF("b", "right"), "b")
             .where("left <> right").select("a", "b"))

    shared = _shared_entries(sketched)
    apart = _apart(shared, classes)
    classes = _join_classes(classes, others.union(_first_pairs(apart)).distinct(), sketched)
    for share in SHARES:
        apart = _apart(shared, classes)
        if apart.isEmpty():
            break
        classes = _join_classes(classes, _remaining_pairs(apart, share), sketched)
    return classes


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``class_size`` of every document.

    ``class_id`` is the least ``doc_id`` among a document's near copies, found over
    any number of links; ``class_size`` counts the documents of the class.  Copies
    that differ in case or punctuation count as equal texts.  A document without
    words has no copies: its class is its own id.  Repeated rows stay repeated and
    each count; other columns are not read.
    """
    sketched = stored(_sketch_documents(documents), "sketches")
    texts = _text_classes(sketched)
    copies = sketched.groupBy("print").agg(F.count("*").alias("copies"))
    sizes = texts.join(copies, "print").groupBy("root").agg(
        F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"))
    found = (sketched.select("doc_id", "print").join(texts.select("print", "root"), "print")
             .join(sizes, "root").select("doc_id", "class_id", "class_size"))
    wordless = documents.select("doc_id", "text").where(~_has_words(F.col("text"))).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"))
    return found.unionByName(wordless)


def keep_one_of_each_class(documents: DataFrame) -> DataFrame:
    """One row of every class of near copies, that of the least id, with all columns.

    Rows that share an id but not their text are judged one by one; of rows with
    equal id and text one stays.  Documents without an id all stay.
    """
    rows = documents.where("doc_id is not null").select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"),
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"))
    copies = (near_duplicate_classes(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
              .where("doc_id <> class_id").select(F.col("doc_id").alias("key")).distinct())
    kept = rows.join(copies, "key", "left_anti").dropDuplicates(["key"])
    return kept.select("row.*").unionByName(documents.where("doc_id is null"))


def _has_words(text):
    return F.coalesce(text.rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
