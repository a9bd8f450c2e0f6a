"""Suppliers that are probably registered twice under slightly different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
GRAM = 3
# From this length on, names two edits apart share one of their rarest grams.
_LEAST_GRAM_NAME = GRAM * (MOST_EDITS + 1)


def comparable_names(suppliers: DataFrame) -> DataFrame:
    """Distinct supplier_id and name, in lower case with single inner spaces; empty ones left out."""
    name = F.regexp_replace(F.lower("supplier_name"), r"\p{IsWhite_Space}+", " ")
    return (suppliers.where("supplier_id is not null")
            .select("supplier_id", F.regexp_replace(name, "^ | $", "").alias("name"))
            .where("name <> ''").distinct())


def _rare_grams(names: DataFrame) -> DataFrame:
    """Each longer name under its rarest letter groups.

    An edit touches at most three of a name's groups of three letters.  So of the seven
    rarest groups of one of two similar names, two edits leave at least one, and it is
    also among the seven rarest of the other.  Repeated groups are numbered.
    """
    grams = (names.where(F.length("name") >= _LEAST_GRAM_NAME)
             .select("name", F.expr(f"explode(transform(sequence(1, length(name) - {GRAM - 1}),"
                                    f" i -> substring(name, i, {GRAM})))").alias("gram"))
             .groupBy("name", "gram").agg(F.count("*").alias("times"))
             .select("name", "gram", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("nth")))
    usage = grams.groupBy("gram", "nth").agg(F.count("*").alias("names"))
    return (grams.join(usage, ["gram", "nth"]).groupBy("name")
            .agg(F.sort_array(F.collect_list(F.struct("names", "gram", "nth"))).alias("grams"))
            .select("name", F.explode(F.slice("grams", 1, GRAM * MOST_EDITS + 1)).alias("rare"))
            .select("name", F.concat("rare.gram", "rare.nth").alias("key")))


def _shortened(names: DataFrame) -> DataFrame:
    """Each short name under all texts that are left when up to two letters are taken out."""
    once = F.expr("transform(sequence(1, length(name)), i -> concat(left(name, i - 1), substring(name, i + 1)))")
    twice = F.expr("flatten(transform(once, t -> transform(sequence(1, greatest(length(t), 1)),"
                   " i -> concat(left(t, i - 1), substring(t, i + 1)))))")
    return (names.where(F.length("name") < _LEAST_GRAM_NAME + MOST_EDITS).withColumn("once", once)
            .select("name", F.explode(F.array_distinct(F.concat(F.array("name"), "once", twice))).alias("key")))


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs of different names at most two edits apart: name, other_name, edits.

    Only names that share a rare letter group, or a shortened form, are compared.
    """
    keys = [_rare_grams(names), _shortened(names)]
    pairs = [key.alias("a").join(key.alias("b"), (F.col("a.key") == F.col("b.key"))
                                 & (F.col("a.name") < F.col("b.name"))
                                 & (F.abs(F.length("a.name") - F.length("b.name")) <= MOST_EDITS))
             .select(F.col("a.name").alias("name"), F.col("b.name").alias("other_name")) for key in keys]
    edits = F.levenshtein("name", "other_name", MOST_EDITS)
    return pairs[0].union(pairs[1]).distinct().withColumn("edits", edits).where("edits >= 0")


def supplier_duplicates(suppliers: DataFrame) -> DataFrame:
    """Pairs of supplier ids that have names at most two edits apart, with the fewest edits."""
    owners = comparable_names(suppliers)
    pairs = similar_names(owners.select("name").distinct())
    first = owners.withColumnRenamed("supplier_id", "a")
    other = owners.select(F.col("supplier_id").alias("b"), F.col("name").alias("other_name"))
    equal = first.join(other, F.col("name") == F.col("other_name")).select("a", "b", F.lit(0).alias("edits"))
    near = first.join(pairs, "name").join(other, "other_name").select("a", "b", "edits")
    return (equal.union(near).where("a <> b")
            .groupBy(F.least("a", "b").alias("supplier_id"), F.greatest("a", "b").alias("other_supplier_id"))
            .agg(F.min("edits").alias("edits")))
