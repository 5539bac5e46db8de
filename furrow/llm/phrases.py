"""Common phrases of a corpus by set-oriented mining: relations of occurrences, joined and counted level by level.

The occurrences of all frequent phrases of one length form a relation
``(document, place, phrase)``, stored in buckets of documents and sorted.
Joining it with itself at adjacent places gives every occurrence of the phrases
that are one word longer.  Those are counted, and a semi-join with the frequent
ones leaves the relation of the next length.  A phrase can only be frequent if
both its parts without the last and without the first word are, so nothing is
missed.

A document falls into pieces at signs that end a phrase.  Such a sign takes a
place of its own, so that the join stays within a piece.  Documents are dealt over
all tasks by a number of their own, so that no common word gathers in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.storage import new_folder, read_table, shuffle_partitions, written

BREAKS = r"[.,;:!?\x0A-\x0D]"
BLANKS = r"[ \t]+"
_COMMON = 1_000_000
_UPPER = "".join(map(chr, range(65, 91)))


def _lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def words_in_place(documents: DataFrame, text: str = "text", group: str = "lang", parts: int | None = None) -> DataFrame:
    """``lang, document, place, word`` for every word; words of one piece have consecutive places.

    With ``parts``, whole texts are dealt over so many tasks before they are taken apart.
    """
    texts = documents.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    numbered = texts.withColumn("document", F.monotonically_increasing_id())
    dealt = numbered.repartition(parts, "document") if parts else numbered
    words = F.split(F.regexp_replace(_lowered(F.col("text")), f"{BREAKS}+", " \n "), BLANKS)
    return dealt.select("lang", "document", F.posexplode(words).alias("place", "word")).where("word != '' and word != '\\n'")


class _Relations:
    """Occurrence relations as tables in buckets of documents; :meth:`drop` removes their names and files."""

    def __init__(self, spark: SparkSession):
        self.spark, self.names = spark, []

    def store(self, occurrences: DataFrame, dealt: bool = False) -> DataFrame:
        """Write rows with ``document`` and ``place`` sorted, so that a join by document needs no shuffle.

        ``dealt`` says that the rows already lie in as many parts by document.
        """
        name, parts = f"phrases_{uuid.uuid4().hex}", shuffle_partitions(self.spark)
        rows = occurrences if dealt else occurrences.repartition(parts, "document")
        writer = rows.write.bucketBy(parts, "document").sortBy("document", "place").option("compression", "zstd")
        writer.option("path", new_folder(self.spark, "occurrences")).saveAsTable(name)
        self.names.append(name)
        return self.spark.table(name)

    def drop(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def _joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Let tables in buckets of documents join by document and place without moving rows."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _numbered(phrases: DataFrame) -> DataFrame:
    return written(phrases.withColumn("phrase", F.monotonically_increasing_id()), "phrases")


def _numbers_of(occurrences: DataFrame, frequent: DataFrame, keys: list[str]) -> DataFrame:
    """Join occurrences with the frequent phrases' numbers (``keys``, ``phrase`` and ``n``).

    Up to ``_COMMON`` phrases are sent to the occurrences, which thus stay where
    they are.  Of more, those are sent that make up at least a ``_COMMON``-th of
    all occurrences of frequent phrases, which cannot be more than ``_COMMON``
    either; what is left of the occurrences is shuffled and joined with the others.
    """
    size = frequent.agg(F.count("*").alias("rows"), F.sum("n").alias("n")).first()
    known = frequent.select(*keys, "phrase", "n")
    if size.rows <= _COMMON:
        return occurrences.join(F.broadcast(known.drop("n")), keys).select("document", "place", "phrase")
    often = F.col("n") * F.lit(_COMMON) >= F.lit(size.n)
    common, others = known.where(often).drop("n"), known.where(~often).drop("n")
    every = occurrences.join(F.broadcast(common), keys).unionByName(occurrences.join(others.hint("merge"), keys))
    return every.select("document", "place", "phrase")


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, text: str = "text", group: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in a language, and each language's words.

    The first table has ``lang, words`` (an array) and ``n``, single words
    included; the second has ``lang, total``.  Occurrences may overlap.
    """
    words = words_in_place(documents, text, group)
    counts = written(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    found = _numbered(counts.where(F.col("n") >= least).select("lang", F.array("word").alias("words"), "n"))
    levels, relations = [found], _Relations(documents.sparkSession)
    # Few words are sent to the texts, whose parts then stay as they are.
    few = found.count() <= _COMMON
    words = words_in_place(documents, text, group, shuffle_partitions(documents.sparkSession) if few else None)
    held = relations.store(_numbers_of(words, found.withColumn("word", F.col("words")[0]), ["lang", "word"]), few)
    for length in range(2, longest + 1):
        later = held.select("document", (F.col("place") - 1).alias("place"), F.col("phrase").alias("tail"))
        pairs = held.withColumnRenamed("phrase", "head").join(later.hint("merge"), ["document", "place"])
        with _joined_in_place(documents.sparkSession):
            pairs = relations.store(pairs, dealt=True) if length < longest else pairs
            counts = _numbered(pairs.groupBy("head", "tail").agg(F.count("*").alias("n")).where(F.col("n") >= least))
        heads = found.select("lang", "words", F.col("phrase").alias("head"))
        tails = found.select(F.element_at("words", -1).alias("last"), F.col("phrase").alias("tail"))
        found = written(
            counts.join(heads, "head").join(tails, "tail").select("lang", F.concat("words", F.array("last")).alias("words"), "n", "phrase"),
            "phrases",
        )
        levels.append(found)
        if length < longest:
            held = relations.store(_numbers_of(pairs, counts, ["head", "tail"]), dealt=counts.count() <= _COMMON)
    relations.drop()
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every.drop("phrase"), totals


def _part(start: Column | int, length: Column) -> Column:
    return F.slice("words", start, length)


def collocations(phrases: DataFrame, totals: DataFrame, covered: int = 100) -> DataFrame:
    """Score phrases of several words by how much more often they occur than their parts would together.

    Takes the tables of :func:`frequent_phrases`.  A phrase with ``a``
    occurrences is cut in two where that gives the lowest ``score``, the whole
    part of ``1000 a n / (l r)``: ``l`` and ``r`` count the parts and ``n`` all
    words of the language.  Phrases are left out if a longer one holds them that
    has at least ``covered`` percent of their occurrences.
    """
    size = F.size("words")
    several = phrases.where(size > 1)
    inner = (
        several.where(size > 2)
        .select("lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("lang", "n", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
        .groupBy("lang", _part(F.col("start"), F.col("length")).alias("words")).agg(F.max("n").alias("longer"))
    )
    kept = several.join(inner, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n")))
    cuts = kept.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _part(1, F.col("cut"))).withColumn("right", _part(F.col("cut") + 1, size - F.col("cut")))
    lefts = phrases.select("lang", F.col("words").alias("left"), F.col("n").alias("l"))
    rights = phrases.select("lang", F.col("words").alias("right"), F.col("n").alias("r"))
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(total as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "words", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")


def top_phrases(
    documents: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, most: int = 2000, text: str = "text", group: str = "lang"
) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A null text counts as empty and a null language as ``und``; repeated rows
    count each time.  Ties go to the more frequent phrase, then to the first by
    its bytes.  Other columns of ``documents`` play no part; without frequent
    phrases there are no rows.
    """
    scored = collocations(*frequent_phrases(documents, least, longest, text, group), covered)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return top_phrases(read_table(spark, tables_dir, "documents"))
