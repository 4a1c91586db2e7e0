"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  A source's budget in words becomes a
threshold: documents whose hash lies below it are taken.  The threshold is
found from histograms of words per hash bucket; only the bucket in which the
budget ends is split further.  A budget above the source's size takes every
document once and applies the threshold to the second copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
HASH_BITS = 60


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``sizes(source, weight, source_size)``.

    The targets share ``share`` times all words by weight.  A target stops at
    ``most`` times its source's size, and what is over goes to the other sources
    by weight, again and again until none is above its limit.
    """
    limit = F.col("source_size") * most
    level = 0.0
    while True:
        full = (F.col("weight") * level >= limit) if level else F.lit(False)
        row = sizes.agg(
            (F.sum("source_size") * share - F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0))).alias("rest"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        raised = row["rest"] / row["weight"] if row["weight"] else level
        if raised <= level:
            break
        level = raised
    return sizes.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, whole, threshold``: full copies of every document, and the hash below which one more is taken."""
    budget = targets.where("source_size > 0").select(
        "source", F.floor(F.col("target") / F.col("source_size")).alias("whole"),
        (F.col("target") % F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("low"))
    for used in range(0, HASH_BITS, LEVEL_BITS):
        width = 1 << (HASH_BITS - used - LEVEL_BITS)
        span = width << LEVEL_BITS
        inside = sized.join(budget.select("source", "low"), "source").where(
            (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + span))
        buckets = inside.groupBy("source", "low", F.floor((F.col("hash") - F.col("low")) / F.lit(width)).alias("bucket")).agg(
            F.sum("size").alias("words"), F.countDistinct("hash").alias("hashes") if used else F.lit(2).alias("hashes"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        ends = buckets.withColumn("before", before).join(budget.select("source", "whole", "rest"), "source").where(
            (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        budget = written(ends.select(
            "source", "whole", (F.col("rest") - F.col("before")).alias("rest"),
            (F.col("low") + F.col("bucket") * width).alias("low"), "words", "hashes"), "mixing")
        if not budget.where("hashes > 1").limit(1).count():
            break
    # what is left is one document, or copies that share a hash: taken when that comes nearer to the target
    over = F.when(F.col("rest") * 2 > F.col("words"), F.lit(width)).otherwise(F.lit(0))
    return budget.select("source", "whole", (F.col("low") + over).alias("threshold"))


def _source(column: str) -> Column:
    named = F.col(column).cast("string")
    return F.when(named.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), named))  # the null source sorts last


def _hash(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col).cast("string")), 64 - HASH_BITS)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    return written(docs.select(
        F.col(id_col).alias("doc_id"), _source(source_col).alias("source"), size.alias("size"), _hash(id_col, text_col).alias("hash")), "mixing")


def _limits(sized: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """``source, source_size, target, whole, threshold``: one row per source."""
    place = F.row_number().over(Window.orderBy("source")) - 1  # one row per source
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))))
    sizes = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight), "mixing")
    targets = source_targets(sizes, share, most)
    return written(targets.join(_thresholds(sized, targets), "source", "left"), "mixing")


def _copies(most: int) -> Column:
    extra = (F.col("hash") < F.col("threshold")).cast("long")
    return F.coalesce(F.least(F.col("whole") + extra, F.lit(most)), F.lit(0))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words (0 for a null text).  Sources in code-point order, the
    null source last, take ``weights`` in turn.  ``taken`` is ``size`` times the
    copies that the mix holds, ``most`` at the highest.  The choice depends on id
    and text only, so it is the same in every run; rows that repeat both are
    taken together.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    return sized.join(_limits(sized, weights, share, most), "source", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(most)).cast("long").alias("taken"))


def mixed_documents(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    limits = _limits(_sized(docs, id_col, text_col, source_col), weights, share, most).select("source", "whole", "threshold")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _source(source_col).alias("source"), _hash(id_col, text_col).alias("hash"))
    taken = row.join(limits, "source").withColumn("copies", _copies(most)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
