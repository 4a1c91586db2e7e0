"""Fuzzy matching of free-text labels against a reference list, and among themselves.

Labels are scored with :func:`civitally.functions.fuzzy.label_score`.  A score of
at least ``t`` allows an edit distance of at most ``(1 - t/100)`` times the longer
length, and one edit changes at most three of a text's three-letter pieces.  So of
two such texts, each has at most three pieces per allowed edit that the other
lacks.  With all pieces ordered by how often they occur, that number plus one of
each text's rarest pieces must have one in common.  Candidates meet on these
alone: none is missed, and common endings bring no texts together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions.fuzzy import label_score, match_form, pair_score, sorted_form
from civitally.operators.rarest import rarest_members
from civitally.session import checkpoint_root


def with_forms(df: DataFrame, label: str, prefix: str) -> DataFrame:
    """Add the normalised form, its word-sorted twin and its length."""
    form = match_form(label)
    return df.withColumns({f"{prefix}form": form}).withColumns(
        {f"{prefix}sorted": sorted_form(f"{prefix}form"), f"{prefix}len": F.length(f"{prefix}form")}
    )


def rarest_pieces(forms: DataFrame, threshold: float) -> DataFrame:
    """Index of distinct texts ``forms(f, ...)``: a row for each of the rarest pieces that a close text must share.

    Repeats of a piece inside a text are numbered and count as different pieces.
    The distinct texts are checkpointed, since they are cut twice and may come from
    far more rows.
    """
    if threshold < 70:
        raise ValueError("below a threshold of 70, close texts may have no piece in common")
    checkpoint_root(forms.sparkSession)
    forms = forms.distinct().checkpoint()
    edits = f"int(floor(floor(length(f) * 100D / {threshold} + 1e-9) * (100 - {threshold}) / 100 + 1e-9))"
    cut = forms.withColumn("_cut", F.expr("transform(sequence(1, length(f) + 2), i -> substring(concat('^^', f, '$$'), i, 3))"))
    numbered = cut.withColumn("_cut", F.sort_array("_cut")).withColumn("_cut", F.expr(
        "transform(_cut, (p, i) -> concat(p, i + 1 - array_position(_cut, p)))"))
    return rarest_members(numbered, "_cut", f"3 * {edits} + 1")


def scored_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """All (left, right) pairs scoring at least ``threshold``, with their score.

    Both sides must carry forms from :func:`with_forms` with prefixes ``l_`` and
    ``r_``.  Each distinct form is compared once, however many rows have it.  A pair
    that is close in its plain and in its word-sorted forms has a row for each.
    """
    def forms(df: DataFrame, prefix: str, on_left: bool) -> DataFrame:
        both = F.explode(F.array(F.struct(F.lit("form").alias("kind"), F.col(f"{prefix}form").alias("f")),
                                 F.struct(F.lit("sorted").alias("kind"), F.col(f"{prefix}sorted").alias("f"))))
        return df.where(F.col(f"{prefix}len") > 0).select(both.alias("_b")).select("_b.*", F.lit(on_left).alias("on_left"))

    index = rarest_pieces(forms(left, "l_", True).unionByName(forms(right, "r_", False)), threshold)
    ours = index.where("on_left").select("kind", "piece", F.col("f").alias("_l"))
    theirs = index.where("not on_left").select("kind", "piece", F.col("f").alias("_r"))
    met = ours.join(theirs, ["kind", "piece"]).select("kind", "_l", "_r").distinct()
    close = met.withColumn("score", pair_score("_l", "_r")).where(F.col("score") >= threshold)

    def rows(kind: str) -> DataFrame:
        own = close.where(F.col("kind") == kind).drop("kind")
        return left.join(own, left[f"l_{kind}"] == own["_l"]).join(right, F.col("_r") == right[f"r_{kind}"]).drop("_l", "_r")

    return rows("form").unionByName(rows("sorted"))


def _best_by(pairs: DataFrame, keys: Sequence[str], tie: str, carry: Sequence[str]) -> DataFrame:
    """Best-scoring pair per key; ties go to the smallest ``tie`` value."""
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col(tie).alias("tie"),
                          *[F.col(c).alias(c) for c in carry]))
    out = pairs.groupBy(*keys).agg(best.alias("_b"))
    return out.select(*keys, (-F.col("_b.neg")).alias("score"), *[F.col(f"_b.{c}").alias(c) for c in carry])


def close_references(labels: DataFrame, label: str, reference: DataFrame, ref_key: str, ref_label: str, threshold: float) -> DataFrame:
    """Each distinct label with the reference rows that it scores at least ``threshold`` against, and the score."""
    checkpoint_root(labels.sparkSession)
    left = with_forms(labels.select(label).where(F.col(label).isNotNull()).distinct().checkpoint(), label, "l_")
    right = with_forms(reference.select(ref_key, ref_label), ref_label, "r_")
    return scored_pairs(left, right, threshold).groupBy(label, ref_key).agg(F.max("score").alias("score")).checkpoint()


def best_labels_per_reference(
    labels: DataFrame,
    group_cols: Sequence[str],
    label: str,
    reference: DataFrame,
    ref_key: str,
    ref_label: str,
    threshold: float = 90.0,
) -> DataFrame:
    """For each group and each reference row, the best label of the group scoring at least ``threshold``.

    Ties go to the smallest label.  Distinct labels are scored once, however many
    groups have them; reference rows with no label at or above the threshold give
    no row.
    """
    close = close_references(labels, label, reference, ref_key, ref_label, threshold)
    return _best_by(labels.select(*group_cols, label).join(close, label), [*group_cols, ref_key], label, [label])


def rows_of_best_labels(
    rows: DataFrame,
    group_cols: Sequence[str],
    label: str,
    reference: DataFrame,
    ref_key: str,
    ref_label: str,
    threshold: float = 90.0,
) -> DataFrame:
    """The rows whose label ``best_labels_per_reference`` picks, each with the reference row that it was picked for.

    Rows of groups with a null are left out.  The rows meet their rivals in one
    shuffle, instead of one for the best labels and another to find their rows.
    """
    close = close_references(rows, label, reference, ref_key, ref_label, threshold)
    rivals = Window.partitionBy(*group_cols, ref_key).orderBy(F.desc("score"), label)
    named = rows.dropna(subset=list(group_cols)).join(close, label)
    return named.withColumn("_place", F.rank().over(rivals)).where("_place = 1").drop("_place", "score")


def nearest_reference(labels: DataFrame, label: str, reference: DataFrame, ref_key: str, ref_label: str) -> DataFrame:
    """For each distinct label, the reference row scoring highest, however low (ties: smallest ``ref_label``).

    Without a cut-off no reference row can be ruled out beforehand.  The
    reference is a short official list, so it reaches every task as one array
    and a label is scored against it inside its own row: no join, and no copy
    of a label per reference row.
    """
    official = with_forms(reference.where(F.col(ref_label).isNotNull()).select(ref_key, ref_label), ref_label, "r_")
    listed = official.agg(F.collect_list(F.struct(ref_key, ref_label, "r_form", "r_sorted"))).scalar()
    scored = F.transform("_listed", lambda r: F.struct(
        (-label_score("l_form", "l_sorted", r["r_form"], r["r_sorted"])).alias("_neg"),
        r[ref_label].alias(ref_label), r[ref_key].alias(ref_key)))
    distinct = with_forms(labels.select(label).where(F.col(label).isNotNull()).distinct(), label, "l_").withColumn("_listed", listed)
    best = distinct.select(label, F.inline(F.slice(F.array_sort(scored), 1, 1)))
    return best.select(label, ref_key, ref_label, (-F.col("_neg")).alias("score"))


# --------------------------------------------------------------------------- similarity self-join

def close_form_pairs(forms: DataFrame, threshold: int = 90, kind: str | None = None) -> DataFrame:
    """Pairs of distinct strings in ``forms(f)`` scoring at least ``threshold`` (score of the strings as given).

    Exact, and no all-pairs product is formed.  With ``kind``, strings are only
    paired within the same value of that column (one join serves several
    families of strings).
    """
    keys = [kind] if kind else []
    index = rarest_pieces(forms.select(*keys, "f").where(F.length("f") > 0), threshold)
    met = index.withColumnRenamed("f", "a").join(index.withColumnRenamed("f", "b"), [*keys, "piece"]).where("a < b").select(*keys, "a", "b").distinct()
    return met.where(pair_score("a", "b") >= threshold)


def similarity_clusters(labels: DataFrame, label: str = "label", threshold: int = 90) -> DataFrame:
    """Clusters of labels linked by a score of at least ``threshold``, closed transitively.

    A link holds when the plain forms or the word-sorted forms are close.
    Labels sharing a plain form are one vertex (the form); forms sharing a
    sorted form are joined to that group's smallest plain form; close plain
    forms and close sorted forms (through their groups) add the remaining
    edges.  Components are named by their smallest label.  A label whose form
    is empty scores 0 with everything and stays alone.
    """
    from civitally.operators.graph import connected_components

    checkpoint_root(labels.sparkSession)
    nodes = with_forms(labels.select(label).where(F.col(label).isNotNull()).distinct(), label, "l_").checkpoint()
    linked = nodes.where(F.col("l_len") > 0)
    both_kinds = linked.select(F.lit("plain").alias("kind"), F.col("l_form").alias("f")).unionByName(
        linked.select(F.lit("sorted").alias("kind"), F.col("l_sorted").alias("f")))
    pairs = close_form_pairs(both_kinds, threshold, kind="kind").checkpoint()
    plain_pairs = pairs.where(F.col("kind") == "plain").select("a", "b")
    sorted_pairs = pairs.where(F.col("kind") == "sorted").select("a", "b")
    groups = linked.groupBy("l_sorted").agg(F.min("l_form").alias("rep"))
    same_sorted = linked.join(groups, "l_sorted").select(F.col("l_form").alias("src"), F.col("rep").alias("dst"))
    rep_a, rep_b = groups.alias("ga"), groups.alias("gb")
    close_sorted = sorted_pairs.join(rep_a, sorted_pairs["a"] == F.col("ga.l_sorted")).join(
        rep_b, sorted_pairs["b"] == F.col("gb.l_sorted")).select(F.col("ga.rep").alias("src"), F.col("gb.rep").alias("dst"))
    edges = plain_pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(same_sorted) \
        .unionByName(close_sorted)
    comp = connected_components(linked.select(F.col("l_form").alias("id")), edges)
    members = linked.join(comp, linked["l_form"] == comp["id"]).select(label, "component")
    named = members.groupBy("component").agg(F.min(label).alias("cluster"))
    clustered = members.join(named, "component").select(label, "cluster")
    alone = nodes.where(F.col("l_len") == 0).select(label, F.col(label).alias("cluster"))
    return clustered.unionByName(alone)
