"""Fuzzy matching and clustering against brute-force Python on small invented labels, odd ones included."""

import random

from pyspark.sql import functions as F

from civitally.operators.fuzzy import (
    best_labels_per_reference,
    close_form_pairs,
    nearest_reference,
    similarity_clusters,
)


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def form(s):
    import re
    s = s.lower().replace("&", "and")
    return re.sub(r"[^\w]+|_+", " ", s).strip()


def score(a, b):
    fa, fb = form(a), form(b)
    sa, sb = " ".join(sorted(fa.split(" "))), " ".join(sorted(fb.split(" ")))

    def one(x, y):
        n = max(len(x), len(y))
        return 0.0 if n == 0 else 100.0 * (1.0 - lev(x, y) / n)

    return max(one(fa, fb), one(sa, sb))


def variants(seed, n):
    # Made-up place names with typos, case changes, '&' and reordered words.
    rnd = random.Random(seed)
    words = ["Oak", "Elm", "Ash", "North", "South", "Hill", "Vale", "Moor", "Bridge", "Ford", "Zoë's"]
    out = set()
    for _ in range(n):
        s = " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 5)))
        r = rnd.random()
        if r < 0.3 and len(s) > 2:
            p = rnd.randrange(len(s))
            s = s[:p] + s[p + 1:]
        elif r < 0.5:
            s = s.replace(" and ", " & ") if " and " in s else s.lower()
        elif r < 0.6:
            s = " ".join(reversed(s.split(" ")))
        out.add(s)
    out |= {"", "  ", "Unknown", "&"}
    return sorted(out)


def test_close_pairs_are_exact(spark):
    strs = [form(s) for s in variants(3, 300)]
    strs = sorted(set(s for s in strs if s))
    for t in (90, 80):
        expected = {(a, b) for i, a in enumerate(strs) for b in strs[i + 1:]
                    if 100.0 * (1.0 - lev(a, b) / max(len(a), len(b))) >= t}
        got = {tuple(r) for r in close_form_pairs(spark.createDataFrame([(s,) for s in strs], "f string"), t).collect()}
        assert got == expected


def test_nearest_reference_is_exact(spark):
    refs = [("C1", "Oak and Elm"), ("C2", "North Hill"), ("C3", "South Hill"), ("C4", "Zoë's Fold"), ("C5", "Vale")]
    labels = variants(5, 120)
    ref_df = spark.createDataFrame(refs, "code string, name string")
    got = {r["label"]: (r["code"], round(r["score"], 6))
           for r in nearest_reference(spark.createDataFrame([(s,) for s in labels], "label string"), "label",
                                      ref_df, "code", "name").collect()}
    for s in labels:
        best = min(refs, key=lambda cr: (-score(s, cr[1]), cr[1]))
        assert got[s] == (best[0], round(score(s, best[1]), 6)), s


def test_best_label_per_reference(spark):
    refs = [("C1", "Oak and Elm"), ("C2", "Marsh North"), ("C3", "Marsh South")]
    rows = [("g1", "Oak & Elm"), ("g1", "oak and elm"), ("g1", "Marsh Nrth"), ("g2", "Marsh South"), ("g2", None)]
    df = spark.createDataFrame(rows, "g string, label string")
    got = {(r["g"], r["code"]): (r["label"], r["score"])
           for r in best_labels_per_reference(df, ["g"], "label", spark.createDataFrame(refs, "code string, name string"),
                                              "code", "name", 90).collect()}
    assert got[("g1", "C1")] == ("Oak & Elm", 100.0)
    assert ("g1", "C2") in got and ("g1", "C3") not in got
    assert got[("g2", "C3")] == ("Marsh South", 100.0) and ("g2", "C2") not in got


def test_clusters_match_brute_force(spark):
    labels = variants(11, 150)
    got = {r["label"]: r["cluster"] for r in similarity_clusters(
        spark.createDataFrame([(s,) for s in labels], "label string"), "label", 90).collect()}
    parent = {s: s for s in labels}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(labels):
        for b in labels[i + 1:]:
            if score(a, b) >= 90:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for s in labels:
        comps.setdefault(find(s), []).append(s)
    expected = {s: min(members) for members in comps.values() for s in members}
    assert got == expected


def test_activity_ward_canonical_on_tables(spark, sf001):
    import os

    from civitally.plans import activity

    wards = [(r["ward_code"], r["ward_name"]) for r in
             spark.read.parquet(os.path.join(sf001, "wards.parquet")).collect()]
    got = activity.run_activity_ward_canonical(spark, sf001).collect()
    assert got
    for r in got:
        best = min(wards, key=lambda w: (-score(r["label"], w[1]), w[1]))
        assert (r["ward_code"], round(r["score"], 9)) == (best[0], round(score(r["label"], best[1]), 9)), r


def test_ward_label_matching_on_tables(spark, sf001):
    import os

    from civitally.plans import grants

    wards = [(r["ward_code"], r["ward_name"]) for r in
             spark.read.parquet(os.path.join(sf001, "wards.parquet")).collect()]
    totals = grants.metric_totals(spark.read.parquet(os.path.join(sf001, "grant_sheets.parquet")))
    groups = {}
    for r in grants.ward_rows(totals).collect():
        if r["metric"] is not None:
            groups.setdefault((r["workbook"], r["programme"], r["theme"]), set()).add(r["metric"])
    got = {(r["workbook"], r["programme"], r["theme"], r["ward_code"]): (r["best_label"], r["score"])
           for r in grants.run_ward_label_matching(spark, sf001).collect()}
    assert len(got) == len(groups) * len(wards)
    for key, labels in groups.items():
        for code, name in wards:
            scored = sorted((-score(lab, name), lab) for lab in labels)
            expected = (scored[0][1], -scored[0][0]) if scored and -scored[0][0] >= 90 else (None, None)
            actual = got[(*key, code)]
            assert actual[0] == expected[0] and (actual[1] is None or abs(actual[1] - expected[1]) < 1e-9), (key, code)


def test_near_duplicate_headlines_match_brute_force(spark):
    """Made-up headlines with words changed at random, compared with all pairs."""
    from civitally.plans.press import near_duplicate_clusters

    rng = random.Random(5)
    vocabulary = ["art", "the", "new", "fair", "city", "opens", "poets", "in", "on", "stage", "procession", "waterfront"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 12, 13]))) for _ in range(25)]
    for _ in range(90):
        words = rng.choice(texts).split(" ")
        place = rng.randrange(len(words))
        words[place:place + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(2))
        texts.append(" ".join(words) or "art")
    texts = sorted(set(texts))

    def near(a, b):
        def shortened(t):
            words = t.split(" ")
            return [t] + [" ".join(words[:i] + words[i + 1:]) for i, w in enumerate(words) if 10 * len(w) <= len(t)]
        return any(x == y for x in shortened(a) for y in shortened(b))

    pairs = [(a, b) for a in texts for b in texts if a < b and near(a, b)]
    cluster = {t: t for t in texts}
    for _ in texts:
        for a, b in pairs:
            cluster[a] = cluster[b] = min(cluster[a], cluster[b])
    df = spark.createDataFrame([(i, "feed", "A", t) for i, t in enumerate(texts)],
                               "article_id long, source string, outlet string, news_headline string") \
        .withColumn("news_date", F.lit(None).cast("timestamp_ntz"))
    got = {r["headline_key"]: r["cluster"] for r in near_duplicate_clusters(df).collect()}
    assert got == cluster
    assert 5 < len(set(cluster.values())) < len(texts) - 20


def test_near_duplicate_headlines(spark):
    from civitally.plans.press import near_duplicate_clusters

    # Made-up headlines: case and space variants, a one-letter edit, and unrelated text.
    base = "Riverside festival opens with record crowds at the new waterfront stage"
    rows = [(1, "feed", "A", base), (2, "archive", "B", "  " + base.upper() + " "),
            (3, "feed", "C", base.replace("record", "recod")), (4, "feed", "D", "Council approves budget for library repairs"),
            (5, "feed", "E", None)]
    df = spark.createDataFrame(rows, "article_id long, source string, outlet string, news_headline string") \
        .withColumn("news_date", F.lit(None).cast("timestamp_ntz"))
    got = {r["article_id"]: (r["cluster"], r["cluster_articles"]) for r in near_duplicate_clusters(df).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1][0] == got[2][0] == got[3][0] and got[1][1] == 3
    assert got[4] != got[1] and got[4][1] == 1


def test_headlines_are_split_once_for_all_their_readings(spark):
    from civitally.plans.press import _readings

    df = spark.createDataFrame([("1", "a choir opens the new theatre")], "id string, headline string")
    readings = _readings(df, "headline", 0.1)
    assert readings.count() == 2  # whole, and without 'a'
    assert readings._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_a_label_of_many_groups_is_scored_once(spark):
    groups = spark.range(500).select(F.col("id").alias("g"), F.explode(F.array(F.lit("Ashton"), F.lit("Ashtons East"))).alias("label"))
    wards = spark.createDataFrame([("W1", "Ashton"), ("W2", "Ashton East")], "code string, name string")
    best = best_labels_per_reference(groups, ["g"], "label", wards, "code", "name")
    assert best.groupBy("code", "label").count().orderBy("code").collect() == [("W1", "Ashton", 500), ("W2", "Ashtons East", 500)]
    assert "levenshtein" not in best._jdf.queryExecution().optimizedPlan().toString()  # no longer part of the groups' rows
