"""Customers seen across vendors, stores and interests.

Emails are compared without case and outer white space unless a function says
otherwise. Every join and grouping is by email or by match row, so a store that
holds a large part of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audora.functions import json as J
from audora.functions import text as T
from audora.functions.numbers import pct
from audora.operators.interests import HIGH_SCORE, MODERATE_SCORE
from audora.operators.payload import VENDOR_A_PREFIX, with_attributes, with_leaf_nodes, with_parsed
from audora.operators.reconcile import tagged_rows
from audora.operators.scopes import join_scopes, scoped_agg

#: Text fields of a unified customer; income and age are numbers.
UNIFIED_TEXT = ["gender", "state", "city", "education", "name", "income_band"]
UNIFIED = ["gender", "state", "city", "education", "income", "name", "age", "income_band"]


def unify(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per email of either vendor's profiles, with the best known value of each field.

    Vendor A's value wins over vendor B's; within a vendor the row loaded last
    does, then the largest ``record_id``. Null and blank values never win, so
    fields may come from different rows.
    """
    keys = ["email", "store_id", "created_at", "record_id", T.normalize_gender(F.col("gender")).alias("gender"), "city"]
    rows = a.select(F.lit(True).alias("is_a"), *keys, "state", "education", "income").unionByName(
        b.select(F.lit(False).alias("is_a"), *keys, F.col("state_compare").alias("state"), "name", "age", F.col("income").alias("income_band")),
        allowMissingColumns=True,
    )
    rows = rows.withColumn("email", T.email_for_tagging(F.col("email"))).filter(F.col("email").isNotNull())
    order = F.struct("is_a", "created_at", "record_id")

    def best(name: str) -> Column:
        known = T.has_text(F.col(name)) if name in UNIFIED_TEXT else F.col(name).isNotNull()
        return F.max_by(name, F.when(known, order)).alias(name)

    return rows.groupBy("email").agg(
        *[best(name) for name in UNIFIED],
        F.bool_or("is_a").alias("in_a"),
        F.bool_or(~F.col("is_a")).alias("in_b"),
        F.array_sort(F.collect_set("store_id")).alias("store_ids"),
    )


def field_agreement(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per store and field, the emails both vendors matched and on how many they give a common value.

    ``a`` and ``b`` hold ``store_id, email, gender, state, city``. Emails keep their
    case here; values are compared without case and outer white space.
    """
    names = ["gender", "state", "city"]
    fields = F.array(*[F.struct(F.lit(n).alias("field"), T.stripped_or_null(F.lower(F.col(n))).alias("value")) for n in names])
    rows = tagged_rows(a, b, ["store_id", "email", *names])
    long = rows.select("vendor", "store_id", T.email_for_comparison(F.col("email")).alias("email"), F.inline(fields))
    values = long.filter(F.col("email").isNotNull()).groupBy("store_id", "field", "email", "value").agg(
        F.bool_or(F.col("vendor") == "A").alias("in_a"), F.bool_or(F.col("vendor") == "B").alias("in_b")
    )
    known, in_a, in_b = F.col("value").isNotNull(), F.col("in_a"), F.col("in_b")
    emails = values.groupBy("store_id", "field", "email").agg(
        (F.bool_or(in_a) & F.bool_or(in_b)).alias("shared"),
        (F.bool_or(in_a & known) & F.bool_or(in_b & known)).alias("both_known"),
        F.bool_or(in_a & in_b & known).alias("agrees"),
    )
    counts = emails.filter("shared").groupBy("store_id", "field").agg(
        F.count(F.lit(1)).alias("shared_emails"), F.count_if("both_known").alias("both_known"), F.count_if("agrees").alias("agreeing")
    )
    return counts.select("store_id", "field", "shared_emails", "both_known", "agreeing", pct(F.col("agreeing"), F.col("shared_emails")).alias("agreement_pct"))


def described_emails(matches: DataFrame, vendor: str) -> DataFrame:
    """``email, described`` of every matched email: whether any of its answers holds a value."""
    rows = matches.select(T.email_for_tagging(F.col("email")).alias("email"), "payload").filter(F.col("email").isNotNull())
    if vendor == "A":
        nodes = with_leaf_nodes(with_attributes(rows, flat=True), "attrs", VENDOR_A_PREFIX)
    else:
        answer = lambda path: path.startswith("fullcontact.")
        nodes = with_leaf_nodes(with_parsed(rows, "B", flat=True), "doc", "", keep_leaf=answer)
    holds_value = F.exists("_nodes", lambda n: J.leaf_text(n["node"]).isNotNull())
    return nodes.groupBy("email").agg(F.coalesce(F.bool_or(holds_value), F.lit(False)).alias("described"))


def match_rates(roster: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Per scope, the roster's customers that each vendor describes, alone and together.

    ``roster`` holds cleaned ``email, store_id``; ``a`` and ``b`` come from
    :func:`described_emails`. A customer of two stores counts in both.
    """
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("store_id")),
        F.struct(F.lit("store").alias("scope"), F.col("store_id").alias("store_id")),
    )
    customers = roster.filter(F.col("email").isNotNull()).select("email", F.inline(scopes))
    customers = customers.filter((F.col("scope") == "all") | F.col("store_id").isNotNull()).distinct()
    flags = a.select("email", F.col("described").alias("a")).join(b.select("email", F.col("described").alias("b")), "email", "full")
    in_a, in_b = F.coalesce("a", F.lit(False)), F.coalesce("b", F.lit(False))
    counts = customers.join(flags, "email", "left").groupBy("scope", "store_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(in_a).alias("a_matched"),
        F.count_if(in_b).alias("b_matched"),
        F.count_if(in_a & in_b).alias("both_matched"),
        F.count_if(~in_a & ~in_b).alias("neither"),
    )
    n = F.col("customers")
    return counts.select(
        "*", pct(F.col("a_matched"), n).alias("a_pct"), pct(F.col("b_matched"), n).alias("b_pct"), pct(n - F.col("neither"), n).alias("either_pct")
    )


def intensity_segments(scores: DataFrame) -> DataFrame:
    """Per store and email, its interests by strength; ``scores`` carry the ``email`` of their match row."""
    rows = scores.withColumn("email", T.email_for_tagging(F.col("email"))).filter(F.col("email").isNotNull())
    best = rows.groupBy("store_id", "email", "interest").agg(F.max("score").alias("score"))
    s = F.col("score")
    labels = lambda where, name: F.array_sort(F.collect_list(F.when(where, F.col("interest")))).alias(name)
    return best.groupBy("store_id", "email").agg(
        labels(s >= HIGH_SCORE, "high"), labels((s >= MODERATE_SCORE) & (s < HIGH_SCORE), "moderate"), labels(s < MODERATE_SCORE, "low")
    )


def related_interests(scores: DataFrame, rows: DataFrame) -> DataFrame:
    """Per scope, pairs of interests that the same match rows score high, with their lift.

    A match row names few interests, so its pairs are few; they are counted per
    task before any shuffle. A pair of an interest with itself carries that
    interest's own count. ``rows`` holds the match rows per scope.
    """
    keen = scores.filter(F.col("score") >= HIGH_SCORE).groupBy("record_id", "store_id").agg(F.collect_set("interest").alias("keen"))
    firsts = keen.select("store_id", "keen", F.explode("keen").alias("interest_a"))
    pairs = firsts.select("store_id", "interest_a", F.explode("keen").alias("interest_b")).filter("interest_a <= interest_b")
    counts = scoped_agg(pairs, ["interest_a", "interest_b"], [F.count(F.lit(1)).alias("both_users")])
    own = F.max(F.when(F.col("interest_a") == F.col("interest_b"), F.col("both_users")))
    for side in ("a", "b"):
        counts = counts.withColumn(f"{side}_users", own.over(Window.partitionBy("scope", "store_id", f"interest_{side}")))
    found = join_scopes(counts.filter("interest_a < interest_b"), rows)
    lift = F.col("both_users") * F.col("rows") / (F.col("a_users").cast("double") * F.col("b_users"))
    return found.select("scope", "store_id", "interest_a", "interest_b", "a_users", "b_users", "both_users", lift.alias("lift"))


def lookalikes(people: DataFrame, interest: str | None, features: int = 1 << 18) -> DataFrame:
    """How much each match row's other interests resemble those of rows with a high score for ``interest``.

    ``people`` holds ``record_id`` and ``scores``, an array of ``interest, score``.
    Rows whose own score is unknown are candidates; a fifth of the others is held
    out and the rest trains a logistic regression on the presence and the whole score of
    every other interest, hashed to ``features`` sparse features. Without both high and
    lower scores to learn from, every likeness is 0.5.
    """
    score_of = lambda label: F.array_max(F.filter("scores", lambda s: s["interest"] == label)["score"])
    high = score_of(F.lit(interest).cast("string")) >= HIGH_SCORE
    role = F.when(F.col("high").isNull(), "candidate").when(F.col("record_id") % 5 == 0, "held_out").otherwise("train")
    rows = people.withColumn("high", high).withColumn("role", role)
    train = rows.filter("role = 'train'")
    seen = train.agg(F.bool_or("high"), F.bool_and("high")).first()
    if not seen[0] or seen[1]:
        return rows.select("record_id", "role", "high", F.lit(0.5).alias("likeness"))
    others = F.filter("scores", lambda s: s["interest"] != interest)
    words = F.concat(F.transform(others, lambda s: s["interest"]), F.transform(others, lambda s: F.concat_ws("=", s["interest"], F.floor(s["score"]).cast("string"))))
    rows = HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="features").transform(rows.withColumn("words", words))
    rows = rows.withColumn("label", F.col("high").cast("double"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(rows.filter("role = 'train'").select("features", "label"))
    return model.transform(rows).select("record_id", "role", "high", vector_to_array("probability")[1].alias("likeness"))
