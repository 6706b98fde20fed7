r"""Finding personal data: mail and network addresses, card and phone numbers.

Generators propose spans, wide ones too, so that proposals overlap.  Strict
checks (digit counts, Luhn's sum) confirm some of them.  Boosted trees learn
from these what confirmed spans look like, by their format and the text around
them alone, so they also know a phone number without its country code or a
mail address written out in words.  For each generator, a threshold set on
held-out proposals decides which of the unconfirmed ones count as well.

All of it is Spark expressions and Spark's own gradient boosting.  A match's
place comes from the lengths of the pieces between the matches.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.landing import land

# Possessive repeats (++, {n,}+) need no stack on long runs.  A run is only
# tried from its first character, or from where the last match ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "address": (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?:@| at | ?[(\[]at[)\]] ?)[a-z0-9-]{1,63}+"
                r"(?:(?:\.| dot | ?[(\[]dot[)\]] ?)[a-z0-9-]{2,63}+){1,9}+"),
    "number": r"(?<![0-9])[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
}
KINDS = [*STRICT, *WIDE]
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
AROUND = 32  # characters looked at on either side
# Words that introduce personal data, in English, German, French and Spanish.
CUES = "mail|phone|tel|fax|call|mobil|contact|kontakt|card|karte|carte|tarjeta|address|adress|addr"
FEATURES = ["length_", "digits", "letters", "marks", "groups", "first_group", "last_group",
            "cue", "after_letter", "before_letter", "after_sign", "kind_no"]
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"


def _matches(text: Column, pattern: str) -> Column:
    """Every match with the length of the piece before it and the text on both sides."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(found, lambda m, i: F.struct(
        i.alias("place"), m.alias("found"), F.length(F.get(pieces, i)).alias("gap"),
        F.right(F.get(pieces, i), F.lit(AROUND)).alias("before"),
        F.left(F.get(pieces, i + 1), F.lit(AROUND)).alias("after")))


def _luhn(digits: Column) -> Column:
    def value(c: Column, i: Column) -> Column:
        n = c.cast("int") * (1 + i % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    each = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(each, F.lit(0), lambda a, n: a + n) % 10 == 0


def proposals(scanned: DataFrame) -> DataFrame:
    """Every generator's spans with their features, and ``label``: 1 where the span is or
    overlaps one that a strict check confirms."""
    def of(kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(F.lit(kind).alias("kind"), m.alias("m")))

    each = F.flatten(F.array(*map(of, KINDS)))
    # One exchange by row serves all windows below; each sorts one document's spans.
    rows = scanned.select("row", F.inline(each)).select("row", "kind", "m.*").repartition("row")
    size = F.length("found")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + size).over(so_far)
    digits = F.regexp_replace("found", "[^0-9]+", "")
    n = F.length(digits)
    strict = (F.when(F.col("kind") == "email", True)
              .when(F.col("kind") == "ip", F.col("found").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
              .when(F.col("kind") == "card", F.when(n.between(13, 19), _luhn(digits)))
              .when(F.col("kind") == "phone", n.between(9, 15)))
    spans = rows.select(
        "row", "kind", "found", "before", "after", (end - size).alias("start"), end.alias("end"),
        F.coalesce(strict, F.lit(False)).alias("confirmed"))

    earlier = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    apart = F.coalesce(F.max("end").over(earlier) <= F.col("start"), F.lit(True))
    here = Window.partitionBy("row").orderBy("start", "end", "kind")
    groups = spans.withColumn("apart", apart.cast("int")).withColumn(
        "cluster", F.sum("apart").over(here))
    label = F.max(F.col("confirmed").cast("int")).over(Window.partitionBy("row", "cluster"))

    runs = F.regexp_extract_all("found", F.lit("[0-9]+|[A-Za-z]+"), F.lit(0))
    features = {
        "length_": size, "digits": n,
        "letters": F.length(F.regexp_replace("found", "[^A-Za-z]+", "")),
        "marks": F.length(F.regexp_replace("found", "[A-Za-z0-9]+", "")),
        "groups": F.size(runs), "first_group": F.length(F.get(runs, 0)),
        "last_group": F.length(F.element_at(runs, -1)),
        "cue": F.lower("before").rlike(CUES).cast("int"),
        "after_letter": F.col("before").rlike(r"[A-Za-z0-9]$").cast("int"),
        "before_letter": F.col("after").rlike(r"^[A-Za-z0-9]").cast("int"),
        "after_sign": F.col("before").rlike(r"[$€£#=.,/_-] ?$").cast("int"),
        "kind_no": F.array_position(F.lit(KINDS), F.col("kind")),
    }
    return groups.select(
        "row", "kind", "start", "end", "confirmed", "cluster", label.alias("label"),
        *(F.coalesce(c, F.lit(0)).cast("double").alias(name) for name, c in features.items()))


def _scored(spans: DataFrame, model: GBTClassificationModel) -> DataFrame:
    rows = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spans))
    return rows.withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def fit(spans: DataFrame, precision: float = 0.9,
        trees: int = 12) -> tuple[GBTClassificationModel, DataFrame] | None:
    """Boosted trees from three quarters of all proposals, and (kind, threshold) from the
    rest; None unless there are both confirmed and other proposals to learn from.

    A threshold is the lowest score from which on at least ``precision`` of the
    held-out proposals of a kind are confirmed ones.
    """
    fold = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(4))
    # Proposals that look alike are one row that weighs as much as all of them.
    alike = land(spans.groupBy((fold == 0).alias("held_out"), "kind", "label", *FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("weight")), "proposals")
    learnt = alike.filter("not held_out")
    if learnt.select("label").distinct().count() < 2:
        return None
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learnt)
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=trees, maxDepth=3,
                          stepSize=0.3, seed=1).fit(assembled)
    # Few trees give few different scores.
    scores = _scored(alike.filter("held_out"), model).groupBy("kind", "score").agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    best = Window.partitionBy("kind").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, 0)
    thresholds = scores.withColumn("share", F.sum("right").over(best) / F.sum("n").over(best)).filter(
        F.col("share") >= precision).groupBy("kind").agg(F.min("score").alias("threshold"))
    return model, thresholds


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` holds (kind, start, end, score) in code points, the end exclusive,
    by kind as in ``KINDS`` and then by start.  Confirmed spans always stay, with
    score 1.  Of other proposals that overlap, the best one counts if no confirmed
    span overlaps them and it reaches its kind's threshold.  NULL and empty texts
    have none; repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    told = {k: "@| at |[(\\[]at[)\\]]" if k in ("email", "address") else "[0-9]" for k in KINDS}
    scanned = land(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        *(F.when(text.rlike("(?i)" + told[k]), _matches(text, p)).otherwise(F.array()).alias(k)
          for k, p in (STRICT | WIDE).items())), "scanned")
    spans = land(proposals(scanned), "spans")
    chosen = spans.filter("confirmed").withColumn("score", F.lit(1.0))
    learnt = fit(spans, precision)
    if learnt is not None:
        model, thresholds = learnt
        # At most one threshold for each generator.
        likely = _scored(spans.filter("label = 0"), model).join(
            F.broadcast(thresholds), "kind").filter("score >= threshold").drop("threshold")
        first = Window.partitionBy("row", "cluster").orderBy(F.desc("score"), "start", "end", "kind")
        chosen = chosen.unionByName(likely.withColumn("n", F.row_number().over(first)).filter(
            "n = 1").drop("n"))
    span = F.struct(F.col("kind_no"), "start", "end", "kind", "score")
    listed = F.transform(F.sort_array(F.collect_list(span)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["score"].alias("score")))
    found = chosen.groupBy("row").agg(listed.alias("spans"))
    return scanned.select("doc_id", "row").join(found, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
