"""Find personal data in texts: strict formats, and further spans that boosted trees select.

Four kinds have a strict format and are always reported.  Besides them,
generators with high recall propose every long token and number, overlapping
the strict spans and each other.  Gradient-boosted trees judge the proposals
by their format and context.  They learn from what is certain: numbers that
are a valid card, phone number or address, and tokens that a text itself
calls a password or key, against other tokens and numbers.  A threshold
calibrated on proposals kept aside decides which ones are reported as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.session import save_table

# The strict formats.  A match starts where a run of its characters does, or where the match before it ended, and never
# backs off inside a run: that finds the same leftmost matches in time proportional to the text.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals: tokens with a digit, and digits in groups.
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+",
    "number": r"(?<![0-9])[0-9](?:[\x20().-]{0,2}+[0-9]){6,18}+(?![0-9])",
}
# Long words, which serve as examples of tokens that give nothing away.
_LONG_WORD = r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}+"
_NAMED_SECRET = r"(?i)(?:passw(?:or)?d|pwd|token|secret|api[_-]?key|access[_-]?key)[\x22']?\s*[:=]\s*[\x22']?$"
_KEY_FORMAT = r"^AKIA[0-9A-Z]{16}$"
KINDS = [*STRICT, *PROPOSED]
FEATURES = ["length", "digits", "capitals", "small", "signs", "variety", "switches", "luhn", "assigned", "quoted", "plus", "groups"]


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches as structs: kind, number, length of the text since the last match, the match and its context."""
    def build(gaps: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hit, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), hit.alias("hit"),
            F.substring(F.get(gaps, i), -24, 24).alias("before"), F.substring(F.get(gaps, i + 1), 1, 8).alias("after")))

    return F.transform(F.array(F.split(text, pattern, -1)), build)[0]


def digits_of(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the checksum of payment cards holds for a string of digits."""
    backwards = F.reverse(digits)
    doubled = F.translate(backwards, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda acc, i: acc + F.coalesce(
        F.substring(F.when(i % 2 == 0, doubled).otherwise(backwards), i, F.lit(1)).try_cast("int"), F.lit(0)))
    return total % 10 == 0


def is_valid(kind: Column, hit: Column) -> Column:
    """Whether a match of a strict format passes its check."""
    digits = digits_of(hit)
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
    return (F.when(kind == "email", True)
            .when(kind == "ip", hit.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & luhn_valid(F.substring(digits, 1, 19)))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(False))


def candidates(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """All matches in ``text`` with their ``start`` and ``end`` in characters; a row without any has one null match."""
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,hit:string,before:string,after:string>>")
    found = [F.when(F.col("text").contains("@") if kind == "email" else F.col("with_digit"), matches(F.col("text"), kind, p))
             .otherwise(none) for kind, p in patterns.items()]
    hits = save_table(rows.withColumn("with_digit", F.col("text").rlike("[0-9]"))
                      .select("row", "doc_id", F.explode_outer(F.concat(*found)).alias("m")).select("row", "doc_id", "m.*"), "pii")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("hit")).over(so_far)
    return (hits.withColumn("end", end).withColumn("start", F.col("end") - F.length("hit")).drop("i", "gap"))


def with_features(found: DataFrame) -> DataFrame:
    """Numbers that describe the format of a match and what stands around it."""
    hit, n = F.col("hit"), F.greatest(F.length("hit"), F.lit(1))

    def share(characters: str) -> Column:
        return F.length(F.regexp_replace(hit, f"[^{characters}]", "")) / n

    values = {
        "length": F.length(hit), "digits": share("0-9"), "capitals": share("A-Z"), "small": share("a-z"),
        "signs": share("_/+().\\x20-"), "variety": F.size(F.array_distinct(F.split(F.substring(hit, 1, 64), ""))) / F.least(n, F.lit(64)),
        "switches": F.regexp_count(hit, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) / n,
        "luhn": luhn_valid(F.substring(digits_of(hit), 1, 19)), "assigned": F.col("before").rlike("[:=]\\s*[\\x22']?$"),
        "quoted": F.col("after").rlike("^[\\x22']"), "plus": F.col("before").rlike("\\+[0-9 (]*$"),
        "groups": F.regexp_count(hit, F.lit("[0-9]+")),
    }
    return found.withColumns({f: F.coalesce(values[f].cast("double"), F.lit(0.0)) for f in FEATURES})


def _strict_overlap(found: DataFrame) -> DataFrame:
    """Mark each proposal that shares characters with a valid strict span (``covered``)."""
    # Latest end of the strict spans that begin before this one ends: spans are swept in order of their starts and ends.
    strict_end = F.when(F.col("valid"), F.col("end"))
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    strict_start = F.when(F.col("valid"), F.col("start"))
    behind = Window.partitionBy("row").orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)
    return found.withColumn("covered", F.coalesce(F.max(strict_end).over(before) > F.col("start"), F.lit(False))
                            | F.coalesce(F.min(strict_start).over(behind) < F.col("end"), F.lit(False)))


def fit_trees(docs: DataFrame, most: int = 3000, precision: float = 0.97) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees and the threshold from which they are right in ``precision`` of the cases kept aside.

    ``docs`` has ``doc_id`` and ``text``.  At most ``most`` documents with a digit serve, chosen by a hash of their id.
    None if the sample has no certain cases of both sorts, or no threshold is precise enough.
    """
    chosen = (docs.where(F.col("text").rlike("[0-9]") & (F.length("text") < 20_000)).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = docs.join(F.broadcast(chosen), "doc_id").withColumn("row", F.monotonically_increasing_id())
    found = candidates(sample, {**STRICT, **PROPOSED, "secret": _LONG_WORD}).where("kind is not null")
    judged = (_strict_overlap(found.withColumn("valid", is_valid(F.col("kind"), F.col("hit")))).where(F.col("kind").isin(*PROPOSED))
              .withColumn("label", (F.col("covered") | F.col("before").rlike(_NAMED_SECRET) | F.col("hit").rlike(_KEY_FORMAT))
                          .cast("double"))
              .withColumn("aside", F.pmod(F.xxhash64("row", "start"), F.lit(3)) == 0))
    features = save_table(with_features(judged).select("label", "aside", *FEATURES), "pii")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    if assembled.where("not aside").select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1, checkpointInterval=-1).fit(assembled.where("not aside"))
    scored = (trees.transform(assembled.where("aside"))
              .groupBy(F.round(vector_to_array("probability")[1], 2).alias("score"))
              .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect())
    right = n = 0
    threshold = None
    for step in scored:  # at most 101 rows
        right, n = right + step.right, n + step.n
        if right >= precision * n and step.score >= 0.5:
            threshold = step.score - 0.005
    return None if threshold is None else (trees, threshold)


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", most: int = 3000) -> DataFrame:
    """Every document with its ``spans``: kind, start and end (exclusive) in characters, and whether the format is ``strict``.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, found by their format
    alone, then ``secret`` and ``number``, selected by the trees, which never
    overlap the former.  Spans stand in the order of their kind, then start.
    A null text has none.  Each row is judged by itself, so repeated rows get
    equal results.  ``most`` bounds the documents that the trees are fitted on.
    """
    rows = (pick(docs, doc_id, text).toDF("doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("row", F.monotonically_increasing_id()))
    fitted = fit_trees(rows.drop("row"), most)
    found = _strict_overlap(candidates(rows, {**STRICT, **PROPOSED} if fitted else STRICT)
                            .withColumn("valid", is_valid(F.col("kind"), F.col("hit"))))
    if fitted:
        trees, threshold = fitted
        found = (trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found)))
                 .withColumn("chosen", F.col("valid") | (F.col("kind").isin(*PROPOSED) & ~F.col("covered")
                                                         & (vector_to_array("probability")[1] >= threshold))))
    else:
        found = found.withColumn("chosen", F.col("valid"))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct(place.alias("place"), "start", "end", "kind", F.col("valid").alias("strict"))
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                     F.sort_array(F.collect_list(F.when(F.col("chosen"), span))).alias("spans"))
            .select("doc_id", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                      s["end"].alias("end"), s["strict"].alias("strict"))).alias("spans")))
