"""Quality rules on text statistics, with robust multivariate outlier rejection.

Counts taken from each text feed two kinds of rule. Base rules reject texts that are too short or
repeat themselves. Among the others, a text is judged by how far its statistics lie from those of
texts in the same language and source, taken together: a vector of transformed statistics is
rejected by its Mahalanobis distance. Centre and covariance come from the half of a group's vectors
whose covariance has the smallest determinant (minimum covariance determinant), so that junk in a
group cannot hide itself by shifting what counts as normal.

The half is found by concentration steps over all rows: estimate, measure distances, keep the
nearest half, estimate again. Everything is built-in column expressions; each step is one pass over
narrow rows of numbers, and what moves between tasks is one partial result per group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spcflow.config import BROADCAST_MAX_ROWS
from spcflow.operators.joins import bounded_broadcast
from spcflow.session import stage

WORD_GAPS = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window; a window found twice in a text marks all its words as repeated.
REPEAT_WINDOW = 8
#: Base rules: fewest words, and highest percentage of repeated words.
LEAST_WORDS, MOST_REPEATED = 20, 30

#: Smallest standard deviation that a statistic counts with. It keeps statistics that are zero in
#: nearly every text from rejecting each text that has any.
STATISTICS_FLOOR = {"length": 0.5, "word_length": 0.06, "variety": 0.06, "symbols": 0.5,
                    "repeated": 0.1, "line_copies": 0.1}
#: Groups below this size are judged with the rest of their language, or of all documents.
LEAST_GROUP = 200
CONCENTRATION_STEPS = 4
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Chi-squared quantiles for six statistics: the median, and the cutoff exceeded by one in a
#: billion normal vectors. Statistics of texts have longer tails than normal ones.
CHI2_MEDIAN, CHI2_CUTOFF = 5.3481, 53.33


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``REPEAT_WINDOW`` words that occur more than once in the
    array ``words``. Windows are compared by 64-bit hashes."""
    size = REPEAT_WINDOW

    def covered(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda w, i: (
            F.coalesce(F.get(ranked, i + 1)["gram"] == w["gram"], F.lit(False))
            | F.coalesce(F.get(ranked, i - 1)["gram"] == w["gram"], F.lit(False))))
        # Each window adds the words that the previous repeated window did not cover.
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda w: w["place"])),
            F.struct(F.lit(-size).alias("last"), F.lit(0).cast("long").alias("words")),
            lambda seen, place: F.struct(
                place.alias("last"),
                (seen["words"] + F.least(F.lit(size), place - seen["last"])).alias("words")),
            lambda seen: seen["words"])

    def count(text: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(1), F.size(text) - size + 1),
                            lambda start: F.xxhash64(F.slice(text, start, size)))
        return F.when(F.size(text) > size, _let(grams, lambda g: F.when(
            F.size(F.array_distinct(g)) < F.size(g),
            _let(F.array_sort(F.transform(g, lambda gram, place: F.struct(
                gram.alias("gram"), place.alias("place")))), covered)).otherwise(0))).otherwise(0)

    return _let(words, count).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_words``, ``n_distinct`` (different words), ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words``. Null and empty texts have zeros."""
    body = F.coalesce(F.col(text), F.lit(""))

    def without(characters: str) -> Column:
        return F.length(F.translate(body, characters, "")).cast("long")

    words = F.filter(F.split(body, WORD_GAPS), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = F.struct(
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                       F.size(F.array_distinct(w)).alias("distinct"),
                                       repeated_words(w).alias("repeated"))).alias("words"),
        _let(lines, lambda each: F.size(each) - F.size(F.array_distinct(each))).alias("copies"),
        without(BLANKS).alias("word_chars"),
        (F.length(body) - without(SYMBOLS)).alias("n_symbols"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    # A generator's output is never computed twice by what reads it.
    return docs.select(*others, F.inline(F.array(F.struct(counts.alias("_counts"))))).select(
        *others, F.col("_counts.words.n").alias("n_words"),
        F.col("_counts.words.distinct").alias("n_distinct"), "_counts.word_chars",
        "_counts.n_symbols", F.col("_counts.copies").cast("long").alias("n_dup_lines"),
        F.col("_counts.words.repeated").alias("n_repeat_words"))


def _vector() -> dict[str, Column]:
    """The transformed statistics: logarithms where texts differ by factors, shares elsewhere."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"length": F.log1p("n_words"),
            "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
            "variety": F.log(F.greatest(F.col("n_distinct"), F.lit(1)) / words),
            "symbols": F.log1p(1000 * F.col("n_symbols") / (F.col("word_chars") + 1)),
            "repeated": F.col("n_repeat_words") / words,
            "line_copies": F.col("n_dup_lines") / (F.col("n_dup_lines") + F.log1p("n_words") + 1)}


def _pools(vectors: DataFrame) -> DataFrame:
    """The group in which each language and source is judged: its own if large enough, else the
    small ones of its language together, else those of all languages."""
    counts = vectors.groupBy("_lang", "_source").agg(F.count("*").alias("_n"))
    small = F.when(F.col("_n") < LEAST_GROUP, F.col("_n"))
    of_language = F.sum(small).over(Window.partitionBy("_lang"))
    return counts.select(
        "_lang", "_source",
        F.when(F.col("_n") >= LEAST_GROUP, F.to_json(F.array("_lang", "_source")))
        .when(of_language >= LEAST_GROUP, F.to_json(F.array("_lang"))).otherwise("[]")
        .alias("_pool"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Per pool: the mean vector and the Cholesky factor of the covariance of ``rows``, with each
    statistic's floor added to its variance."""
    names = list(STATISTICS_FLOOR)
    moments = rows.groupBy("_pool").agg(
        F.count("*").alias("_rows"), *(F.avg(a).alias(f"mean_{a}") for a in names),
        *(F.covar_pop(a, b).alias(f"cov_{a}_{b}")
          for i, a in enumerate(names) for b in names[:i + 1]))
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"cov_{a}_{b}")
            for c in names[:j]:
                rest = rest - F.col(f"root_{a}_{c}") * F.col(f"root_{b}_{c}")
            if a == b:
                rest = F.sqrt(F.greatest(rest, F.lit(0.0)) + STATISTICS_FLOOR[a] ** 2)
            else:
                rest = rest / F.col(f"root_{b}_{b}")
            moments = moments.withColumn(f"root_{a}_{b}", rest)
    return moments.drop(*(c for c in moments.columns if c.startswith("cov_")))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``_distance``, the squared Mahalanobis distance to their pool's estimate, by
    forward substitution through the Cholesky factor."""
    measured = rows.join(bounded_broadcast(estimates, BROADCAST_MAX_ROWS), "_pool")
    names = list(STATISTICS_FLOOR)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"root_{a}_{b}") * F.col(f"_part_{b}")
        measured = measured.withColumn(f"_part_{a}", rest / F.col(f"root_{a}_{a}"))
    distance = sum((F.col(f"_part_{a}") ** 2 for a in names), F.lit(0.0))
    return measured.select(*rows.columns, distance.alias("_distance"))


def _nearest_half(measured: DataFrame) -> DataFrame:
    """The half of each pool's rows with the smallest ``_distance``."""
    middle = stage(measured.groupBy("_pool").agg(
        F.percentile_approx("_distance", 0.5, 10_000).alias("_middle")), "middle")
    return measured.join(bounded_broadcast(middle, BROADCAST_MAX_ROWS), "_pool").where(
        F.col("_distance") <= F.col("_middle"))


def _first_distance(vectors: DataFrame) -> DataFrame:
    """``vectors`` with a first ``_distance`` from their pool's medians, in units of its
    interquartile ranges, one statistic at a time."""
    names = list(STATISTICS_FLOOR)
    quartiles = stage(vectors.groupBy("_pool").agg(
        *(F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q_{a}") for a in names)),
        "quartiles")
    near = vectors.join(bounded_broadcast(quartiles, BROADCAST_MAX_ROWS), "_pool")
    return near.select(*vectors.columns, sum(
        (((F.col(a) - F.col(f"q_{a}")[1])
          / (F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0] + STATISTICS_FLOOR[a])) ** 2
         for a in names), F.lit(0.0)).alias("_distance"))


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                source: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``key``, the statistics of ``text_statistics``,
    ``base_failed`` (under ``LEAST_WORDS`` words or over ``MOST_REPEATED`` percent of them
    repeated), ``distance`` (squared, scaled so that a group's median is that of a normal sample;
    null where ``base_failed``) and ``kept``.

    Null ``lang`` and ``source`` count as empty. Equal texts of one group get equal verdicts, however
    often they are repeated. When fewer than ``LEAST_GROUP`` documents are left over for the last
    group, it is still judged, with the floors keeping small samples from being strict.
    """
    names = list(STATISTICS_FLOOR)
    plain = docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"),
                        F.coalesce(F.col(f"`{lang}`"), F.lit("")).alias("_lang"),
                        F.coalesce(F.col(f"`{source}`"), F.lit("")).alias("_source"))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    facts = stage(text_statistics(plain, "_text").withColumn("base_failed", failed)
                  .withColumns(_vector()), "text_statistics")
    pools = stage(_pools(facts.where(~F.col("base_failed"))), "pools")
    passing = facts.where(~F.col("base_failed")).join(
        bounded_broadcast(pools, BROADCAST_MAX_ROWS), ["_lang", "_source"])
    vectors = passing.select("_pool", *names)
    measured = _first_distance(vectors)
    for _ in range(CONCENTRATION_STEPS):
        estimates = stage(_estimate(_nearest_half(measured)), "estimates")
        measured = _with_distance(vectors, estimates)
    # The nearest half spreads less than the whole group, so distances are scaled by their median.
    # It may only lower them: where the floors make it small, no text is the odder for that.
    scales = stage(measured.groupBy("_pool").agg(F.least(F.lit(1.0), CHI2_MEDIAN / F.percentile_approx(
        "_distance", 0.5, 10_000)).alias("_scale")), "scales")
    judged = _with_distance(passing, estimates).join(
        bounded_broadcast(scales, BROADCAST_MAX_ROWS), "_pool").withColumn(
        "distance", F.col("_distance") * F.col("_scale"))
    rest = facts.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    out = [F.col("_key").alias(key), *(F.col(c) for c in COUNTS), F.col("base_failed"),
           F.col("distance"), F.coalesce(F.col("distance") <= CHI2_CUTOFF, F.lit(False)).alias("kept")]
    return judged.select(*out).unionByName(rest.select(*out))
