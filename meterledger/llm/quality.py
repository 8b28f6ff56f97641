"""Quality rules with cutoffs that keep good documents, at a stated risk.

Each rule scores a document by one surface feature and rejects high scores.
Cutoffs are learned per stratum (by default the language) from labelled
documents.  Of n good ones, a cutoff may reject at most k, the largest number
for which

    P(Binomial(n, risk) <= k)  <=  error / (rules * strata).

If the true share of good documents beyond the cutoff exceeded ``risk``, so few
rejections would be that unlikely.  With the correction for testing every rule
in every stratum, all cutoffs together hold with probability 1 - ``error``, and
a stratum loses at most rules * risk of its good documents.

Strata with too few labels for any cutoff are pooled, with the next larger ones
where their labels together do not suffice either.  They share their cutoffs,
and the bound holds for the pool as a whole, not for each stratum in it.  There
are no cutoffs where all labels together are too few, and none for a stratum
without labels: nothing is known of its good documents.

A cutoff is then relaxed to just below the next labelled bad document, and
dropped where it would not reject bad documents more often than good ones.
Neither step can add rejections.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.llm.rows import without_rows
from meterledger.llm.words import WHITE_SPACE, split_words, window_hashes
from meterledger.sources.sinks import checkpoint_root

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Scores on integer grids, high for documents to reject.  The grids keep the
# number of distinct scores, and so the tables of cutoffs, small.
RULES = {
    "symbols": "ceil(1000 * n_symbols / greatest(word_chars, 1))",
    "repeated_lines": "ceil(1000 * n_dup_lines / greatest(n_lines, 1))",
    "repeated_words": "ceil(1000 * n_repeat_words / greatest(n_words, 1))",
    "long_words": "least(ceil(20 * word_chars / greatest(n_words, 1)), 2000)",
    "short_words": "ceil(1000 * n_words / greatest(word_chars, 1))",
}


def measure(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the surface features of each whole text, all 0 for a null text.

    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds more than once; ``n_dup_lines`` the lines equal to an earlier one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = documents.withColumns({"q_words": split_words(text, WHITE_SPACE), "q_lines": lines})
    hashed = listed.withColumn("q_hashes", F.expr("transform(q_words, w -> xxhash64(w))"))
    windows = hashed.withColumn("q_windows", F.expr(window_hashes("q_hashes", 3)))
    # Equal windows are neighbours once sorted; sort only texts that have some.
    ranked = windows.withColumn("q_ranked", F.expr(
        "IF(size(array_distinct(q_windows)) < size(q_windows), "
        "sort_array(transform(q_windows, (h, i) -> struct(h, i))), NULL)"))
    repeated = ranked.withColumn("q_repeated", F.expr(
        "filter(q_ranked, (w, j) -> w.h = get(q_ranked, j - 1).h OR w.h = get(q_ranked, j + 1).h)"))
    return repeated.select(
        *documents.columns,
        F.size("q_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("q_words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("q_lines").cast("long").alias("n_lines"),
        (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("coalesce(size(array_distinct(flatten(transform(q_repeated, w -> array(w.i, w.i + 1, w.i + 2))))), 0)")
        .cast("long").alias("n_repeat_words"))


def base_failed() -> str:
    """SQL for the fixed rules: too few words, or too many of them repeated."""
    return f"(n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words)"


def allowed_rejections(n: str, risk: float, level: str) -> str:
    """SQL for the largest k with P(Binomial(n, risk) <= k) <= level; -1 where there is none."""
    return f"""aggregate(sequence(0, CAST({n} * {risk}D AS INT) + 1),
        struct({n} * ln(1 - {risk}D) AS log_p, 0D AS sum, -1 AS best),
        (s, k) -> struct(
            s.log_p + ln(greatest({n} - k, 1) / (k + 1D)) + ln({risk}D / (1 - {risk}D)) AS log_p,
            s.sum + exp(s.log_p) AS sum,
            IF(s.sum + exp(s.log_p) <= {level}, k, s.best) AS best),
        s -> s.best)"""


def strata_apart(sizes: DataFrame, risk: float, error: float) -> tuple[list[str], float]:
    """The strata with cutoffs of their own, and the level at which each cutoff is tested.

    ``sizes`` has the number ``n`` of good labels of each ``stratum``.  As many
    strata stay apart as leave enough labels for a cutoff in each of them and
    in the pool of all others.
    """
    def level(groups: int) -> float:
        return error / (len(RULES) * groups)

    def needed(groups: int) -> float:
        return math.log(level(groups)) / math.log1p(-risk)

    strata, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    large = sizes.where(F.col("n") >= needed(1)).orderBy(F.desc("n"), "stratum").collect()
    pooled = total - sum(r.n for r in large)
    while large:
        groups = len(large) + (len(large) < strata)
        if large[-1].n >= needed(groups) and (len(large) == strata or pooled >= needed(groups)):
            return [r.stratum for r in large], level(groups)
        pooled += large.pop().n
    return [], level(1)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.002, error: float = 0.05,
                  id_col: str = "id") -> DataFrame:
    """Cutoffs per ``stratum`` and ``rule`` from labelled documents.

    ``measured`` has an id, a ``stratum`` and the features; ``labels`` has
    ``doc_id`` and ``quality`` (1 for good).  Null and contradictory labels are
    left out, as are documents that the fixed rules reject anyway.
    """
    clear = (labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other").drop("other"))
    scores = ", ".join(f"struct('{name}' AS rule, CAST({score} AS BIGINT) AS score)" for name, score in RULES.items())
    counts = (measured.where(f"NOT {base_failed()}").join(clear, F.col(id_col) == F.col("labelled"))
              .select("stratum", "quality", F.expr(f"inline(array({scores}))"))
              .groupBy("stratum", "rule", "score")
              .agg(F.count_if(F.expr("quality = 1")).alias("good"), F.count_if(F.expr("quality = 0")).alias("bad")).checkpoint())
    apart, level = strata_apart(counts.where(F.col("rule") == next(iter(RULES))).groupBy("stratum").agg(F.sum("good").alias("n")),
                                risk, error)
    part = F.when(F.col("stratum").isin(apart), F.concat(F.lit("stratum "), "stratum")).otherwise("pool").alias("part")
    group = Window.partitionBy("part", "rule")
    above = group.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (counts.groupBy(part, "rule", "score").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
              .withColumns({"all_good": F.sum("good").over(group), "all_bad": F.sum("bad").over(group),
                            "good_above": F.coalesce(F.sum("good").over(above), F.lit(0)),
                            "bad_above": F.coalesce(F.sum("bad").over(above), F.lit(0))}))
    budget = (levels.groupBy("part", "rule").agg(F.max("all_good").alias("n"))
              .select("part", "rule", F.expr(allowed_rejections("n", risk, f"{level!r}D")).alias("allowed")))
    strictest = (levels.join(budget, ["part", "rule"]).where("good_above <= allowed")
                 .groupBy("part", "rule").agg(F.min("score").alias("strictest")))
    return (levels.join(strictest, ["part", "rule"]).where("score > strictest AND bad > 0")
            .groupBy("part", "rule")
            .agg((F.min("score") - 1).alias("cutoff"),
                 F.min_by(F.struct((F.col("good_above") + F.col("good")).alias("good"),
                                   (F.col("bad_above") + F.col("bad")).alias("bad"), "all_good", "all_bad"), "score").alias("at"))
            .where("at.bad * at.all_good > at.good * at.all_bad")
            .join(counts.select("stratum", part).distinct(), "part").select("stratum", "rule", "cutoff"))


def judge(documents: DataFrame, labels: DataFrame, risk: float = 0.002, error: float = 0.05,
          id_col: str = "doc_id", stratum_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Features and verdict of every document.

    Returns a row for each row of ``documents``: ``id``, ``text_hash``, the
    features of ``measure``, ``base_failed``, ``failed_rules`` (names) and
    ``kept``.  A null stratum is a stratum of its own.
    """
    checkpoint_root(documents.sparkSession)
    measured = measure(documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), F.col(text_col).alias("text"))
    ).drop("text").checkpoint()
    cutoffs = (learn_cutoffs(measured, labels, risk, error).groupBy(F.col("stratum").alias("of_stratum"))
               .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    failed = ", ".join(f"IF({score} > cutoffs['{name}'], '{name}', NULL)" for name, score in RULES.items())
    return (measured.join(cutoffs, F.col("stratum") == F.col("of_stratum"), "left")
            .withColumns({"base_failed": F.expr(base_failed()), "failed_rules": F.expr(f"array_compact(array({failed}))")})
            .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
            .drop("of_stratum", "cutoffs"))


def drop_rejected(documents: DataFrame, labels: DataFrame, risk: float = 0.002, error: float = 0.05,
                  id_col: str = "doc_id", stratum_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``documents`` without those that a rule rejects."""
    # Rows that repeat id and text differ in stratum at most; the strictest verdict holds for all of them.
    verdicts = judge(documents, labels, risk, error, id_col, stratum_col, text_col)
    return without_rows(documents, verdicts.where("NOT kept"), id_col, text_col)
