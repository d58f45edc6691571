"""Quality rules with risk-controlled cutoffs.

Each rule compares one measure of a text with a cutoff. Cutoffs come from fixed
grids. For each stratum (language) the labelled documents, which no other step
uses, tell how many good documents a cutoff rejects; an exact binomial bound,
corrected for all the cutoffs tested, must show that the true share stays under
the limit. So with probability ``1 - error`` no stratum loses more than
``max_rejected`` of its good documents to all the rules together.

Everything is built-in expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.session import staged

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``measure`` (SQL over the counted columns) is above one of ``cutoffs``."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols_per_word", "n_symbols / n_words", (0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0)),
    Rule("repeated_lines", "n_dup_lines / n_lines", (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8)),
    Rule("repeated_words", "n_repeat_words / n_words", (0.05, 0.1, 0.15, 0.2, 0.25)),
    Rule("long_words", "word_chars / n_words", (5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 10.0)),
    Rule("short_words", "-word_chars / n_words", (-4.5, -4.25, -4.0, -3.75, -3.5, -3.0, -2.0)),
)
MAX_REJECTED = 0.05
ERROR = 0.05


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where ``body`` uses it for every element."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def doubled(runs: Column, width: int) -> Column:
        """Hashes of runs of twice ``width`` words, from those of ``width`` words."""
        later = F.slice(runs, width + 1, F.greatest(F.size(runs) - width, F.lit(0)))
        pairs = F.zip_with(runs, later, lambda a, b: F.xxhash64(a, b))
        return F.slice(pairs, 1, F.greatest(F.size(runs) - width, F.lit(0)))

    def windows(h: Column) -> Column:
        return _let(doubled(h, 1), lambda two: _let(doubled(two, 2), lambda four: doubled(four, 4)))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def same(s: Column) -> Column:
            near = lambda x, i: ((F.get(s, i - 1)["x"] == x["x"])
                                 | (F.get(s, i + 1)["x"] == x["x"]))
            at = F.array_sort(F.transform(F.filter(s, lambda x, i: F.coalesce(near(x, i), F.lit(False))
                                                   | F.coalesce(F.get(s, i + 1)["x"] == x["x"], F.lit(False))),
                                          lambda x: x["i"]))
            # Each window covers its words up to the next such window.
            return _let(at, lambda a: F.aggregate(
                F.transform(a, lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(a, k + 1) - p, F.lit(WINDOW_WORDS)))),
                F.lit(0), lambda total, n: total + n))

        return _let(placed, same)

    repeated = _let(_let(hashes, windows),
                    lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, repeated).otherwise(0).cast("long")


def count_features(docs: DataFrame) -> DataFrame:
    """Add the counts that rules use to ``docs(doc_id, stratum, text)``, and drop the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    inner = F.btrim("text", F.lit(SPACE))
    return (docs.withColumn("text", text)
            .withColumn("words", F.when(inner != "", F.split(inner, f"[{SPACE}]+")).otherwise(F.array().cast("array<string>")))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
            .select("doc_id", "stratum",
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeated_words(F.col("words")).alias("n_repeat_words")))


def _log_factorial(n: Column) -> Column:
    """ln(n!), exact for small numbers, else by Stirling's series (under 1e-10 off)."""
    x = n.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most ``k`` of ``n`` trials succeed), never too low, for ``k <= n * p``; else 1.

    Terms are summed from ``k`` down to twenty standard deviations below, where they
    no longer show in a double.
    """
    log_term = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    step = lambda i: i * (1 - p) / ((n - i + 1) * p)
    down = F.sequence(k, F.greatest(k - 100 - (10 * F.sqrt(n)).cast("long"), F.lit(0)), F.lit(-1))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    summed = F.aggregate(down, start, lambda s, i: F.struct((s["term"] * step(i)).alias("term"),
                                                             (s["total"] + s["term"]).alias("total")))
    rest = _let(summed, lambda s: s["total"] + s["term"] / F.greatest(1 - step(k), F.lit(1e-9)))
    return F.when(k < n * p, F.least(F.exp(log_term) * rest * (1 + 1e-9), F.lit(1.0))).otherwise(1.0)


def certified_cutoffs(measured: DataFrame, rules: tuple[Rule, ...] = RULES, max_rejected: float = MAX_REJECTED,
                      error: float = ERROR, weight: float = 5.0) -> DataFrame:
    """One row per stratum with a cutoff per rule (null: none could be certified, or none helps).

    ``measured`` holds the labelled documents: stratum, ``good`` (boolean) and the
    measure of each rule. Among certified cutoffs the one with the highest share
    of bad documents rejected wins, less ``weight`` times that of good ones.
    """
    tested = sum(len(r.cutoffs) for r in rules)
    counts = [F.count_if(F.col("good")).alias("n_good"), F.count_if(~F.col("good")).alias("n_bad")]
    for rule in rules:
        for i, cutoff in enumerate(rule.cutoffs):
            above = F.col(rule.name) > cutoff
            counts += [F.count_if(F.col("good") & above).alias(f"{rule.name}_good_{i}"),
                       F.count_if(~F.col("good") & above).alias(f"{rule.name}_bad_{i}")]
    per_stratum = measured.groupBy("stratum").agg(*counts)
    trials = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(float(c)).alias("cutoff"),
                                F.col(f"{r.name}_good_{i}").alias("good"), F.col(f"{r.name}_bad_{i}").alias("bad"))
                       for r in rules for i, c in enumerate(r.cutoffs)])
    strata = Window.partitionBy(F.lit(0))
    tail = binomial_tail(F.col("good"), F.col("n_good"), max_rejected / len(rules))
    gain = F.col("bad") / F.col("n_bad") - weight * F.col("good") / F.col("n_good")
    return (per_stratum.withColumn("n_strata", F.count("*").over(strata))
            .select("stratum", "n_good", "n_bad", "n_strata", F.explode(trials).alias("t"))
            .select("stratum", "n_good", "n_bad", "n_strata", "t.*")
            .where("n_good > 0 and n_bad > 0")
            .where(tail * tested * F.col("n_strata") <= error)
            .withColumn("gain", gain).where("gain > 0")
            .groupBy("stratum").pivot("rule", [r.name for r in rules])
            .agg(F.max_by("cutoff", F.struct("gain", "cutoff")))
            .withColumnsRenamed({r.name: f"max_{r.name}" for r in rules}))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES,
          max_rejected: float = MAX_REJECTED, error: float = ERROR) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and the stratum column; ``labels`` needs
    ``doc_id`` and ``quality`` (1: good, 0: bad, others ignored). A null text has
    no words. Texts of fewer than 20 words, or with over 30 percent of their words
    in repeated windows, fail without regard to labels. A null stratum is one of
    its own. A stratum with too few labels to certify a cutoff applies none.
    Repeated rows are judged each.
    """
    named = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    counted = staged(count_features(named), "text-counts").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    measured = counted.withColumns({r.name: F.expr(f"if(n_words > 0, {r.measure}, 0)").cast("double") for r in rules})
    quality = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    labelled = (measured.where("not base_failed").join(quality, "doc_id")
                .withColumn("good", F.col("_quality") == 1))
    cutoffs = staged(certified_cutoffs(labelled, rules, max_rejected, error), "cutoffs").withColumnRenamed("stratum", "_stratum")
    failed = F.array_compact(F.array(*[F.when(F.col(r.name) > F.col(f"max_{r.name}"), F.lit(r.name)) for r in rules]))
    return (measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "failed_rules"))
