"""Quality rules whose cutoffs come with a bound on how many good documents they reject.

Fixed rules reject texts of fewer than 20 words and texts that mostly repeat themselves.  For
the others, each document gets its ``junk`` rate: the largest of five shares that rise in junk
(symbols, capitals, repeated lines, repeated passages and words said twice in a row).  Good labelled documents
then choose one cutoff per stratum (language):

* Cutoffs are tested from the mildest to the strictest.  A cutoff passes if the exact binomial
  chance of rejecting so few good documents, were its true rate of false rejections at
  ``limit``, is at most ``alpha`` divided by the number of strata.  The first failure ends
  the sequence, so no further correction is needed along it.
* Of the cutoffs that pass, the one that separates good from bad labels best is used.

All strata together then hold the limit with confidence 1 - ``alpha``.  A stratum with too few
labels to prove any cutoff rejects by the fixed rules only.  Everything here is DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm.storage import documents, free_name, store

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"
#: From mild to strict.
CUTOFFS = [round(0.98 - 0.02 * i, 2) for i in range(48)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def window_keys(words: Column) -> Column:
    """A hash of every window of eight words, doubled up from those of one word."""
    paired = lambda keys, step: F.transform(keys, lambda x, i: F.xxhash64(x, F.get(keys, i + step)))
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(
        paired(one, 1), lambda two: let(paired(two, 2), lambda four: F.slice(
            paired(four, 4), F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))))))


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    def marked(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["k"] == b["k"], F.lit(False))
        twice = let(ordered, lambda o: F.filter(
            o, lambda p, i: F.when(i > 0, same(F.get(o, i - 1), p)).otherwise(False) | same(F.get(o, i + 1), p)))
        places = F.sort_array(F.transform(twice, lambda p: p["i"]))
        return let(places, lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    return let(window_keys(words), lambda keys: F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), marked(keys)).otherwise(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``_row, doc_id, lang`` and the word, symbol, line and repetition counts of every text."""
    text = F.coalesce("text", F.lit(""))
    counts = lambda words, lines: F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        F.size(F.filter(words, lambda w, i: F.when(i > 0, w == F.get(words, i - 1)).otherwise(False)))
        .alias("n_stutters"))
    all_words = F.filter(F.split(text, SPACE), lambda w: w != "")
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(all_words, lambda words: let(all_lines, lambda lines: counts(words, lines)))
    out = docs.select("_row", "doc_id", "lang", F.inline(F.array(measured)))
    return out.select("_row", "doc_id", "lang", *[F.col(c).cast("long") for c in out.columns[3:]])


def with_rates(stats: DataFrame) -> DataFrame:
    """Adds ``base_failed``, the fixed rules, and ``junk``, the largest junk share (0 to 1)."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return (stats.withColumn("base_failed", (F.col("n_words") < 20)
                             | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("junk", F.greatest(
                F.least(F.col("n_symbols") / words, F.lit(1.0)), F.col("n_upper") / chars,
                F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                F.col("n_repeat_words") / words, F.col("n_stutters") / words)))


def log_chance(n: Column, k: Column, rate: float) -> Column:
    """Log of the exact binomial chance of at most ``k`` hits in ``n`` draws at ``rate``."""
    odds = F.lit(rate / (1 - rate))
    start = n * F.log(F.lit(1 - rate))
    def step(s: Column, j: Column) -> Column:
        one = s["one"] + F.log((n - j + 1) / j * odds)
        top = F.greatest(one, s["sum"])
        return F.struct(one.alias("one"), (top + F.log(F.exp(one - top) + F.exp(s["sum"] - top))).alias("sum"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(start.alias("one"), start.alias("sum")), step)["sum"]


def cutoffs(stats: DataFrame, labels: DataFrame, limit: float, alpha: float) -> DataFrame:
    """``stratum, cutoff``: the proven junk cutoff of each stratum; strata without proof are left out."""
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    mild = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c >= F.col("junk")))
    levels = (stats.where("not base_failed").join(labels, "doc_id")
              .groupBy("stratum", mild.alias("level"))
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    seen = levels.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"),
        F.collect_list(F.struct("level", "good", "bad")).alias("levels"))
    strata = seen.agg(F.count("*").alias("strata"))
    hit = lambda c: F.aggregate("levels", F.lit(0).cast("long"), lambda s, x: s + F.when(x["level"] <= F.col("i"), x[c]).otherwise(0))
    tried = (seen.join(F.broadcast(strata))
             .select("*", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("i", "cutoff"))
             .select("stratum", "strata", "i", "cutoff", "n_good", "n_bad", hit("good").alias("lost"), hit("bad").alias("caught")))
    proven = (F.col("lost") <= limit * F.col("n_good")) & (
        log_chance(F.col("n_good"), F.least("lost", F.floor(limit * F.col("n_good"))), limit)
        <= F.log(F.lit(alpha) / F.col("strata")))
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("lost") / F.greatest("n_good", F.lit(1))
    ended = tried.withColumn("proven", proven).withColumn("gain", gain)
    failed = ended.groupBy("stratum").agg(F.min(F.when(~F.col("proven"), F.col("i"))).alias("failed"))
    return (ended.join(failed, "stratum").where("failed is null or i < failed").where("gain > 0")
            .groupBy("stratum").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff")))


def judged(docs: DataFrame, labels: DataFrame, limit: float = 0.05, alpha: float = 0.1) -> DataFrame:
    """The statistics of every row of ``docs`` (``doc_id, text, lang``), with ``kept``.

    ``_row`` numbers the rows in scan order, so ``docs`` has to be a stored table.  A null text
    has no words and is rejected by the fixed rules.  A null language is a stratum of its own.
    Repeated labels of a document count once, the lowest; null labels do not count.
    """
    numbered = docs.select("doc_id", "text", "lang", F.monotonically_increasing_id().alias("_row"))
    stratum = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("none"))
    stats = store(with_rates(text_statistics(numbered)).withColumn("stratum", stratum), "text-statistics")
    chosen = store(cutoffs(stats, labels, limit, alpha), "cutoffs")
    return (stats.join(chosen, "stratum", "left").drop("stratum")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("junk") > F.col("cutoff"), F.lit(False))))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    row = free_name(docs, "_row")
    kept = judged(docs, labels).where("kept").select(F.col("_row").alias(row))
    return docs.withColumn(row, F.monotonically_increasing_id()).join(kept, row, "left_semi").drop(row)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and statistics of every document."""
    return judged(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "junk", "cutoff")
