"""Runs of lines that stand earlier in the corpus: winnowed line hashes find them, the lines around confirm them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import write_once


def _hash(*values: Column) -> Column:
    """128 bits: enough to take equal hashes for equal values in any corpus."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _hash_line(line: Column) -> Column:
    return _hash(line)


def without_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 3, words: int = 50) -> DataFrame:
    """Delete every run of lines that stands earlier in the corpus: ``least`` or more lines, or fewer that hold
    ``words`` or more words, or fewer that are a whole text and stand earlier as a whole text.

    One row per document: ``key``, ``n_lines``, ``n_removed`` and ``text`` without the deleted lines.  Lines
    are compared in lower case without outer blanks; blank lines count.  Words are what blanks part.  Earlier means a smaller
    key, or the same document further up.  Runs are judged on the input, not on what is left.  A null
    text has no lines and stays null.  Rows that repeat a key are one document, whose text is the smallest; null
    keys are left out.

    A window is one of the shortest runs that count, and its line with the smallest hash is its fingerprint.  Neighbouring windows
    mostly share one, and equal windows always have equal ones.  Only fingerprints are stored, with the few lines around them.
    Those that stand in two places are extended both ways to their windows; windows with the same lines as an
    earlier one are deleted, and overlapping windows make up longer runs.
    """
    rows = docs.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(text).alias("text"))
    rows = write_once(rows, "line_texts")
    split = F.split("text", "\n")
    lines = rows.where("text is not null").select("id", F.transform(F.transform(split, lambda x: F.lower(F.trim(x))), _hash_line).alias("lines"),
                                                  F.transform(split, lambda x: F.regexp_count(x, F.lit(r"\S+"))).alias("sizes"))

    def wordy(i: Column, n: int) -> Column:
        return F.aggregate(F.slice("sizes", i + 1, F.lit(n)), F.lit(0), lambda a, b: a + b) >= words

    def counts(i: Column, n: int, n_lines: Column) -> Column:
        """Is the run of n lines from line i on a window?"""
        run = F.lit(True) if n == least else wordy(i, n) | (n_lines == n)
        # lines that are all long enough alone need no longer window
        return (i <= F.size("lines") - n) & run & (F.lit(n == 1) | (F.array_min(F.slice("sizes", i + 1, F.lit(n))) < words))

    def mark(i: Column, n: int) -> Column:
        """Where the window's fingerprint stands."""
        return F.array_min(F.transform(F.slice("lines", i + 1, F.lit(n)), lambda h, k: F.struct(h.alias("h"), (i + k).alias("at"))))["at"]

    def chosen(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: counts(i, n, F.size("lines")))
        return F.transform(starts, lambda i: mark(i, n))

    def around(at: Column) -> Column:
        start, length = F.greatest(at - (least - 1), F.lit(0)), F.lit(2 * least - 1)
        return F.struct(F.get("lines", at).alias("mark"), at.alias("at"), (at - start).alias("own"), F.size("lines").alias("n_lines"),
                        F.slice("lines", start + 1, length).alias("lines"), F.slice("sizes", start + 1, length).alias("sizes"))

    places = F.array_distinct(F.concat(*[chosen(n) for n in range(1, least + 1)]))
    prints = write_once(lines.select("id", F.explode(F.transform(places, around)).alias("p")).select("id", "p.*"), "fingerprints")
    marks = (prints.groupBy("mark").agg(F.min(F.struct("id", "at")).alias("first"), F.max(F.struct("id", "at")).alias("last"))
             .where("first <> last").select("mark"))

    def windows(n: int) -> Column:
        """The windows of n lines that the fingerprint stands for."""
        starts = F.filter(F.sequence(F.greatest(F.col("own") - (n - 1), F.lit(0)), F.col("own")),
                          lambda i: counts(i, n, F.col("n_lines")) & (mark(i, n) == F.col("own")))
        return F.transform(starts, lambda i: F.struct(
            (F.col("at") - F.col("own") + i).alias("line"), F.lit(n).alias("n"),
            _hash(F.slice("lines", i + 1, F.lit(n)), F.lit(False) if n == least else ~wordy(i, n)).alias("window")))

    # joined as written tables, so that Spark can split the rows of a very common line over tasks
    shared = prints.join(write_once(marks, "marks"), "mark")
    shared = write_once(shared.select("id", F.inline(F.concat(*[windows(n) for n in range(1, least + 1)]))), "shared_windows")
    first = shared.groupBy("window").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("places")).where("places > 1")
    later = (shared.join(write_once(first.select("window", "first"), "first_windows"), "window").where(F.struct("id", "line") != F.col("first"))
             .groupBy("id").agg(F.collect_set(F.struct("line", "n")).alias("runs")))
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["line"], r["line"] + r["n"] - 1))))
    kept = F.array_join(F.transform(F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "gone")),
                                    lambda i: F.get(split, i)), "\n")
    return (rows.join(later.select("id", gone.alias("gone")), "id", "left")
            .select(F.col("id").alias(key), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
                    F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"))
            .withColumn("n_lines", F.greatest("n_lines", F.lit(0))).withColumn("n_removed", F.greatest("n_removed", F.lit(0))))
