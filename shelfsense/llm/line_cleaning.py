"""Line-first cleaning: judge every line, drop the failing ones, then judge the document.

Each rule looks at one line at a time, so one bad menu or license line costs only itself.
A document is rejected when the lines dropped hold too much of its text. All work is
map-only and native: no shuffle, one pass over the text.

Null and blank texts have no words and are rejected. Rows are judged one by one, so
repeated rows get equal results and an empty table gives an empty one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm.text import WORD, count_chars, let, total, words

# A sentence ends in one of these, with closing quotes or brackets after it.
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]*\r?$"
# Marks that prose uses rarely; menus, tables and noise use them all the time.
MARKS = r"!?#*$%&|<>{}\[\]\\^~_=+@"
# Separators between the entries of a menu or breadcrumb line.
SEPARATORS = ("|", "»", "›", "•", "·", "→")
# Phrases of legal, consent and call-to-action lines, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie", "javascript", "copyright",
    "licensed under", "released under", "subscribe", "sign up", "log in", "click here", "read more", "lorem ipsum",
)
SYMBOLS = "#*$%&|<>"


def line_failure(line: Column, max_marks_percent: int = 5) -> Column:
    """Name of the first rule that ``line`` fails, or null for a good line."""
    menu = [F.length(line) - F.length(F.replace(line, F.lit(mark), F.lit(""))) >= 3 for mark in SEPARATORS]
    phrases = F.array(*map(F.lit, BOILERPLATE))
    return (
        F.when(reduce(or_, menu), F.lit("navigation"))
        .when(100 * count_chars(line, MARKS) > max_marks_percent * F.length(line), F.lit("punctuation"))
        .when(~F.right(F.rtrim(line), F.lit(4)).rlike(SENTENCE_END), F.lit("punctuation"))
        .when(let(F.lower(line), lambda low: F.exists(phrases, lambda p: F.contains(low, p))), F.lit("boilerplate"))
    )


def repeated_window_words(tokens: Column, width: int = 5) -> Column:
    """Words covered by a window of ``width`` words that occurs twice or more in ``tokens``.

    Windows are compared by a 64-bit hash. Sorting (hash, start) pairs puts equal windows
    side by side, so the cost stays near-linear for texts of any length.
    """
    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))).cast("long")))

    def starts(pairs: Column) -> Column:
        def repeated(p: Column, i: Column) -> Column:
            near = [F.coalesce(F.get(pairs, j)["hash"] == p["hash"], F.lit(False)) for j in (i - 1, i + 1)]
            return near[0] | near[1]

        return F.sort_array(F.transform(F.filter(pairs, repeated), lambda p: p["start"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(pairs, lambda p: let(starts(p), covered))
        )

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda w: F.when(F.size(w) < width, F.lit(0).cast("long")).otherwise(let(windows(w), count)))


def clean_lines(docs: DataFrame, text: str = "text", max_lost_percent: int = 50) -> DataFrame:
    """``docs`` plus ``lines`` (each line that has a word, with its ``failure``), ``clean_text``
    (the good lines) and ``keeps_text``: whether at most ``max_lost_percent`` of the characters
    went with failing lines. Columns of these names in ``docs`` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    judged = F.transform(
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD)),
        lambda x: F.struct(x.alias("line"), line_failure(x).alias("failure")),
    )

    def kept(lines: Column) -> Column:
        return F.transform(F.filter(lines, lambda x: x["failure"].isNull()), lambda x: x["line"])

    def chars(lines: Column) -> Column:
        return total(F.transform(lines, lambda x: F.length(x).cast("long")))

    def verdict(lines: Column) -> Column:
        every = chars(F.transform(lines, lambda x: x["line"]))
        return (every > 0) & (100 * (every - chars(kept(lines))) <= max_lost_percent * every)

    # The judged lines stay a column of their own, so that results nobody reads are never built.
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("lines", "clean_text", "keeps_text")]
    return docs.withColumn("lines", judged).select(
        *rest, F.array_join(kept(F.col("lines")), "\n").alias("clean_text"),
        verdict(F.col("lines")).alias("keeps_text"), "lines",
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    full_lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    repeats = let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = clean_lines(docs).select(
        "doc_id",
        facts.alias("facts"),
        count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"),
        "keeps_text",
        F.size(F.filter("lines", lambda x: x["failure"].isNotNull())).cast("long").alias("n_failed_lines"),
    )
    n, again = F.col("facts.n_words"), F.col("facts.n_repeat_words")
    failed = (n < 10) | (100 * again > 20 * n)
    return counted.select(
        "doc_id", n.alias("n_words"), "facts.word_chars", "n_symbols", "n_dup_lines", again.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & F.col("keeps_text")).alias("kept"), "n_failed_lines",
    )
