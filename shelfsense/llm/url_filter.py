"""Allow or block web addresses: by rule where one fits, else by the words in the address.

Host names run words together ("cheappills"). The most likely split under the word counts of the
pages is found for each distinct name once. Names in which an unwanted word turns up are the
examples of a multinomial naive Bayes model, which then scores every address by the words of
its host and path, so that the company which unwanted words keep counts as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import inf, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.session import stored

# (host, start of the path, verdict); a rule also holds for subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
LONGEST_WORD = 24
SENT_PARTS = 1_000_000  # at most 24 characters each
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lowered(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(c, F.lit("")) for c in (lowered(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null; of equally long ones that with the longer host."""
    def fits(name: str, start: str) -> Column:
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(start)

    ranked = sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0])))
    return reduce(
        lambda rest, r: F.when(fits(r[0], r[1]), F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict"))).otherwise(rest),
        ranked, F.lit(None).cast("struct<rule:string,verdict:string>"))


def names(text: Column) -> Column:
    """Runs of letters, those beyond ASCII included, in lower case."""
    return F.regexp_extract_all(lowered(text), F.lit(r"([a-z\x{80}-\x{10FFFF}]+)"), 1)


def word_counts(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """How often each ``word`` of ``parts`` stands in the visible text of ``pages`` (``html``).

    Up to ``SENT_PARTS`` parts are sent to all tasks, so that other words are never shuffled.
    """
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(names(visible)).alias("word"))
    if parts.count() <= SENT_PARTS:
        return words.join(F.broadcast(parts), "word", "left_semi").groupBy("word").count()
    return words.groupBy("word").count().join(parts, "word", "left_semi")


def best_split(name: str, uses: dict[str, int], total: float) -> list[str]:
    """The words whose product of frequencies is highest; unknown words get rarer by a factor of 10 per letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            known = uses.get(name[start:end])
            chance = log(known / total) if known else -log(total) - log(10) * (end - start)
            options.append((best[start][0] + chance, start))
        best.append(max(options, default=(-inf, 0)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(named: DataFrame, pages: DataFrame, unwanted: Sequence[str]) -> DataFrame:
    """``name`` and ``words`` of every distinct ``name``; ``unwanted`` words count as common ones.

    Each name meets the counts of its own parts only, so the vocabulary is never sent to the tasks.
    """
    size = F.length("name")
    spans = F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), size - i + 1)), lambda n: F.col("name").substr(i, n)))
    parts = stored(named.select("name", F.explode(F.array_distinct(F.flatten(spans))).alias("word")), "name-parts")
    counts = stored(word_counts(pages, parts.select("word").distinct()), "word-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] + 1000
    found = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for name, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                uses = {k["word"]: k["count"] for k in known or []}
                uses |= {w: max(total // 1000, uses.get(w, 0)) for w in unwanted}
                words.append(best_split(name, uses, total))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return named.join(found, "name", "left").select("name", "known").mapInArrow(split, "name string, words array<string>")


def word_weights(addresses: DataFrame, unwanted: Sequence[str]) -> tuple[DataFrame, float]:
    """How much each ``word`` speaks for blocking, and the starting value of a score.

    ``addresses`` has ``words`` and ``uses``. Those with an unwanted word are the examples to block.
    """
    bad = F.arrays_overlap("words", F.array(*map(F.lit, unwanted)).cast("array<string>")).cast("int")
    marked = addresses.withColumn("bad", F.col("uses") * bad)
    blocked, every = marked.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("uses"), F.lit(0))).first()
    counts = marked.select(F.explode("words").alias("word"), "bad", "uses").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("uses").alias("uses"))
    counts = stored(counts, "address-words")
    bad_total, total, distinct = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("uses"), F.lit(0)), F.count(F.lit(1))).first()
    weight = F.log((F.col("bad") + 1) / (bad_total + distinct + 1)) - F.log((F.col("uses") - F.col("bad") + 1) / (total - bad_total + distinct + 1))
    return counts.select("word", weight.alias("weight")), log((blocked + 1) / (every - blocked + 1))


def judge_addresses(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, unwanted: Sequence[str] = UNWANTED,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, ``verdict`` and ``score`` of every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and repeated rows
    judged alike. Where no rule fits, an address is blocked if its ``score`` is above 0. A null
    address, or one without ``://``, has neither host nor words and is allowed. Addresses and
    pages of any length are read whole; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = stored(urls.groupBy("host", names(F.col("path")).alias("tokens")).agg(F.count(F.lit(1)).alias("uses")), "addresses")
    hosts = known.select("host").distinct().select("host", F.explode(names(F.col("host"))).alias("name"))
    split = split_names(hosts.select("name").distinct(), pages, unwanted)
    split = hosts.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    words = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), "tokens")
    known = stored(known.join(split, "host", "left").select("host", "tokens", "uses", words.alias("words")), "address-words")
    weights, start = word_weights(known, unwanted)
    scores = known.select("host", "tokens", F.explode("words").alias("word")).join(weights, "word").groupBy("host", "tokens").agg(
        F.sum("weight").alias("weight"))
    scores = stored(scores, "address-scores")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    score = F.lit(start) + F.coalesce("weight", F.lit(0.0))
    verdict = F.coalesce("fit.verdict", F.when(score > 0, "block").otherwise("allow"))
    return urls.withColumns({"tokens": names(F.col("path")), "fit": rule}).join(scores, ["host", "tokens"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), score.alias("score"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each of ``pages`` may be fetched, by the rules and the words in its address."""
    return judge_addresses(spark.read.parquet(f"{folder}/pages.parquet"))
