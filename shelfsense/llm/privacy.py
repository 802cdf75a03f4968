"""Find personal data, and the words around it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Taking
them out may not be enough: a rare name that stands next to one address wherever it
appears still tells whose it was. So the corpus is asked how much each nearby word reveals.
With N words in all, n(t) uses of term t, m(e) words near entity e and n(e,t) uses of t
near e, the term tells log2(N * n(e,t) / (m(e) * n(t))) bits about the entity, out of the
log2(N / m(e)) bits that identify it. Terms that tell nearly all of it are removed; those
that tell much are replaced by a general word, wherever they stand in a text that mentions
the entity. Evidence must come from several different
contexts, so that copies of one text prove nothing.

Null texts hold no personal data. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm.text import matches, new_name, total
from shelfsense.session import cut_lineage

# Kinds in the order in which spans with equal starts are listed. Possessive loops and the
# look-behinds keep the search linear; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"[\p{L}\p{N}]+"
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"
# What stands in the text instead of a span.
GENERAL = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "general": "[word]", "removed": ""}


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def weigh(d: Column, i: Column) -> Column:
        twice = d.cast("int") * (1 + i % 2)
        return (twice - F.when(twice > 9, 9).otherwise(0)).cast("long")

    return total(F.transform(F.split(F.reverse(digits), ""), weigh)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """Spans of personal data in ``text``, by start, then kind; positions in code points."""
    # A plain search tells which texts can hold a kind at all.
    may_hold = {"email": text.contains("@"), "ip": text.rlike("[0-9]"), "card": text.rlike("[0-9]"), "phone": text.contains("+")}

    def of_kind(rank: int, kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
        spans = F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
        return F.when(may_hold[kind], spans).otherwise(F.array().cast(SPAN))

    return F.sort_array(F.concat(*[of_kind(i, k) for i, k in enumerate(PATTERNS)]))


def nearby_terms(text: Column, span: Column, reach: int) -> Column:
    """Whole terms at most ``reach`` characters before or after ``span``."""
    first = F.greatest(span["start"] - reach, F.lit(0))
    before = F.substring(text, first + 1, span["start"] - first)
    after = F.substring(text, span["end"] + 1, F.lit(reach))
    # A term that the edge of the window may have cut is left out.
    whole_before = F.filter(matches(before, TERM), lambda m: (m["start"] > 0) | (first == 0))
    whole_after = F.filter(matches(after, TERM), lambda m: (m["end"] < reach))

    def place(m: Column, shift: Column) -> Column:
        return F.struct((m["start"] + shift).alias("start"), (m["end"] + shift).alias("end"), F.lower(m["value"]).alias("term"))

    return F.concat(F.transform(whole_before, lambda m: place(m, first)), F.transform(whole_after, lambda m: place(m, span["end"])))


def revealing_terms(mentions: DataFrame, texts: DataFrame, min_contexts: int, general_at: float, remove_at: float) -> DataFrame:
    """(kind, value, term, action) of the terms that reveal an entity, judged over all ``texts``."""
    entity = ["kind", "value"]
    pairs = mentions.groupBy(*entity, "term", "context").agg(F.count(F.lit(1)).alias("uses"))
    pairs = pairs.groupBy(*entity, "term").agg(F.sum("uses").alias("near"), F.count(F.lit(1)).alias("contexts"))
    around = pairs.groupBy(*entity).agg(F.sum("near").alias("around"))
    candidates = pairs.filter(F.col("contexts") >= min_contexts)
    terms = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("term")).filter("term != ''")
    counts = cut_lineage(terms.groupBy("term").agg(F.count(F.lit(1)).alias("uses")))
    n = F.lit(float(counts.agg(F.sum("uses")).first()[0] or 1))
    told = F.log2(n * F.col("near") / (F.col("around") * F.col("uses"))) / F.log2(n / F.col("around"))
    action = F.when(told >= remove_at, "removed").when(told >= general_at, "general")
    return candidates.join(counts, "term").join(around, entity).select(*entity, "term", action.alias("action")).filter("action is not null")


def places_of_terms(text: Column, terms: Column, spans: Column) -> Column:
    """Spans of all uses of ``terms`` (``term``, ``action``) in ``text`` outside of ``spans``."""
    # The capital I with a dot becomes two characters in lower case.
    either = F.regexp_replace(F.array_join(F.array_distinct(terms["term"]), "|"), "i\u0307", "\u0130")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), either, F.lit(r")(?![\p{L}\p{N}])"))
    free = F.filter(matches(text, pattern), lambda m: ~F.exists(spans, lambda o: (m["start"] < o["end"]) & (o["start"] < m["end"])))

    def of_term(m: Column) -> Column:
        return F.transform(F.filter(terms, lambda t: t["term"] == F.lower(m["value"])), lambda t: F.struct(
            m["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), t["action"].alias("kind"), m["end"].alias("end"), t["term"].alias("value")))

    return F.flatten(F.transform(free, of_term))


def find_personal_data(
    docs: DataFrame, *, reach: int = 100, min_contexts: int = 3, general_at: float = 0.85, remove_at: float = 0.95,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``spans`` (personal data) and
    ``revealing`` (all uses of terms that reveal it, with kind ``general`` or ``removed``).
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", personal_spans(F.col("text")).alias("spans"))

    def mention(s: Column) -> Column:
        terms = F.filter(nearby_terms(F.col("text"), s, reach), lambda t: ~F.exists("spans", lambda o: (t["start"] < o["end"]) & (o["start"] < t["end"])))
        around = F.substring(F.col("text"), F.greatest(s["start"] - reach, F.lit(0)) + 1, s["end"] - s["start"] + 2 * reach)
        return F.struct(s["kind"].alias("kind"), s["value"].alias("value"), F.xxhash64(around).alias("context"), terms.alias("terms"))

    found = cut_lineage(spans.select("doc_id", "text_hash", "spans", F.transform("spans", mention).alias("mentions")))
    row = ["doc_id", "text_hash"]
    mentions = found.select(*row, F.inline("mentions")).select(*row, "kind", "value", "context", F.inline("terms"))
    mentions = mentions.dropDuplicates([*row, "kind", "value", "start"])
    revealing = revealing_terms(mentions, docs, min_contexts, general_at, remove_at)
    entities = found.select(*row, "spans", F.explode("spans").alias("s")).select(*row, "spans", "s.kind", "s.value")
    told = entities.join(revealing, ["kind", "value"]).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash")).agg(
        F.first("spans").alias("known"), F.collect_set(F.struct("term", "action")).alias("terms"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(told, same).dropDuplicates(["of", "of_hash"])
    extra = texts.select("of", "of_hash", places_of_terms(F.col("text"), F.col("terms"), F.col("known")).alias("revealing"))
    return found.join(extra, same, "left").select(*row, "spans", F.coalesce("revealing", F.array().cast(SPAN)).alias("revealing"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its general word; of overlapping spans the first counts."""
    words = F.create_map(*[F.lit(x) for pair in GENERAL.items() for x in pair])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] < acc["at"], acc).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["text"], gap, words[s["kind"]]).alias("text")))

    return F.aggregate(F.sort_array(spans), start, step, lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with personal data and the terms that reveal it taken out of ``text``."""
    found_id, found_hash, spans = (new_name(n, docs) for n in ("found_id", "found_hash", "found_spans"))
    found = find_personal_data(docs, **limits).dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias(found_id), F.col("text_hash").alias(found_hash), F.concat("spans", "revealing").alias(spans))
    same = F.col("doc_id").eqNullSafe(F.col(found_id)) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(found_hash))
    return docs.join(found, same).withColumn("text", redact(F.col("text"), F.col(spans))).select(*docs.columns)


def spell(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans, all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.size(F.filter("spans", is_kind(k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(spell(F.col("spans")), 256).alias("base_sha256"),
        spell(F.sort_array(F.concat("spans", "revealing"))).alias("spans"), F.size("revealing").cast("long").alias("n_revealing"),
    )
