"""How the vocabulary of each source differs from that of other sources of the language.

Every batch of texts is one shard. A pointer goes to the start of each term in the shard's Arrow
buffer, and a multikey sort puts equal terms next to each other: all pointers are sorted by the
first eight bytes, then only slices that agree so far by the next eight, and so on. A run of
equal terms gives its document frequency and its uses by source. A shard's counts travel in
blocks, one for each part of the vocabulary, and each part is added up and filtered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsense.llm.word_hashes import CODES, hash_runs
from shelfsense.session import stored

# Letters A-Z in lower case, a-z and all bytes of other scripts as they are; 0 ends a term.
TERM_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256))
SHARD_BYTES = 8_000_000
# Keeps the first n of eight bytes, the first byte being the highest.
FIRST_BYTES = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], np.uint64)


def borders(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the array's bytes, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]


def shards(batch: pa.RecordBatch, size: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes in their last column, and one text at least."""
    at = borders(batch.column(batch.num_columns - 1)).astype(np.int64) if batch.num_rows else np.zeros(1)
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def term_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of ``texts`` with 0 between terms; start, size and text number of every term."""
    at, data = borders(texts), texts.buffers()[2]
    chars = bytes(memoryview(data)[at[0] : at[-1]]) if data else b""
    chars = np.frombuffer(chars.translate(TERM_BYTES) + bytes(8), np.uint8)  # a key may be read past the last term
    at = at - at[0]
    inside = chars > 0
    apart = ~inside
    apart[at] = True  # a term ends with its text
    first, last = inside.copy(), inside[:-1] & apart[1:]
    first[1:] &= apart[1:] | ~inside[:-1]
    starts = np.flatnonzero(first)
    sizes = np.flatnonzero(last) + 1 - starts
    return chars, starts, sizes, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, at)))


def sorted_runs(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the terms by their bytes, stable, and whether each differs from the one before."""
    keys = np.ndarray(len(chars) - 7, ">u8", chars, strides=(1,))

    def next_bytes(of: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(sizes[of] - depth, 0, 8)
        return keys[np.where(left > 0, starts[of] + depth, 0)].astype(np.uint64) & FIRST_BYTES[left]

    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    at, depth = order.copy(), 0  # places in the order whose slices are still to be sorted
    while len(at):
        part = np.cumsum(new)[at]
        key = next_bytes(order[at], depth)
        sort = np.lexsort((key, part)) if depth else np.argsort(key, kind="stable")
        order[at], key = order[at][sort], key[sort]
        new[at[1:]] |= (key[1:] != key[:-1]) & (part[1:] == part[:-1])
        depth += 8
        firsts = np.flatnonzero(new)
        longer = np.maximum.reduceat(sizes[order], firsts) > depth
        at = np.flatnonzero(np.repeat(longer & (np.diff(firsts, append=len(order)) > 1), np.diff(firsts, append=len(order))))
    return order, new


def run_texts(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms at ``starts`` as strings, and their hashes."""
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, np.uint64)
    ends = np.cumsum(sizes)
    at = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
    offsets = np.append(0, ends).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(chars[at]))
    return terms, hash_runs(CODES[chars[at]], ends - sizes)


def shard_counts(shard: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Texts and uses of every term of a shard (``lang``, ``source``, ``text``) by language and source, and the terms' hashes.

    A null term stands for all texts of the group, those without terms included.
    """
    langs, sources = (shard.column(i).dictionary_encode() for i in (0, 1))
    pairs = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    groups, group_of = np.unique(pairs, return_inverse=True)
    chars, starts, sizes, text_of = term_pointers(shard.column(2))
    order, new = sorted_runs(chars, starts, sizes)
    text_of = text_of[order]
    first_use = new | np.append(True, text_of[1:] != text_of[:-1])[: len(new)]
    cells, cell_of = np.unique((np.cumsum(new) - 1) * len(groups) + group_of[text_of], return_inverse=True)
    docs = np.bincount(cell_of[first_use], minlength=len(cells))
    heads = order[new]
    terms, hashes = run_texts(chars, starts[heads], sizes[heads])
    group = np.append(cells % len(groups), np.arange(len(groups)))
    counts = pa.RecordBatch.from_arrays([
        langs.dictionary.take(pa.array(groups[group] // len(sources.dictionary))),
        sources.dictionary.take(pa.array(groups[group] % len(sources.dictionary))),
        pa.concat_arrays([terms.take(pa.array(cells // len(groups))), pa.nulls(len(groups), pa.string())]),
        pa.array(np.append(docs, np.bincount(group_of))),
        pa.array(np.append(np.bincount(cell_of, minlength=len(cells)), np.zeros(len(groups), np.int64))),
    ], ["lang", "source", "term", "docs", "uses"])
    return counts, np.append(hashes[cells // len(groups)], np.zeros(len(groups), np.uint64))


def packed(counts: pa.RecordBatch) -> bytes:
    with pa.BufferOutputStream() as out:
        with pa.ipc.new_stream(out, counts.schema) as stream:
            stream.write_batch(counts)
        return out.getvalue().to_pybytes()


def summed(counts: pa.Table) -> pa.Table:
    found = counts.group_by(["lang", "source", "term"]).aggregate([("docs", "sum"), ("uses", "sum")])
    return found.rename_columns({"docs_sum": "docs", "uses_sum": "uses"})


def frequent(counts: pa.Table, min_docs: int) -> pa.RecordBatch:
    """One row for each term that ``min_docs`` documents of its language have, and for each language."""
    lang, source, term = (pa.concat_arrays(counts[c].chunks).dictionary_encode("encode") for c in ("lang", "source", "term"))
    langs, sources = len(lang.dictionary), len(source.dictionary)
    word = term.indices.to_numpy().astype(np.int64) * langs + lang.indices.to_numpy()
    kept = np.bincount(word, counts["docs"].to_numpy()) >= min_docs
    nothing = np.flatnonzero(term.dictionary.is_null().to_numpy(False))
    kept[np.arange(len(kept)) // langs == (nothing[0] if len(nothing) else -1)] = True
    rows = kept[word]
    cells, of = np.unique(word[rows] * sources + source.indices.to_numpy()[rows], return_inverse=True)
    uses = np.zeros(len(cells), np.int64)
    np.add.at(uses, of, counts["uses"].to_numpy()[rows])
    words, starts = np.unique(cells // sources, return_index=True)
    offsets = pa.array(np.append(starts, len(cells)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, x) for x in (source.dictionary.take(pa.array(cells % sources)), pa.array(uses))]
    total = np.add.reduceat(uses, starts) if len(starts) else uses
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(words % langs)), term.dictionary.take(pa.array(words // langs)), pa.array(total), *lists],
        ["lang", "term", "total", "sources", "uses"])


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``term``, ``total`` uses, ``sources`` and their ``uses`` of all terms in ``min_docs`` documents of the language.

    A null ``term`` has all sources of a language. Null columns of ``docs`` count as empty.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in shards(batch):
                counts, part = shard_counts(shard)
                part = part % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                counts, found = counts.take(pa.array(order)), np.bincount(part.astype(np.int64), minlength=parts)
                ends = np.cumsum(found)
                used = np.flatnonzero(found)
                blocks = [packed(counts.slice(ends[k] - found[k], found[k])) for k in used]
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(blocks, pa.binary())], ["part", "block"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, rows = None, [], 0
        for batch in batches:
            for k, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if k != part and blocks:
                    yield frequent(summed(pa.concat_tables(blocks)), min_docs)
                    blocks, rows = [], 0
                part = k
                blocks.append(pa.ipc.open_stream(block).read_all())
                rows += blocks[-1].num_rows
                if rows > 2 * blocks[0].num_rows + 1_000_000:  # the first block holds what has been added up
                    blocks = [summed(pa.concat_tables(blocks))]
                    rows = blocks[0].num_rows
        if blocks:
            yield frequent(summed(pa.concat_tables(blocks)), min_docs)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    blocks = texts.mapInArrow(count, "part long, block binary").repartition("part").sortWithinPartitions("part")
    return blocks.mapInArrow(add_up, "lang string, term string, total long, sources array<string>, uses array<long>")


def share(uses: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts per thousand million, rounded down, plus 1; exact for any count."""
    short = F.call_function("div", (uses + 2) * 10**9, total + 2 * terms)
    long = F.call_function("div", (uses + 2).cast("decimal(19,0)") * F.lit(10**9), (total + 2 * terms).cast("decimal(19,0)"))
    return F.when(uses < 9 * 10**9, short).otherwise(long) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def summed_distances(shares: np.ndarray) -> np.ndarray:
    """Distances between all columns of ``shares`` (terms x sources), summed over the terms."""
    sums = np.zeros((shares.shape[1],) * 2, np.int64)
    for i, own in enumerate(shares.T):
        gap = shares - own[:, None]
        sums[i] = (gap * gap // (shares + own[:, None])).sum(0)
    return sums


def languages(terms: DataFrame) -> DataFrame:
    """Per ``lang``: number of ``kept`` terms, their uses ``lang_total``, and ``groups`` (source and uses)."""
    uses = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "uses")).alias("u"))
    known = F.when(F.col("term").isNotNull(), F.col("u.uses")).otherwise(0)
    groups = uses.groupBy("lang", F.col("u.sources").alias("source")).agg(F.sum(known).alias("total"))
    groups = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    sizes = terms.filter("term is not null").groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("lang_total"))
    return groups.join(sizes, "lang", "left").fillna(0)


def source_distances(placed: DataFrame, langs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source) and ``value``: their distance over all kept terms.

    Tasks add up the terms they hold, so that no more is shuffled than comes out.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column(0).dictionary_encode()
            for k, lang in enumerate(of.dictionary.to_pylist()):
                rows = batch.column(1).filter(pa.array(of.indices.to_numpy() == k))
                sums = summed_distances(rows.flatten().to_numpy().reshape(len(rows), -1))
                a, b = np.indices(sums.shape).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(sums.ravel())],
                                                 ["lang", "a", "b", "value"])

    shares = F.transform("groups", lambda g: g["p"])
    sums = placed.select("lang", shares.alias("shares")).mapInArrow(add_up, "lang string, a long, b long, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = langs.select("lang", "groups", F.posexplode("groups").alias("a", "own")).select(
        "lang", "a", F.col("own.source").alias("source"), F.posexplode("groups").alias("b", "other")).filter("a != b")
    return pairs.join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source's use of words differs from other sources of its language, and in which terms.

    ``docs`` has ``lang``, ``source`` and ``text``; null values count as empty, each row as a
    document, and other columns are ignored. Only terms in ``min_docs`` documents of a language
    count. ``part`` is ``pair`` (``item``: another source, ``value``: the distance over all terms,
    0 where a language keeps none) or ``term`` (``item``: a term that the source uses more than its
    language, the ``top`` of them). ``rank`` puts high values first, then ``item`` in byte order.
    Texts of any length are read whole. An empty table gives no rows.
    """
    terms = stored(kept_terms(docs, min_docs), "terms")
    langs = stored(languages(terms), "languages")

    def placed_group(g: Column) -> Column:
        uses = F.coalesce(F.get("uses", F.array_position("sources", g["source"]).cast("int") - 1), F.lit(0))
        return F.struct(g["source"].alias("source"), uses.alias("uses"), share(uses, g["total"], F.col("kept")).alias("p"))

    placed = terms.filter("term is not null").join(langs, "lang").select(
        "lang", "term", F.transform("groups", placed_group).alias("groups"), share(F.col("total"), F.col("lang_total"), F.col("kept")).alias("q"))
    used = placed.select("lang", "term", "q", F.explode(F.filter("groups", lambda g: (g["uses"] > 0) & (g["p"] > F.col("q")))).alias("g"))
    typical = used.select("lang", "g.source", F.col("term").alias("item"), distance(F.col("g.p"), F.col("q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = source_distances(placed, langs).withColumns({"part": F.lit("pair"), "rank": place}).select(columns)
    return pairs.union(typical.withColumns({"part": F.lit("term"), "rank": place}).filter(F.col("rank") <= top).select(columns))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of ``documents`` in each language, and the terms typical of each."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
