"""Find documents that contain benchmark items, also reworded ones.

Texts are cut into passages of 64 words, half overlapping, and weighted by TF-IDF over the
benchmark's vocabulary. A randomised SVD of passages and items, computed by many tasks,
gives a small latent space. Items longer than a passage are searched piece by piece.
Passages that are close to an item or its piece there are compared with the whole item
word by word: most of the item must follow in order (longest common subsequence), and the
item's last sentence, which holds the answer, must be there too.

The benchmark's items are shared with all tasks; the corpus never leaves its partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm.alignment import common_length
from shelfsense.llm.word_hashes import text_blocks, word_hashes

STEP = 32  # half a passage
RANK = 64
COLUMNS = 4096  # of the table of words that passages hold; some words share a column
# Letters and digits of ASCII in lower case, blanks for its other characters.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one text after the other, and where each text begins and ends."""
    data = [t.encode("utf-8", "replace").translate(PLAIN) for t in texts]
    words, starts = word_hashes(b" ".join(data))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data)]))


class Vocabulary:
    """Numbers the benchmark's words from 1; 0 stands for all others."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.unique(words)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words >> np.uint64(44)] = True

    def __len__(self) -> int:
        return len(self.words)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        at = np.flatnonzero(self.maybe[words >> np.uint64(44)])
        place = np.searchsorted(self.words, words[at]).clip(0, max(len(self) - 1, 0))
        out[at] = np.where(self.words[place] == words[at], place + 1, 0)
        return out


def half_passages(words: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half passages that hold benchmark words: (half, word) entries, and each text's first half."""
    n = np.diff(bounds)
    halves = -(-n // STEP) + 1  # an empty one after each text keeps texts apart
    first = np.cumsum(halves) - halves
    half = np.repeat(first, n) + (np.arange(len(words)) - np.repeat(bounds[:-1], n)) // STEP
    words = vocabulary.numbers(words)
    known = words > 0
    return half[known], words[known], np.append(first, halves.sum())


def passage_vectors(half: np.ndarray, words: np.ndarray, count: int, terms: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``terms`` over each passage (a half and the next)."""
    sums = np.zeros((count + 1, terms.shape[1]), np.float32)
    if len(half):
        start = np.flatnonzero(np.diff(half, prepend=-1))
        sums[half[start]] = np.add.reduceat(terms[words], start, axis=0)
    return sums[:-1] + sums[1:]


def pieces(item: np.ndarray) -> list[np.ndarray]:
    """``item`` in pieces of a passage's length; the last one may overlap the one before."""
    last = max(len(item) - 2 * STEP, 0)
    return [item[b : b + 2 * STEP] for b in [*range(0, last, 2 * STEP), last]]


def words_in_reach(half: np.ndarray, words: np.ndarray, count: int, at: np.ndarray, of: np.ndarray, items: list[np.ndarray]) -> np.ndarray:
    """How many words of item ``of`` may stand around passage ``at``, never less than there are.

    ``half`` and ``words`` are the entries of ``count`` half passages, ``items`` the word numbers of
    each item. Around means as many words to each side as the item has.
    """
    held = np.zeros((count, COLUMNS), bool)
    held[half, words % COLUMNS] = True
    size = np.array([len(item) for item in items])
    reach = -(-size // STEP)[of]
    out = np.zeros(len(at), np.int64)
    for r in np.unique(reach):
        chosen = np.flatnonzero(reach == r)
        places, row = np.unique(at[chosen], return_inverse=True)
        near = np.zeros((len(places), COLUMNS), bool)
        for step in range(-r, r + 2):
            near |= held[(places + step).clip(0, count - 1)]
        n = size[of[chosen]]
        columns = np.concatenate([items[i] for i in of[chosen]]) % COLUMNS
        out[chosen] = np.add.reduceat(near[np.repeat(row, n), columns], np.cumsum(n) - n, dtype=np.int64)
    return out


def inverse_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weight of each benchmark word by the half passages of all documents that hold it."""
    size = len(vocabulary) + 1

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                half, words, first = half_passages(*plain_words(texts), vocabulary)
                total += np.bincount(np.unique(half * size + words) % size, minlength=size)
                total[0] += first[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["word", "uses"])

    uses = np.zeros(size)
    for r in docs.select("text").mapInArrow(tally, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")).collect():
        uses[r.word] = r.uses
    weights = np.log((uses[0] + 1) / (uses + 1)).clip(0)
    weights[0] = 0
    return weights


def latent_terms(docs: DataFrame, items: list[str], vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """Weighted coordinates of each benchmark word in the latent space.

    The space is fitted on the items and on the passages of all documents: every task
    multiplies its passages with a random matrix and back, which brings out the directions
    with most weight; their sum is orthogonalised.
    """
    size = len(weights)
    start = (np.random.default_rng(0).standard_normal((size, RANK)) * weights[:, None]).astype(np.float32)

    def back_and_forth(texts: list[str]) -> np.ndarray:
        half, words, first = half_passages(*plain_words(texts), vocabulary)
        seen = passage_vectors(half, words, int(first[-1]), start)
        out = np.zeros((size, RANK))
        if len(words):
            order = np.argsort(words, kind="stable")
            found, begin = np.unique(words[order], return_index=True)
            out[found] = np.add.reduceat((seen + np.roll(seen, 1, axis=0))[half[order]], begin, axis=0)
        return out * weights[:, None]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((back_and_forth(t) for b in batches for _, t in text_blocks(b.column(0))), np.zeros((size, RANK)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total))], ["word", "row"])

    rows = docs.select("text").mapInArrow(multiply, "word long, row array<double>")
    corpus = np.zeros((size, RANK))
    for r in rows.groupBy("word").agg(F.array(*[F.sum(F.col("row")[k]) for k in range(RANK)]).alias("row")).collect():
        corpus[r.word] = r.row
    own = back_and_forth(items)
    # Items and corpus weigh alike, however many passages there are.
    basis, _ = np.linalg.qr(own / max(np.linalg.norm(own), 1e-9) + corpus / max(np.linalg.norm(corpus), 1e-9))
    return (basis * weights[:, None]).astype(np.float32)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, min_common: float = 0.7, min_answer: float = 0.5, min_cosine: float = 0.35,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``common`` (share of the item's words found in order).

    ``benchmark`` (``item_id``, ``text``) must fit in memory. Items without a word match
    nothing. Null texts hold nothing.
    """
    rows = [r for r in benchmark.select("item_id", "text").collect() if len(plain_words([r.text or ""])[0])]
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, common double"
    if not rows:
        return docs.sparkSession.createDataFrame([], schema)
    items = [plain_words([r.text])[0] for r in rows]
    answers = [set(plain_words([re.split(r"(?<=[.!?])\s+", r.text.strip())[-1]])[0].tolist()) for r in rows]
    vocabulary = Vocabulary(np.concatenate(items))
    weights = inverse_frequencies(docs, vocabulary)
    terms = latent_terms(docs, [r.text for r in rows], vocabulary, weights)
    wanted = np.stack([terms[vocabulary.numbers(piece)].sum(0) for item in items for piece in pieces(item)])
    owner = np.repeat(np.arange(len(items)), [len(pieces(item)) for item in items])
    numbers = [vocabulary.numbers(item) for item in items]
    items = [item.tolist() for item in items]
    length = np.linalg.norm(wanted, axis=1).clip(1e-9)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, terms, wanted / length[:, None], length, owner, items, numbers, answers))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, terms, directions, length, owner, items, numbers, answers = shared.value
        size = np.array([len(item) for item in items])
        for batch in batches:
            found: dict[tuple[int, int], float] = {}
            for offset, texts in text_blocks(batch.column(1)):
                hashes, bounds = plain_words(texts)
                half, words, first = half_passages(hashes, bounds, vocabulary)
                seen = passage_vectors(half, words, int(first[-1]), terms)
                norm = np.linalg.norm(seen, axis=1)
                rich = np.flatnonzero(norm >= 0.4 * length.min())  # a shorter vector cannot reach any item
                along = seen[rich] @ directions.T
                # Close in direction, and holding a good part of the item.
                close = (along >= min_cosine * norm[rich, None]) & (along >= 0.4 * length)
                k, piece = np.nonzero(close)
                passage, item = np.divmod(np.unique(rich[k] * len(items) + owner[piece]), len(items))
                enough = words_in_reach(half, words, int(first[-1]), passage, item, numbers) >= min_common * size[item]
                for p, i in zip(passage[enough].tolist(), item[enough].tolist(), strict=True):
                    t = int(np.searchsorted(first, p, "right")) - 1
                    at = bounds[t] + (p - first[t]) * STEP
                    near = hashes[max(bounds[t], at - len(items[i])) : min(bounds[t + 1], at + 2 * STEP + len(items[i]))].tolist()
                    there = set(near)
                    if len(answers[i] & there) < min_answer * len(answers[i]) or sum(map(there.__contains__, items[i])) < min_common * len(items[i]):
                        continue  # no order of these words can be enough
                    common = common_length(items[i], near) / len(items[i])
                    if common >= min_common:
                        key = (offset + t, i)
                        found[key] = max(common, found.get(key, 0))
            ids = [rows[i].item_id for _, i in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([t for t, _ in found], pa.int64())), pa.array(ids, item_kind), pa.array(list(found.values()), pa.float64())],
                ["doc_id", "item_id", "common"])

    item_kind = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without those that contain a benchmark item. Rows without an id stay."""
    return docs.join(find_leaks(docs, benchmark, **limits).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
