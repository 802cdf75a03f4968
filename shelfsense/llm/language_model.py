"""How likely texts are under a model of the corpus: logistic mixing of context predictors.

Texts are coded bit by bit. Several predictors, each with a hashed context of the last 0
to 4 bytes of the text, estimate the next bit from how the training texts went on there.
Their estimates are mixed in the logistic domain with weights that depend on how many of
them lean to one side; weights and a final correction of the mix are learned online, unit
after unit.

Contexts cross the border between words. They reach back into the word before only while
the first three bytes of a word are coded, so a text is the sum of two kinds of units that
are scored once each: junctions (the end of a word and the head of the next) and words,
given their heads. The chance of a known word is its share of the training words with that
head; the mass of words seen once is left to the bit model, which spells every other word.

Texts are cut into chunks with a word list each; the lists meet the counts and scores,
never the single words of the texts. All tables that tasks share have a fixed size.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.session import stored

END = "\n"  # the token after the last word; no word holds white space
ORDERS = 5
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
GATES = (ORDERS + 1) * 4
BUCKETS = 24
BATCH = 10_000
CHUNK_CHARS = 16_000_000
HEAD = 3  # bytes of a word whose contexts reach into the word before
HEAD_MASK = (1 << 8 * HEAD) - 1
KNOWN = ORDERS - 1  # bytes at the start of a unit that are context only
ENCODED = (
    "chunk long, doc_id {id}, held_out boolean, bytes long, ids array<int>, words array<string>, counts array<long>, "
    "junctions array<long>, meetings array<long>")


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def word_ends(words: list[str]) -> np.ndarray:
    """The last three bytes of each word and, below them, its head: the first three with the space that ends it."""
    data = [w if w == END else w + " " for w in words]
    heads = np.array([w.encode()[:HEAD].ljust(HEAD, b"\0") for w in data], f"S{HEAD}")
    tails = np.array([w.rstrip(" ").encode()[-HEAD:].rjust(HEAD) for w in data], f"S{HEAD}")
    both = np.stack([tails, heads], 1).view(np.uint8).reshape(-1, 2 * HEAD).astype(np.int64)
    return both @ (1 << np.arange(16 * HEAD - 8, -8, -8))


def junctions_of(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word of whole texts, the end of the word before and its own head. Before a text stands an end."""
    return (ends[np.roll(ids, 1)] & ~HEAD_MASK) | (ends[ids] & HEAD_MASK)


def coded(units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all units, where each begins, and its length; the first four of each are context only.

    A word stands between two spaces, so that no word is the beginning of another; its head is context.
    """
    if pa.types.is_integer(units.type):
        packed = units.to_numpy()[:, None] >> np.arange(16 * HEAD - 8, -8, -8) & 255
        text = np.insert(packed, HEAD, 32, axis=1).astype(np.uint8)
        size = KNOWN + np.where(packed[:, HEAD] == ord(END), 1, np.where(packed[:, HEAD + 1] == 32, 2, HEAD))
        return text.ravel(), np.arange(len(text)) * text.shape[1], size
    words = [f" {w} ".encode() for w in units.to_pylist()]
    size = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, size


def bits_of(units: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each bit position: the units that have it, the bits, context slots by order, byte position."""
    text, start, size = coded(units)
    order = np.argsort(-size, kind="stable")[: np.count_nonzero(size > KNOWN)]
    start, length = start[order], size[order] - KNOWN
    context = np.zeros((ORDERS, len(order)), np.uint64)
    last = np.stack([text[start + k] for k in range(KNOWN - 1, -1, -1)]).astype(np.uint64)  # the latest first
    for position in range(int(length.max(initial=0))):
        n = int(np.searchsorted(-length, -position, "left"))  # longer units come first
        byte = text[start[:n] + KNOWN + position]
        context[0, :n] = min(position, 3)
        for k in range(1, ORDERS):
            context[k, :n] = (context[k - 1, :n] * np.uint64(0x9E3779B97F4A7C15)) + last[k - 1, :n] + np.uint64(k)
        first, partial = context[:, :n] * np.uint64(256), np.ones(n, np.uint64)
        for shift in range(7, -1, -1):
            bit = (byte >> shift) & 1
            slots = (first + partial) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - SLOT_BITS)
            yield order[:n], bit.astype(np.int64), slots.view(np.int64), position
            partial = partial * np.uint64(2) + bit
        last[1:, :n] = last[:-1, :n].copy()
        last[0, :n] = byte


def leanings(table: np.ndarray) -> np.ndarray:
    """How far each context slot leans to a 1: the stretched estimate of its next bit, 0 where nothing is known.

    The first row uses all counts. The other two leave out one 0 or one 1, the own occurrence
    of a training unit's bit.
    """
    zero, one = table.astype(float)
    less = [(zero, one), (np.maximum(zero - 1, 0), one), (zero, np.maximum(one - 1, 0))]
    return np.stack([np.log((b + 0.4) / (a + 0.4)) for a, b in less]).astype(np.float32)


def gates(x: np.ndarray, position: int) -> np.ndarray:
    """Which weights mix the estimates ``x``."""
    return np.count_nonzero(x, axis=0) * 4 + min(position, 3)


class Mixer:
    """Gated weights and the correction of their mix."""

    def __init__(self, state: np.ndarray | None = None) -> None:
        state = np.zeros(self.size()) if state is None else state
        cut = GATES * ORDERS
        self.weights = state[:cut].reshape(GATES, ORDERS) + (0.3 if not state.any() else 0)
        self.hits, self.uses = state[cut:].reshape(2, GATES * BUCKETS)

    @staticmethod
    def size() -> int:
        return GATES * (ORDERS + 2 * BUCKETS)

    def state(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.hits, self.uses])

    def predict(self, x: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mix, the corrected mix, and the cells of the correction."""
        lean = (self.weights[gate].T * x).sum(0)
        mix = squash(lean)
        cell = gate * BUCKETS + np.clip(lean + BUCKETS / 2, 0, BUCKETS - 1).astype(np.int64)
        corrected = (self.hits[cell] + 20 * mix) / (self.uses[cell] + 20)
        return mix, np.clip((mix + corrected) / 2, 1e-6, 1 - 1e-6), cell

    def learn(self, x: np.ndarray, gate: np.ndarray, bit: np.ndarray, weight: np.ndarray, rate: float = 0.2) -> None:
        mix, _, cell = self.predict(x, gate)
        total = np.bincount(gate, weight, GATES) + 1e-9
        for k in range(ORDERS):
            self.weights[:, k] += rate * np.bincount(gate, weight * (bit - mix) * x[k], GATES) / total
        self.hits += np.bincount(cell, weight * bit, GATES * BUCKETS)
        self.uses += np.bincount(cell, weight, GATES * BUCKETS)


def batches_of(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in rows:
        for i in range(0, batch.num_rows, BATCH):
            part = batch.slice(i, BATCH)
            yield part.column(0), part.column(1).to_numpy().astype(float)


def count_contexts(units: DataFrame) -> np.ndarray:
    """How often a 0 and a 1 followed in each context slot, over all training ``units`` (unit, uses).

    Each task counts in a table of fixed size; the tables are added up piece by piece.
    """
    piece = SLOTS // 64

    def tally(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2 * SLOTS)
        for part, uses in batches_of(rows):
            for of, bit, slots, _ in bits_of(part):
                for s in slots:
                    np.add.at(table, s + SLOTS * bit, uses[of])
        if table.any():
            parts = [p.astype(np.float32).tobytes() for p in table.reshape(-1, piece)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["piece", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(piece)
        for sums in parts["sums"]:
            total += np.frombuffer(sums.as_py(), np.float32)
        return pa.table({"piece": parts["piece"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "piece int, sums binary"
    table = np.zeros((2 * SLOTS // piece, piece), np.float32)
    for row in units.mapInArrow(tally, schema).groupBy("piece").applyInArrow(add, schema).collect():
        table[row.piece] = np.frombuffer(row.sums, np.float32)
    return table.reshape(2, SLOTS)


def train_mixer(units: DataFrame, lean: np.ndarray) -> np.ndarray:
    """Mixer state learned over all training units: each task learns from its share, then they are averaged."""
    shared = units.sparkSession.sparkContext.broadcast(lean)

    def learn(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, total = Mixer(), 0.0
        for part, uses in batches_of(rows):
            for of, bit, slots, position in bits_of(part):
                x = shared.value[1 + bit, slots]
                mixer.learn(x, gates(x, position), bit, uses[of])
            total += uses.sum()
        if total:
            yield pa.RecordBatch.from_pydict({"state": [mixer.state()], "uses": [total]})

    learned = units.mapInArrow(learn, "state array<double>, uses double").collect()
    if not learned:
        return Mixer().state()
    state = np.average([r.state for r in learned], 0, [r.uses for r in learned])
    state[GATES * ORDERS :] *= len(learned)  # counts of the correction add up
    return state


def learn_units(units: DataFrame) -> Broadcast:
    """A bit model of ``units`` (unit, uses) for all tasks: what its contexts lean to, and its mixer state."""
    lean = leanings(count_contexts(units))
    return units.sparkSession.sparkContext.broadcast((lean[0], train_mixer(units, lean)))


def spell(units: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of each unit's probability under the bit model."""
    lean, mixer, spelled = model[0], Mixer(model[1]), np.zeros(len(units))
    for of, bit, slots, position in bits_of(units):
        x = lean[slots]
        _, p, _ = mixer.predict(x, gates(x, position))
        spelled[of] += np.log10(np.where(bit == 1, p, 1 - p))
    return spelled


def score_words(words: DataFrame, model: Broadcast) -> DataFrame:
    """``uses``, ``places``, ``ends`` and ``chance`` of ``words``: log10 of a word's probability, given its head.

    ``words`` has ``word``, ``uses`` and ``places``.
    """
    head = F.substring(F.encode("word", "utf-8"), 1, HEAD)
    heads = words.filter("uses > 0").groupBy(head.alias("head")).agg(F.sum("uses").alias("alike"), F.count_if(F.col("uses") == 1).alias("once"))
    # Heads have three bytes, so there are few of them however many words there are.
    words = words.join(F.broadcast(heads), head == heads["head"], "left").select(
        "word", "uses", F.coalesce("alike", F.lit(0)).alias("alike"), F.coalesce("once", F.lit(0)).alias("once"), "places")

    def rate(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            uses, alike, once = (batch.column(k).to_numpy() for k in (1, 2, 3))
            unseen = np.where(alike > 0, np.minimum(0.5, np.maximum(once, 1) / np.maximum(alike, 2)), 1)
            known = np.log(np.maximum((1 - unseen) * uses / np.maximum(alike, 1), 1e-300))
            chance = np.logaddexp(known, np.log(unseen) + spell(batch.column(0), model.value) * np.log(10)) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(4), pa.array(word_ends(batch.column(0).to_pylist())), pa.array(chance.astype(np.float32))],
                ["uses", "places", "ends", "chance"])

    return words.mapInArrow(rate, "uses long, places array<struct<chunk: long, id: int>>, ends long, chance float")


def encode(docs: DataFrame) -> DataFrame:
    """Texts as word numbers, chunk by chunk, each chunk followed by its word list, junctions and their training counts."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        schema = None
        numbers, uses, chars = defaultdict(count().__next__), [], 0

        def word_list() -> pa.RecordBatch:
            trained = np.concatenate([np.zeros(0, np.int32), *uses])
            words = list(numbers)
            junctions, meetings = np.unique(junctions_of(trained, word_ends(words)), return_counts=True)
            counts = np.bincount(trained, minlength=len(words))
            return pa.RecordBatch.from_pylist(
                [{"chunk": chunk, "words": words, "counts": counts, "junctions": junctions, "meetings": meetings}], schema)

        for batch in rows:
            kinds = [pa.int64(), batch.schema.field(0).type, pa.bool_(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), *[pa.list_(pa.int64())] * 3]
            names = ["chunk", "doc_id", "held_out", "bytes", "ids", "words", "counts", "junctions", "meetings"]
            schema = pa.schema(list(zip(names, kinds, strict=True)))
            made = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = (text or "").encode("utf-8", "replace").lower()
                words = [w.decode() for w in data.split()]
                ids = np.fromiter(map(numbers.__getitem__, [*words, END]), np.int32, len(words) + 1)
                held_out = zlib.crc32(str(doc_id).encode()) % 7 == 2
                if not held_out:
                    uses.append(ids)
                made.append({"chunk": chunk, "doc_id": doc_id, "held_out": held_out, "bytes": len(data), "ids": ids})
                chars += len(data)
                if chars > CHUNK_CHARS:
                    yield pa.RecordBatch.from_pylist(made, schema)
                    yield word_list()
                    chunk, made, chars = chunk + 1, [], 0
                    numbers, uses = defaultdict(count().__next__), []
            yield pa.RecordBatch.from_pylist(made, schema)
        if numbers:
            yield word_list()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, ENCODED.format(id=id_type))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text under a model learned from all documents that are not held out.

    Returns one row per row of ``docs``: token counts, ``base_score`` (add-one word
    frequencies), ``score`` (log10 probability under the model) and ``bits_per_byte``.
    A null text is empty and consists of the end alone.
    """
    encoded = stored(encode(docs), "encoded")
    lists = encoded.filter("words is not null")
    words = lists.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("id", "w")).groupBy(F.col("w.words").alias("word"))
    words = stored(words.agg(F.sum("w.counts").alias("uses"), F.collect_list(F.struct("chunk", "id")).alias("places")), "words")
    junctions = lists.select(F.explode(F.arrays_zip("junctions", "meetings")).alias("j")).groupBy("j.junctions")
    junctions = stored(junctions.agg(F.sum("j.meetings").alias("uses")), "junctions")
    known = words.filter("uses > 0").select("word", "uses")
    total, distinct = known.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count(F.lit(1))).first()
    borders = learn_units(junctions)
    scored = score_words(words, learn_units(known))
    values = scored.select(F.explode("places").alias("place"), "uses", "ends", "chance")
    values = values.select(F.col("place.chunk").alias("part"), "place.id", "uses", "ends", "chance")
    texts = encoded.filter("ids is not null").select("chunk", "doc_id", "held_out", "bytes", "ids")
    base = log10(total + distinct + 1)

    def add_up(texts: pa.Table, values: pa.Table) -> pa.Table:
        at = np.argsort(values["id"].to_numpy())
        uses, ends, chance = (values[c].to_numpy()[at] for c in ("uses", "ends", "chance"))
        ids = texts["ids"].combine_chunks()
        n = ids.value_lengths().to_numpy().astype(np.int64)
        flat, start = ids.flatten().to_numpy(), np.cumsum(n) - n
        junctions, met = np.unique(junctions_of(flat, ends), return_inverse=True)
        score = np.add.reduceat(chance[flat] + spell(pa.array(junctions), borders.value)[met], start)
        size = np.maximum(texts["bytes"].to_numpy(), 1)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": n,
            "n_known": np.add.reduceat((uses[flat] > 0).astype(np.int64), start), "train_tokens": np.full(len(n), total),
            "base_score": np.add.reduceat(np.log10(uses[flat] + 1.0), start) - n * base, "score": score,
            "bits_per_byte": -score / log10(2) / size,
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return texts.groupBy("chunk").cogroup(values.groupBy("part")).applyInArrow(add_up, schema)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
