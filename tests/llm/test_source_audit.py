"""The source audit against a plain count of terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfsense.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs, top):
    docs, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall((text or "").translate(LOWER))
        groups.add((lang, source))
        docs[lang].update(set(found))
        uses[lang, source].update(found)
    out = set()
    for lang in {g[0] for g in groups}:
        sources = sorted(s for x, s in groups if x == lang)
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))

        def far(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)}
    return out


def made_up_rows(rng, n):
    letters = ["a", "B", "é", "ß", "中", "b", "𝒳", "İ"]
    words = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 30]))) for _ in range(60)]
    words += ["prefixab", "prefixabc", "prefixabcdefghij", "prefixabcdefghik"]
    blanks = [" ", "\n", "-", "7", "\x00", "_", "\x7f"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["x", "y", "z", None]),
             "".join(rng.choice(words) + rng.choice(blanks) for _ in range(rng.randint(0, 80)))) for _ in range(n)]
    return [*rows, *rows[:9], ("en", "quiet", None), ("en", "quiet", "12 34"), ("fr", "a", "rare"), ("fr", "b", ""), ("en", "long", "prefixab " * 50_000)]


def test_audit_matches_a_plain_count(spark):
    rows = made_up_rows(random.Random(5), 200)
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "lang string, source string, text string, term int, docs int, total int").repartition(7)
    got = {tuple(r) for r in source_audit.audit_sources(docs, min_docs=5, top=4).collect()}
    assert got == plain_audit(rows, 5, 4)


@pytest.mark.parametrize("size", [1, 300, 10**7])
def test_shards_add_up_to_the_whole(size):
    rows = made_up_rows(random.Random(2), 50)
    batch = pa.RecordBatch.from_pydict({c: [r[i] or "" for r in rows] for i, c in enumerate(["lang", "source", "text"])}).slice(3)
    uses = Counter()
    for shard in source_audit.shards(batch, size):
        found, _ = source_audit.shard_counts(shard)
        uses.update({(r["lang"], r["source"], r["term"]): r["uses"] for r in found.to_pylist() if r["term"]})
        terms = [t.encode() for t in found["term"].to_pylist() if t]
        assert terms == sorted(terms)
    expected = Counter()
    for lang, source, text in rows[3:]:
        expected.update((lang or "", source or "", t) for t in TERM.findall((text or "").translate(LOWER)))
    assert +uses == expected


def test_counts_beyond_the_range_of_products_stay_exact(spark):
    rows = spark.createDataFrame([(10**15, 3 * 10**15, 7)], "uses long, total long, kept long")
    assert rows.select(source_audit.share(rows.uses, rows.total, rows.kept)).first()[0] == 1 + 10**9 * (10**15 + 2) // (3 * 10**15 + 14)
    far = (10**9 - 1) ** 2 // (10**9 + 1)
    assert source_audit.summed_distances(np.array([[10**9, 1]])).tolist() == [[0, far], [far, 0]]


def test_empty_table_gives_no_rows(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
