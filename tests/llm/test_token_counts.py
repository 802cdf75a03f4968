"""Counts kept up to date by edits equal counts of the final text."""

import random

import pytest

from shelfsense.llm import token_counts


@pytest.mark.parametrize("leaf", [1, 3, 64])
def test_random_edits(monkeypatch, leaf):
    monkeypatch.setattr(token_counts, "LEAF", leaf)
    counts, rng = token_counts.PieceCounts(token_counts.ranks_file(None)), random.Random(leaf)
    for _ in range(300):
        text = "".join(rng.choices("ab '  \n\tslT'1.é!", k=rng.randint(0, 80)))
        tree = token_counts.TokenTree.of(text, counts)
        for _ in range(4):
            start = rng.randint(0, len(text))
            new = "".join(rng.choices("ab 's1 ", k=rng.randint(0, 8)))
            text, _ = tree.replace(text, start, min(len(text), start + rng.randint(0, 9)), new, counts)
            assert tree.tokens[1] == len(counts.encoding.encode_ordinary(text))


def test_edits_of_a_table(spark):
    rows = [(1, "one two three", [(4, 7, "2")]), (2, None, None), (3, "", [(5, 9, "new"), (None, None, "a ")])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}")
    got = {r.doc_id: (r.text, r.n_tokens) for r in token_counts.apply_edits(token_counts.count_tokens(docs)).collect()}
    assert got == {1: ("one 2 three", 3), 2: ("", 0), 3: ("a new", 2)}
