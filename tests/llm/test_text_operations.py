"""Text operations against brute force on small made-up rows, odd ones included."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsense.llm import decontamination, language_model, line_cleaning, mixing, privacy, quality, warc
from shelfsense.llm.alignment import common_length

RNG = random.Random(3)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 9))) for _ in range(3000)]


def prose(n, rng=RNG):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("text", ["", "a b", "a a a a a a a", "a b c d e f a b c d e x", "a b c d e " * 3])
def test_repeated_window_words(spark, text):
    w = text.split()
    windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
    column = line_cleaning.repeated_window_words(F.array(*map(F.lit, w)).cast("array<string>"))
    assert spark.range(1).select(column).first()[0] == len(covered)


def test_failing_lines_go_and_documents_of_them_are_rejected(spark):
    good = "The shop opens at nine and closes at five."
    menu = "Home | News | Sport | Weather | Contact"
    rows = line_cleaning.clean_lines(table(spark, [f"{good}\n{good}\n{menu}", f"{menu}\n{menu}\n{good}", None, ""])).orderBy("doc_id").collect()
    assert [r.keeps_text for r in rows] == [True, False, False, False]
    assert rows[0].clean_text == f"{good}\n{good}"
    assert [x.failure for x in rows[0].lines] == [None, None, "navigation"]


def test_personal_data_positions(spark):
    # Made-up addresses and numbers; the card number is the usual test number.
    text = "é a@b.org_c@d.com 999.1.1.1 10.0.0.1 +1 (234) 567-8901, 4111 1111 1111 1111 4111 1111 1111 1112"
    spans = privacy.find_personal_data(table(spark, [text, None])).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.end]) for s in spans[0].spans] == [
        ("email", "a@b.org"), ("email", "_c@d.com"), ("ip", "10.0.0.1"), ("phone", "+1 (234) 567-8901")]
    assert spans[1].spans == []


def test_terms_that_reveal_an_address_are_found(spark):
    texts = [f"{prose(40)} Zorbulon a@b.org {prose(40)}" for _ in range(6)] + [prose(300) for _ in range(20)]
    rows = privacy.find_personal_data(table(spark, texts)).collect()
    assert {s.value for r in rows for s in r.revealing} == {"zorbulon"}
    clean = privacy.sanitise(table(spark, texts)).collect()
    assert len(clean) == len(texts) and not any("Zorbulon" in r.text or "@" in r.text for r in clean)


def test_revealing_terms_go_wherever_they_stand(spark):
    # Made-up name and address; the name stands near the address and far from it.
    texts = [f"ZORBULON {prose(60)} Zorbulon a@b.org {prose(60)} zorbulon" for _ in range(6)] + [prose(300) for _ in range(60)]
    limits = {"general_at": 0.5, "remove_at": 0.6}
    rows = privacy.find_personal_data(table(spark, texts), **limits).filter("doc_id < 6").collect()
    for r in rows:
        uses = [s for s in r.revealing if s.value == "zorbulon"]
        assert [texts[r.doc_id][s.start : s.end] for s in sorted(uses)] == ["ZORBULON", "Zorbulon", "zorbulon"]
    assert not any("zorbulon" in r.text.lower() for r in privacy.sanitise(table(spark, texts), **limits).collect())


def test_quality_model_tells_unseen_noise_from_prose(spark):
    texts = [prose(60) if i % 2 else " ".join(w + "&&&" for w in prose(60).split()) for i in range(400)] + [None, ""]
    docs = table(spark, texts)
    weights = quality.train(docs, spark.createDataFrame([(i, i % 2) for i in range(0, 300)], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in quality.score(docs, weights).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400))
    assert 0 <= scores[400] == scores[401] <= 1


def test_mix_stays_within_one_block_of_the_target():
    shares = mixing.whole_shares({"a": 0.5, "b": 0.3, "c": 0.1999, "d": 0.0001})
    slots, period = mixing.pfair_slots(shares), sum(shares.values())
    assert sorted(x for s in slots.values() for x in s) == list(range(period))
    for source, own in slots.items():
        had = 0
        for t in range(period):
            had += t in own
            assert abs(had - shares[source] * (t + 1) / period) < 1


def test_every_document_has_one_place_in_the_mix(spark):
    rows = [(i, None if i % 50 == 0 else "big" if i % 3 else f"s{i % 4}", prose(20)) for i in range(400)] + [(None, "x", None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), block_chars=500).collect()
    assert len(mixed) == len(rows)
    by_slot = {r.slot: {x.source or "" for x in mixed if x.slot == r.slot} for r in mixed}
    assert all(len(s) == 1 for s in by_slot.values())


def test_common_length():
    assert common_length("ABCBDAB", "BDCABA") == 4
    assert common_length("", "abc") == common_length("abc", "") == 0


def test_reworded_items_are_found_and_clean_documents_left_alone(spark):
    item = prose(40)
    reworded = item.split()
    reworded[5], reworded[17] = "other", "words"
    texts = [f"{prose(70)} {item} {prose(70)}", f"{prose(33)} {' '.join(reworded)} {prose(9)}", None, *[prose(200) for _ in range(30)]]
    items = spark.createDataFrame([(7, item), (8, prose(30)), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), items).collect()} == {(0, 7), (1, 7)}
    assert decontamination.without_leaks(table(spark, texts), items).count() == len(texts) - 2


def test_long_items_are_found(spark):
    item = prose(400)
    texts = [f"{prose(50)} {item} {prose(90)}", *[prose(500) for _ in range(20)]]
    items = spark.createDataFrame([(1, item), (2, prose(30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.common) for r in decontamination.find_leaks(table(spark, texts), items).collect()] == [(0, 1, 1.0)]


def test_archives_give_back_every_page(spark, tmp_dir):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (-4, "v", ""), (9, "w", "z" * 5000)]
    source = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(source, f"{tmp_dir}/first", shard_bytes=2000, roll_bytes=300)
    rows = {r.page_id: (r.record_type, r.refers_to, r.payload) for r in warc.read_archives(spark, f"{tmp_dir}/first").collect()}
    assert rows == {
        1: ("revisit", 2, None), 2: ("response", None, "<p>é</p>"), 3: ("response", None, ""), -4: ("revisit", 3, None), 9: ("response", None, "z" * 5000)}
    again = warc.write_archives(source.repartition(3), f"{tmp_dir}/second", shard_bytes=2000, roll_bytes=300)
    assert {(r.file, r.sha256) for r in manifest.collect()} == {(r.file, r.sha256) for r in again.collect()}


def test_likely_texts_score_higher(spark):
    texts = [prose(100, random.Random(i)) for i in range(60)] + ["zzqx " * 50, None]
    letters = random.Random(0)
    odd = next(i for i in range(60) if zlib.crc32(str(i).encode()) % 7 == 2)  # held out, so its words are unknown
    texts[odd] = " ".join("".join(letters.choices("bcdfghjkqxz0123456789", k=7)) for _ in range(50))
    rows = {r.doc_id: r for r in language_model.score_texts(table(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[61].n_tokens == 1
    assert rows[60].held_out or rows[60].n_known == rows[60].n_tokens
    assert all(r.score < 0 for r in rows.values())
    assert rows[odd].held_out and rows[odd].bits_per_byte > max(rows[i].bits_per_byte for i in range(60) if i != odd)
    assert re.fullmatch(r"\d+", str(rows[0].train_tokens))


def test_order_of_words_counts(spark):
    """Texts of the same words differ in score when one has them in an order that the corpus never has."""
    usual = "old ships carry heavy cargo over calm water " * 20
    turned = " ".join(reversed(usual.split()))
    held_out = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts = [usual] * 60
    texts[held_out[0]] = turned
    rows = {r.doc_id: r for r in language_model.score_texts(table(spark, texts)).collect()}
    ordered, other = rows[held_out[1]], rows[held_out[0]]
    assert ordered.held_out and other.held_out and ordered.base_score == pytest.approx(other.base_score)
    assert ordered.score > other.score / 2


def test_one_sided_counts_give_finite_estimates():
    table = np.zeros((2, language_model.SLOTS), np.float32)
    table[1] = 1e8
    slots = np.zeros((language_model.ORDERS, 3), np.int64)
    for lean in language_model.leanings(table):
        x = lean[slots]
        assert (x > 0).all() and np.isfinite(x).all()
        assert np.isfinite(language_model.Mixer().predict(x, language_model.gates(x, 0))[1]).all()


def test_columns_named_like_helpers_stay(spark):
    # Made-up address; the other columns have names that the operators use themselves.
    docs = table(spark, ["write to a@b.org", None]).withColumns({c: F.lit(c) for c in ("text_hash", "found_id", "placed_id", "source")})
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns and "@" not in clean.filter("doc_id = 0").first().text
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "block", "slot", "place"]
    assert {r.placed_id for r in mixed.collect()} == {"placed_id"}


def test_all_documents_shape_the_space_of_passages(spark):
    """Also those without an id."""
    item = prose(40)
    texts = [f"{prose(70)} {item[: 5 * i]}" for i in range(20)]
    vocabulary = decontamination.Vocabulary(decontamination.plain_words([item])[0])
    docs = table(spark, texts)
    weights = decontamination.inverse_frequencies(docs, vocabulary)
    nameless = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    spaces = [decontamination.latent_terms(d, [item], vocabulary, weights) for d in (docs, nameless)]
    assert np.allclose(*spaces, atol=1e-4)
