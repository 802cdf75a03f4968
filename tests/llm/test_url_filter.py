"""Address rules against a plain reading of them, name splitting against all splits, and the word model."""

from itertools import product
from math import log

import pytest
from pyspark.sql import functions as F

from shelfsense.llm import url_filter


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark, 1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c in url_filter.UPPER else c for c in host), slash + path


def plain_rule(host, path):
    fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


URLS = [
    "http://a.EXAMPLE.com/en/1", "http://www.example.com/en/1?x", "https://example.com/de/", "http://example.com", "http://com/", "http://xcom/",
    "http://b.net/es/9#top", "http://b.net/fr", "http://b.net/fr/", "http://b.org/a://b/c", "http://É.Com/en/\nx", "", None, "no scheme/", "://", "://net/fr/x",
    "http://a.com?q=/en/", "x://c.org#://d.com/", "http://myexample.com/en/",
]


def test_parts_and_rules(spark):
    table = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "i int, url string")
    host, path = url_filter.host_and_path(F.col("url"))
    rows = table.select("i", host.alias("h"), path.alias("p")).select("*", url_filter.fitting_rule(F.col("h"), F.col("p"), url_filter.RULES).alias("r"))
    for r in rows.collect():
        assert (r.h, r.p) == plain_parts(URLS[r.i])
        assert (tuple(r.r) if r.r else (None, None)) == plain_rule(r.h, r.p)


@pytest.mark.parametrize("name", ["cheappills", "pillscheap", "aab", "x", "qqqq", "cheapqpills"])
def test_split_is_the_likeliest_of_all(name):
    uses, total = {"cheap": 50, "pills": 40, "pill": 90, "s": 5, "a": 30, "ab": 20, "he": 70}, 1000

    def chance(words):
        return sum(log(uses[w] / total) if w in uses else -log(total) - log(10) * len(w) for w in words)

    splits = []
    for cuts in product([0, 1], repeat=len(name) - 1):
        words = [name[0]]
        for cut, c in zip(cuts, name[1:]):
            words = [*words, c] if cut else [*words[:-1], words[-1] + c]
        splits.append(chance(words))
    found = url_filter.best_split(name, uses, total)
    assert "".join(found) == name and chance(found) == pytest.approx(max(splits))


def test_unwanted_words_and_their_company_are_blocked(spark):
    html = "<p class='spamfree'>the daily news of the garden club and cheap pills</p><script>casino()</script>" * 3
    pages = [(i, f"http://{h}.org/{p}/{i}", html) for i, (h, p) in enumerate(
        [("dailynews", "en"), ("gardenclub", "en"), ("thegarden", "de"), ("thenews", "de")] * 10 + [("cheappills", "offer"), ("casino", "offer")] * 3)]
    pages += [(100, "http://lucky.org/offer/1", None), (101, None, html), (102, "http://unknownname.org/en/", ""), (0, pages[0][1], html)]
    table = spark.createDataFrame([(*p, 1, "x") for p in pages], "page_id long, url string, html string, words int, host string")
    rows = url_filter.judge_addresses(table).collect()
    assert len(rows) == len(pages)
    assert {r.page_id for r in rows if r.verdict == "block"} == {*range(40, 46), 100}


def test_parts_of_names_are_counted_alike_at_any_size(spark, monkeypatch):
    pages = spark.createDataFrame([("<b>One two</b> one",), (None,), ("TWO three",)], "html string")
    parts = spark.createDataFrame([("one",), ("two",), ("four",)], "word string")
    few = set(url_filter.word_counts(pages, parts).collect())
    monkeypatch.setattr(url_filter, "SENT_PARTS", 0)
    assert few == set(url_filter.word_counts(pages, parts).collect()) == {("one", 2), ("two", 2)}


def test_empty_table_gives_no_rows(spark):
    assert url_filter.judge_addresses(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
