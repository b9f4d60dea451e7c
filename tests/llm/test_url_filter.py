"""Verdicts on made-up web addresses."""

import itertools
import math
import re

import pytest
from pyspark.sql import functions as F

from climetric.llm import url_filter
from climetric.llm.url_filter import WordModel

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
URLS = [
    "https://Lake.Example.net/en/1", "http://example.net/en", "http://example.net", "http://example.net/EN/", "x://net/", "http://anet/", "http://a.org/fr/x?y=/de/",
    "http://shop.example.com/de/#top", "http://example.com/den/", "http://a.b?c/d", "http://a.b#://c/d", "no address", "", None, "://", "http://É.org/fr/", "a\nb://C/\nd",
]


def plain_parts(url: str | None) -> tuple[str, str, str | None]:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fitting, key=len, default=None)


def pages(spark, urls, html="the lake and the wind, the free time and a win"):
    return spark.createDataFrame([(i, url, html, "x") for i, url in enumerate(urls)], "page_id long, url string, html string, verdict string")


def test_hosts_paths_and_rules(spark):
    rows = url_filter.judged_urls(pages(spark, URLS), RULES).collect()
    assert {row["page_id"]: (row["host"], row["path"], row["rule"]) for row in rows} == {i: plain_parts(url) for i, url in enumerate(URLS)}
    assert all(row["verdict"] == RULES.get(row["rule"], "allow") for row in rows)


def test_words_of_a_label_are_the_most_likely_of_all_cuts():
    counts = {"the": 50, "rapist": 1, "therapist": 9, "free": 20, "casino": 5, "win": 8, "in": 30, "a": 40, "cas": 1, "now": 9, "no": 20, "w": 1}
    model = WordModel({word: math.log(n / 300) for word, n in counts.items()}, 300.0)
    for label in ("therapist", "freecasinowin", "winnow", "ainthe", "zzfreezz"):
        cuts = (c for size in range(len(label)) for c in itertools.combinations(range(1, len(label)), size))
        ways = [[label[a:b] for a, b in itertools.pairwise((0, *cut, len(label)))] for cut in cuts]
        best = max(sum(map(model.share, way)) for way in ways)
        assert math.isclose(sum(map(model.share, model.split(label))), best)
    assert model.split("therapist") == ["therapist"]
    assert model.split("freecasinowin") == ["free", "casino", "win"]


@pytest.mark.parametrize("hot", [1, 400])
def test_sites_named_after_unwanted_words_are_blocked_whatever_else_is_frequent(spark, hot):
    good = [f"https://www.{name}.example.org/en/{i}" for i in range(30) for name in ("laketime", "windand", "thewind")]
    bad = [f"https://{name}.example.org/en/{i}" for i in range(3) for name in ("freecasinowin", "winpoker", "bets.thelake")]
    found = url_filter.judged_urls(pages(spark, good[:1] * hot + good + bad), {}).select("host", "verdict").distinct().collect()
    verdicts = dict(map(tuple, found))
    assert len(found) == 6 and {host for host, verdict in verdicts.items() if verdict == "block"} == {url.split("/")[2] for url in bad}


def test_the_classifier_learns_from_given_labels(spark):
    rows = [(["good", "site"], False), (["fine", "site"], False), (["bad", "site"], True), (["bad", "shop"], True), (["odd"], None)]
    model = url_filter.train(spark.createDataFrame(rows, "url_words array<string>, blocked boolean"))
    assert model.score(["bad"]) > 0 > model.score(["good", "site"]) and model.score(["odd"]) == model.score([])


def test_an_empty_table_gives_no_rows(spark):
    assert url_filter.judged_urls(pages(spark, ["x"]).where(F.lit(False)), RULES).count() == 0
