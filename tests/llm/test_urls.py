"""Verdicts on web addresses; all names and texts are made up for the tests."""

import random
import re

import pytest

from ratewise.llm.urls import NameModel, Rule, judge_urls, learn_names

RULES = [Rule("allow", "com"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "net", "/es/")]


@pytest.fixture(scope="module")
def model():
    return NameModel({"the": 5000, "river": 40, "green": 60, "a": 3000, "best": 90, "in": 900, "is": 900, "land": 50}, 20_000)


def test_names_split_into_the_likeliest_words(model):
    assert model.split("bestcasinoriver") == ("best", "casino", "river")
    assert model.split("greenland") == ("green", "land")
    assert model.split("qxzv") == ("qxzv",)
    assert model.split("") == ()


def test_words_of_hosts_and_paths_decide(model):
    assert model.log_odds(["best", "casino"]) > 0 > model.log_odds(["river", "qxzv"] * 200)
    assert model.log_odds(["adult", "education", "college"]) < 0
    assert model.log_odds([]) < 0


def expected(url, rules):
    """Host, path and rule by plain string work."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best


def test_the_longest_rule_decides(spark, model):
    rng = random.Random(4)
    hosts = ["shop.com", "www.shop.com", "a.WWW.shop.com", "myshop.com", "com", "é.net", "dot.", "", "a..net", "x.org:80", "bestcasino.org"]
    tails = ["", "/", "/en/", "/en/1?a=/es/", "/es/2#x", "/en", "?u=http://b.net/es/", "#/es/", "/fr/://x", "\n/en/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{t}" for h in hosts for t in tails]
    urls += [None, "", "shop.com/en/", "://", "a://b://shop.com/en/", "http://" + "x" * 100_000 + ".net/es/"]
    rows = [(i % 50 or None, u, "host", 1.0) for i, u in enumerate(urls)]
    df = spark.createDataFrame(rows + rows[:1], "page_id int, url string, Host string, row double")
    got = judge_urls(df, model, RULES)
    assert got.columns == ["page_id", "url", "host", "row", "path", "rule", "verdict"]
    found = got.collect()
    assert len(found) == len(urls) + 1
    for r in found:
        host, path, rule = expected(r.url, RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path), r.url
        assert r.verdict == (rule.verdict if rule else "block" if "casino" in host else "allow"), r.url


def test_words_are_counted_over_all_texts(spark):
    texts = [("The river.",), ("the RIVER, é",), (None,), ("",), ("x" * 30,)]
    df = spark.createDataFrame(texts, "text string")
    model = learn_names(df)
    assert (model.words, model.total) == ({"the": 2, "river": 2, "é": 1}, 5)
    nothing = learn_names(df.limit(0))
    assert judge_urls(df.select(df.text.alias("url")), nothing).where("verdict = 'allow'").count() == 5
    assert judge_urls(df.select(df.text.alias("url")).limit(0), nothing).count() == 0
