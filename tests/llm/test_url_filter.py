"""URL verdicts: rules against a plain reading of them, and trees on planted labels."""

from __future__ import annotations

import posixpath
import re

from tests.conftest import scale_folder
from tillbook.llm.queries import URL_RULES
from tillbook.llm.url_filter import judge_urls


def plain(url, rules):
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def check(pages, rules):
    got = judge_urls(pages, rules, trees=3).collect()
    urls = sorted((str(r.page_id), *map(str, plain(r.url, rules))) for r in pages.collect())
    assert sorted((str(r.page_id), r.host, r.path, str(r.rule), r.verdict if r.rule else "None") for r in got) == urls
    assert {r.verdict for r in got} <= {"allow", "block"}
    return got


def test_table(spark):
    check(spark.read.parquet(posixpath.join(scale_folder(), "pages.parquet")).select("page_id", "url"), URL_RULES)


def test_trees_learn_from_ruled_urls(spark):
    rows = [(i, f"http://a{i % 7}.good.org/story/{i % 5}", "x") for i in range(300)]
    rows += [(1000 + i, f"http://b{i % 7}-x-9{i}.bad.biz/{i}{i}{i}?a={i}&b=2&c=3", "x") for i in range(300)]
    rows += [(5000, "http://c-x-933.other.biz/777888?a=4&b=2&c=3", "x"), (5001, "http://a3.kind.org/story/3", "x")]
    odd = [None, "", "no scheme", "HTTP://GOOD.ORG", "x://good.org?/no", "x://notgood.org/", "x://É.good.ORG/É#/a?b", "x:///p", "a://b://c/d"]
    rows += [(6000 + i, u, "x") for i, u in enumerate(odd)] + [(None, "http://good.org/", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: r.verdict for r in check(pages, [("good.org/", "allow"), ("bad.biz/", "block")])}
    assert (got[5000], got[5001]) == ("block", "allow")
    check(pages, [("good.org/", "block")])
    check(pages.limit(0), [("good.org/", "block")])
    check(pages, [])
