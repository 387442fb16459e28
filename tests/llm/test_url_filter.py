"""Verdicts on addresses made up for these tests."""

from __future__ import annotations

from tabscope.llm.url_filter import judge_urls, mine_rules

SCHEMA = "page_id long, url string, host string, verdict string, tokens string"


def test_given_rules_win_and_mined_rules_judge_the_rest(spark):
    given = [("https://a.org/x", "a.org", "/x", "org/", "allow"), ("HTTP://Sub.Example.ORG/es/1?q=/en/1#x", "sub.example.org", "/es/1", "example.org/es/", "block"),
             ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"), ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
             ("https://x.com/de/", "x.com", "/de/", "com/de/", "block"), ("https://x.com/De/", "x.com", "/De/", None, None), ("https://org/", "org", "/", "org/", "allow"),
             ("https://notorg/", "notorg", "/", None, None), ("https://a.org?x", "a.org", "", None, None), ("a.org/x", "", "", None, None), ("", "", "", None, None),
             (None, "", "", None, None), ("x://y.com:80/fr/a\nb", "y.com:80", "/fr/a\nb", None, None)]
    rows = [(i, g[0], "x", "x", "x") for i, g in enumerate(given)]
    more = [f"https://spam{i}.com/de/buy/now?id={i}" for i in range(60)] + [f"https://news{i}.com/fr/story/{i}" for i in range(60)]
    rows += [(100 + i, u, None, None, None) for i, u in enumerate(more)]
    rows += [(300, "http://z.net/buy/now", None, None, None), (301, "http://z.net/story/9", None, None, None), (None, given[0][0], None, None, None)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, (url, host, path, rule, verdict) in enumerate(given):
        r = found[i]
        assert (r.url, r.host, r.path, r.rule) == (url, host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert (found[300].verdict, found[301].verdict, found[None].verdict) == ("block", "allow", "allow")


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_telling_tokens_are_mined(spark):
    """Addresses with many long words, of which only a short one goes with the verdict."""
    words = ["abcdefghij"[:9] + chr(97 + i) * 3 for i in range(14)]
    rows = [([f"path:{w}" for w in words] + [f"path:{'de' if i % 2 else 'fr'}"], "block" if i % 2 else "allow") for i in range(200)]
    found = {(tuple(r.tokens), r.verdict) for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()}
    assert (("path:de",), "block") in found and (("path:fr",), "allow") in found
    assert all("path:de" in tokens or "path:fr" in tokens for tokens, _ in found)
