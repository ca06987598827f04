from __future__ import annotations

from tallyhouse.llm import reputation

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
OUTCOMES = ([("bad.shop.org", 1)] * 90 + [("bad.shop.org", 0)] * 10 + [("good.org", 0)] * 300 + [("new.org", 1)] + [("mid.io", 1)] * 30
            + [("mid.io", 0)] * 30 + [(f"h{i}.io", i % 2) for i in range(40)] + [(None, 1), ("x.org", None)])


def test_rules_and_reputation_decide(spark):
    urls = {
        "HTTP://Blog.Example.COM/en/a?x#y": ("blog.example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "https://a.com?/en/": ("a.com", "", None, "allow"),
        "x://bad.shop.org/a\nb#://c": ("bad.shop.org", "/a\nb", None, "block"),
        "https://new.org/": ("new.org", "/", None, "allow"),
        "https://mid.io/": ("mid.io", "/", None, "allow"),
        "bad.shop.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)] * 2, "page_id long, url string, host string, lower int")
    outcomes = spark.createDataFrame(OUTCOMES, "host string, bad int")
    rows = reputation.judge(pages, outcomes, RULES).collect()
    assert len(rows) == 2 * len(urls) and {r.lower for r in rows} == {1}
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]


def test_small_hosts_lean_on_their_domain_more_than_large_ones(spark):
    found = {r.host: r for r in reputation.host_reputations(spark.createDataFrame(OUTCOMES, "host string, bad int")).collect()}
    assert abs(found["bad.shop.org"].share - 0.9) < 0.1 and found["new.org"].share < 0.9 and found["good.org"].share < 0.05
    assert all(0 <= r.lower <= r.share <= 1 for r in found.values()) and found["mid.io"].pages == 60


def test_without_outcomes_all_other_hosts_are_allowed(spark):
    pages = spark.createDataFrame([(1, "https://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, bad int")
    assert reputation.judge(pages, none, RULES).first().verdict == "allow"
    assert reputation.judge(pages.limit(0), none, []).collect() == []


def test_hosts_without_outcomes_follow_their_domain_else_their_suffix(spark):
    outcomes = [(f"s{i}.spam.org", 1) for i in range(20) for _ in range(20)] + [(f"www.fine{i}.org", 0) for i in range(40) for _ in range(20)]
    outcomes += [(f"www.d{i}.bad", 1) for i in range(20) for _ in range(20)]
    urls = {"https://new.spam.org/": "block", "https://new.fine1.org/": "allow", "https://www.unseen.org/": "allow",
            "https://www.unseen.bad/": "block", "https://www.unseen.com/": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls] * 2, "url string")
    found = reputation.judge(pages, spark.createDataFrame(outcomes, "host string, bad int"), []).collect()
    assert len(found) == 2 * len(urls) and {r.url: r.verdict for r in found} == urls


def test_urls_without_a_host_have_no_reputation(spark):
    pages = spark.createDataFrame([(None,), ("no host",), ("https:///path",)], "url string")
    outcomes = spark.createDataFrame([("", 1)] * 200 + [("a.org", 0)] * 50, "host string, bad int")
    assert [r.verdict for r in reputation.judge(pages, outcomes, []).collect()] == ["allow"] * 3


def test_countries_with_shared_labels_addresses_and_ports(spark):
    outcomes = [("www.spam.co.uk", 1)] * 300 + [(f"www.fine{i}.co.uk", 0) for i in range(60) for _ in range(10)]
    outcomes += [("10.0.0.7", 1)] * 200 + [("bad.org:8080", 1)] * 200 + [(f"fine{i}.org", 0) for i in range(60) for _ in range(10)]
    urls = {"https://new.spam.co.uk/": "block", "https://www.other.co.uk/": "allow", "http://10.0.0.7:81/": "block", "http://10.1.0.7/": "allow",
            "http://[::7]:80/": "allow", "http://bad.org/": "block", "http://me@www.bad.org.:90/": "block", "http://new.org:8080/": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = reputation.judge(pages, spark.createDataFrame(outcomes, "host string, bad int"), []).collect()
    assert {r.url: r.verdict for r in found} == urls
    assert {r.host for r in found} >= {"10.0.0.7:81", "me@www.bad.org.:90", "[::7]:80"}
