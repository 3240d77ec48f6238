"""Site rules and the weighted vocabulary. All addresses are made up for the tests."""

from bankpulse.llm.url_filter import UrlPolicy, filter_urls, term_hits

POLICY = UrlPolicy((("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")))


def test_hits_count_only_where_terms_stand_alone():
    policy = UrlPolicy(strict_terms=("warez",), soft_terms=("bet", "win"))
    assert term_hits("http://a.org/bet-win/bet", policy) == (0, 2)
    assert term_hits("http://alphabet.org/window/WAREZ", policy) == (1, 0)
    assert term_hits("", policy) == (0, 0)
    assert term_hits("http://a.org/bet", UrlPolicy(strict_terms=(), soft_terms=())) == (0, 0)


def test_forms_of_a_term_count_as_one():
    assert term_hits("http://free-bets.example.net/", UrlPolicy()) == (0, 2)
    assert term_hits("http://a.org/bet/bets/casinos", UrlPolicy()) == (0, 2)


def test_rules_and_verdicts(spark):
    expected = {
        "http://Example.COM/en/a?b#c": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/x": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://example.com/warez": ("example.com", "/warez", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://notexample.net/es": ("notexample.net", "/es", None, "allow"),
        "http://x.net/es/http://y.com/": ("x.net", "/es/http://y.com/", "net/es/", "block"),
        "http://x.org/free-casino": ("x.org", "/free-casino", None, "block"),
        "http://x.org/casino": ("x.org", "/casino", None, "allow"),
        "x.com/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.org/\nÉ/" + "a" * 100_000: ("x.org", "/\nÉ/" + "a" * 100_000, None, "allow"),
    }
    rows = [(url, "h", 1) for url in expected] + [(None, "h", 2)]
    pages = spark.createDataFrame(rows, "url string, host string, found int")
    found = filter_urls(pages, POLICY).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected[row["page"]["url"]]
    assert filter_urls(pages.limit(0), POLICY).collect() == []
