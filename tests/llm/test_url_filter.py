from carelake.llm import url_filter

SCHEMA = "page_id long, url string, host int, rule string"
URLS = [None, "", "no scheme", "http://", "https://Example.ORG/en/1234?q=/es/", "http://a.b.example.org/es/", "http://example.org/es",
        "ftp://notexample.org/es/", "http://x.com/fr/#a", "http://x.com/de/index", "http://com/de/", "http://xcom/de/",
        "http://example.org", "a://b://c.org/x", "http://h.net/" + "d/" * 5000, "http://x.com/FR/", "http://y.org\n/en/"]


def slow(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, a) for h, p, a in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_equals_rule_by_rule_matching(spark):
    rules = [*url_filter.RULES, ("b.example.org", "/", "allow"), *((f"listed{i}.net", f"/{i}", "block") for i in range(500))]
    urls = URLS + [f"http://www.listed{i}.net/{i + i % 2}" for i in range(100)]
    pages = spark.createDataFrame([(i, u, 1, "x") for i, u in enumerate(urls + URLS)], SCHEMA)
    table = spark.createDataFrame(rules, "host string, path string, action string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, table).collect()}
    assert got == {i: slow(u, rules) for i, u in enumerate(urls + URLS)}
    assert url_filter.judge(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, table.limit(0)).collect()} == {"allow"}
