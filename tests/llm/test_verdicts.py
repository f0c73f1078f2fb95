"""Verdicts on hosts and URLs, with hand-worked rows."""

from cohortscreen.llm import quality_rules, url_filter

GOOD = " ".join(f"word{i}" for i in range(60))


def test_documents_of_a_failing_host_are_rejected(spark):
    def of(host, failing, passing):
        return [(host, "short")] * failing + [(host, GOOD)] * passing

    rows = of("spam", 96, 4) + of("small", 4, 1) + of(None, 9, 1)
    for i in range(10):
        rows += of(f"good{i}", 10, 90)
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    judged = quality_rules.judge(documents).collect()
    assert len(judged) == len(rows)

    passing = [r for r in judged if not r.base_failed]
    kept = {host: {r.kept for r in passing if r.host == host} for host in ("spam", "small", "good3", None)}
    # 4 of 5 failures are above the limit of 0.75, but too few to tell the small host from the others.
    assert kept == {"spam": {False}, "small": {True}, "good3": {True}, None: {True}}
    assert not any(r.kept for r in judged if r.base_failed)
    rates = {r.host: r.host_failure_rate for r in judged}
    assert 0.94 < rates["spam"] < 0.96 and 0.6 < rates["small"] < 0.75


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1")]
    expected = {
        "https://WWW.Example.org/es/a?b#c": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.net/es/": ("example.net", "/es/", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    urls = [*expected, None, "http://example.org/en/2"]  # repeated rows are judged one by one
    pages = spark.createDataFrame([(u, "own", i) for i, u in enumerate(urls)], "url string, host string, page_id long")
    judged = url_filter.judge_urls(pages, rules, default="block").collect()
    assert sorted(r.page_id for r in judged) == list(range(len(urls)))
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.url] for r in judged)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
