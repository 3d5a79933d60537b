import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from staymatch.llm import jobs
from staymatch.llm.url_filter import UrlPolicy, classify_urls
from tests.llm.samples import collect_by_id, collect_sorted
from tests.support import get_executed_plan

# All hosts in this file are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/1",
        "://",
        "http://",
        "http:///es/",
        "http://example.org",
        "http://example.org?/es/",
    ),
    *(
        "HTTP://Blog.EXAMPLE.org/es/x#y?z",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://org/",
    ),
    *(
        "http://example.org/en/17",
        "http://example.org/en/27",
        "http://a.com/fr/?u=http://b.com/de/",
        "x://a.com/de/",
    ),
    *("http://ÉA.com/de/\n", "http://u@example.org:80/es/", "http://example.org./es/"),
    "a/b://c.com/de/" + "p" * 99_999,
]


def reference_url_decision(url):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = []
    for rule in jobs.URL_RULES:
        rule_host, _, prefix = rule.partition("/")
        if (host == rule_host or host.endswith(f".{rule_host}")) and path.startswith(
            f"/{prefix}"
        ):
            matching_rules.append(rule)
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, jobs.URL_RULES.get(rule, "allow")


def run_url_filter(spark, pages, outcomes=(), policy=UrlPolicy()):
    pages = spark.createDataFrame(list(pages), "page_id long, url string")
    pages = pages.selectExpr("*", "1 AS host", "2 AS site", "3 AS good", "4 AS _salt")
    return classify_urls(
        pages, spark.createDataFrame(list(outcomes), "url string, good boolean"), policy
    )


def make_outcomes(counts):
    return [
        (f"http://{host}/", i < num_good)
        for host, (num_good, num_pages) in counts.items()
        for i in range(num_pages)
    ]


def test_edge_case_urls_use_longest_matching_rule(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://a.org/"),
        (0, None),
        (0, "http://b.com/de/"),
    ]
    result_df = run_url_filter(
        spark, pages, [(None, None), ("http://a.org/", None)], UrlPolicy(jobs.URL_RULES)
    )
    assert collect_sorted(result_df.select(result_df.columns[:5])) == collect_sorted(
        [(page_id, *reference_url_decision(url)) for page_id, url in pages]
    )
    assert collect_sorted(result_df.select("reputation").distinct()) == [(0.5,)]


def test_sites_with_few_labels_fall_back_to_domain_prior(spark):
    counts = {f"{host}.good{n}.com": (18, 20) for n in range(8) for host in "abc"}
    counts |= {f"{host}.spam{n}.co.uk": (1, 20) for n in range(2) for host in "abc"}
    counts |= {f"{host}.fine{n}.co.uk": (19, 20) for n in range(4) for host in "abc"}
    counts |= {
        "unlucky.good0.com": (0, 2),
        "rotten.good1.com": (20, 400),
        "lucky.spam0.co.uk": (1, 1),
    }
    expected = {
        "unlucky.good0.com/": ("good0.com", "allow"),
        "rotten.good1.com/": ("good1.com", "block"),
        "me@ROTTEN.good1.com.:8080/": ("good1.com", "block"),
        "rotten.good1.com/vetted/": ("good1.com", "allow"),
        "a.spam1.co.uk/": ("spam1.co.uk", "block"),
        "new.fine0.co.uk/": ("fine0.co.uk", "allow"),
        "unheard.of/": ("unheard.of", "allow"),
        "10.0.0.1/": ("10.0.0.1", "allow"),
    }
    pages = enumerate(
        f"http://{host_path}"
        for host_path in [*expected, "new.spam1.co.uk/", "lucky.spam0.co.uk/"]
    )
    policy = UrlPolicy({"good1.com/vetted/": "allow"})
    results = (
        run_url_filter(spark, pages, make_outcomes(counts), policy)
        .sort("page_id")
        .collect()
    )
    assert [(row.domain, row.verdict) for row in results[:8]] == list(expected.values())
    assert (
        results[8].reputation < 0.15
        and results[8].reputation < results[9].reputation < 0.5 < results[5].reputation
    )


def test_prior_is_learned_and_upper_bound_approximates_beta_quantile(spark):
    rng = random.Random(0)
    true_rates = {f"h{i}.one.com": rng.betavariate(14, 6) for i in range(400)}
    counts = {
        host: (rng.binomialvariate(30, rate), 30) for host, rate in true_rates.items()
    }
    pages = enumerate(f"http://{host}/" for host in true_rates)
    result_pdf = (
        run_url_filter(spark, pages, make_outcomes(counts)).sort("page_id").toPandas()
    )
    good_counts = np.array([num_good for num_good, _ in counts.values()])
    np.testing.assert_allclose(
        result_pdf.reputation, (14 + good_counts) / 50, atol=0.03
    )
    quantiles = np.quantile(
        np.random.default_rng(0).beta(14 + good_counts, 36 - good_counts, (5000, 400)),
        0.95,
        axis=0,
    )
    np.testing.assert_allclose(result_pdf.upper_bound, quantiles, atol=0.03)


def test_rule_length_ties_resolve_to_block_and_unknown_verdicts_are_rejected(spark):
    policy = UrlPolicy({"a.org/": "allow", "org/ab": "block"})
    assert run_url_filter(spark, [(0, "http://a.org/ab")], policy=policy).first()[
        3:5
    ] == ("org/ab", "block")
    with pytest.raises(ValueError, match="allow or block"):
        UrlPolicy({"org/": "deny"})


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], [("http://a.org/", True)]).isEmpty()


def test_url_job_applies_rules_without_python_udfs(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    result_df = jobs.url_verdicts(spark, data_dir)
    assert collect_by_id(result_df.select(result_df.columns[:5])) == {
        page["page_id"]: reference_url_decision(page["url"]) for page in pages
    }
    assert result_df.where("labelled > 0").count() > len(pages) / 2 and not re.search(
        "Python|Arrow", get_executed_plan(result_df)
    )
