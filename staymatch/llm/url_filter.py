"""Allow or block URLs using manual rules and host reputation, implemented with native Spark expressions.

Reputation is the fraction of a site's pages that are good. Few sites have enough labelled pages for a reliable
estimate, so beta priors are hierarchical: a site's prior comes from its registered domain, the domain's from its
suffix, and the suffix's from the whole crawl. The prior strength at each level is estimated from the variance
between its members (empirical Bayes).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from staymatch.functions.sql import aggregate, literal, is_in, with_columns
from staymatch.llm.corpus import stored
from staymatch.llm.exact_dedup import ascii_lower
from staymatch.llm.groups import with_group_totals

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_COUNT_AGGREGATES = {"labelled": "sum(labelled)", "good": "sum(good)"}
# Lower and upper bounds on prior strength, as a pseudo-count of labelled pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


@dataclass(frozen=True)
class UrlPolicy:
    """Rules and reputation thresholds for URL filtering.

    ``rules`` maps a host and path prefix, such as "example.org/es/", to "allow" or "block". A rule matches its
    host and all subdomains when the URL's path starts with the prefix. The longest matching rule applies, and
    "block" wins ties. If no rule matches, a URL is blocked when its site's fraction of good pages is below
    ``least_good_share`` at the given ``confidence`` level.
    """

    rules: Mapping[str, str] = field(default_factory=dict)
    least_good_share: float = 0.5
    confidence: float = 0.95
    suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES

    def __post_init__(self):
        if invalid_verdicts := set(self.rules.values()) - {"allow", "block"}:
            raise ValueError(
                f"A rule must allow or block, not {sorted(invalid_verdicts)}"
            )


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first "://" up to "/", "?" or "#", or an empty string if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to "?" or "#", or an empty string if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame, outcomes: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Classify each ``(page_id, url)`` row using the labelled ``(url, good)`` rows in ``outcomes``.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule`` or null, the ``verdict``, and the site's
    registered ``domain``, ``labelled`` page count, posterior mean ``reputation`` and its ``upper_bound``.

    The output has one row per row of ``pages``; extra input columns are ignored. URLs that are null or have no
    "://" are grouped under the empty host. Null outcomes are skipped, and duplicate outcomes are all counted.
    A site without outcomes falls back to its prior. With no outcomes at all, the prior is uniform and blocks nothing.
    """
    parsed_pages = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    site_labels = outcomes.select(
        _normalize_host(extract_host(col("url"))).alias("site"),
        col("good").cast("boolean"),
    )
    label_counts = aggregate(
        site_labels, ["site"], {"labelled": "count(good)", "good": "count_if(good)"}
    )

    def score_sites(sites: DataFrame) -> DataFrame:
        return _with_reputation(
            sites.join(label_counts, "site", "full").fillna(0), policy
        )

    scored_pages = with_group_totals(
        parsed_pages.withColumn("site", _normalize_host(col("host"))),
        ["site"],
        {},
        "page_id, path",
        score_sites,
    )
    return scored_pages.selectExpr(
        "*", f"{_match_rule(policy.rules)} AS fit"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule AS rule",
        f"coalesce(fit.verdict, if(upper_bound < {policy.least_good_share!r}D, 'block', 'allow')) AS verdict",
        "domain",
        "labelled",
        "reputation",
        "upper_bound",
    )


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, which could otherwise be used to evade a host's reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def _match_rule(rules: Mapping[str, str]) -> str:
    """Build SQL for the best rule matching ``host`` and ``path``: a struct with ``rule`` and ``verdict``, or null."""
    rule_structs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        host, slash, path = rule.partition("/")
        fields = (rule, rules[rule], "." + host.encode().lower().decode(), slash + path)
        rule_structs.append(f"struct({', '.join(map(literal, fields))})")
    array_type = "array<struct<rule: string, verdict: string, ending: string, beginning: string>>"
    match_condition = (
        "endswith('.' || host, r.ending) AND startswith(path, r.beginning)"
    )
    return f"get(filter(CAST(array({', '.join(rule_structs)}) AS {array_type}), r -> {match_condition}), 0)"


def _with_domain_and_suffix(sites: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    """Add each site's registered ``domain`` and public ``suffix``. An IP address is its own domain, with no suffix."""
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes} | {2}, reverse=True)
    suffix_exprs = {depth: f"substring_index(site, '.', -{depth})" for depth in depths}
    cases = " ".join(
        f"WHEN {is_in(expr, suffixes)} THEN {depth}"
        for depth, expr in suffix_exprs.items()
    )
    depth_expr = f"CASE {cases} ELSE 1 END"
    is_ip_address = "site RLIKE '^[0-9.]+$' OR startswith(site, '[')"
    return sites.selectExpr(
        "*",
        f"if({is_ip_address}, site, substring_index(site, '.', -1 - {depth_expr})) AS domain",
        f"if({is_ip_address}, '', substring_index(site, '.', -{depth_expr})) AS suffix",
    )


def _with_reputation(sites: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Add the posterior for each ``(site, labelled, good)`` row, propagating priors down from the whole crawl."""
    sites = stored(_with_domain_and_suffix(sites, policy.suffixes))
    domains = stored(aggregate(sites, ["suffix", "domain"], _COUNT_AGGREGATES))
    total_labelled, total_good = (
        total or 0 for total in aggregate(domains, [], _COUNT_AGGREGATES).first()
    )

    leave_one_out_prior = (
        f"(1D + {total_good} - good) / (2D + {total_labelled} - labelled) AS prior"
    )
    level_df = _with_prior_strength(
        stored(
            aggregate(domains, ["suffix"], _COUNT_AGGREGATES).selectExpr(
                "*", leave_one_out_prior
            )
        )
    )
    for child_df, parent_key in ((domains, "suffix"), (sites, "domain")):
        level_df = _with_prior_strength(
            stored(_with_prior(child_df, level_df, parent_key))
        )

    # Spark has no beta quantile, so use the Wilson score bound, which is similarly skewed and stays within [0, 1].
    z = f"{NormalDist().inv_cdf(policy.confidence)!r}D"
    posterior_df = level_df.selectExpr(
        "*", "strength + labelled AS n", "(strength * prior + good) / n AS reputation"
    )
    margin = f"{z} * sqrt(n * reputation * (1 - reputation) + {z} * {z} / 4)"
    return with_columns(
        posterior_df,
        {
            "upper_bound": f"(n * reputation + {z} * {z} / 2 + {margin}) / (n + {z} * {z})"
        },
    )


def _with_prior(child_df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``prior``, the parent's posterior mean excluding the child's own pages to avoid double counting."""
    parent_counts = parent_df.selectExpr(
        join_key, "strength * prior + good AS _good", "strength + labelled AS _labelled"
    )
    prior_expr = "(_good - good) / (_labelled - labelled) AS prior"
    return child_df.join(parent_counts, join_key).selectExpr(
        "* EXCEPT (_good, _labelled)", prior_expr
    )


def _with_prior_strength(level_df: DataFrame) -> DataFrame:
    """Add the prior ``strength`` in pages, from a beta-binomial method-of-moments fit to the whole level."""
    moments = {
        "excess": "sum(pow(good - labelled * prior, 2) - labelled * prior * (1 - prior))",
        "scale": "sum(labelled * (labelled - 1D) * prior * (1 - prior))",
    }
    excess_variance, scale = aggregate(
        level_df.where("labelled > 1"), [], moments
    ).first()
    if not scale:
        strength = _WEAKEST_PRIOR
    else:
        correlation = max(excess_variance / scale, 1 / (1 + _STRONGEST_PRIOR))
        strength = max(1 / correlation - 1, _WEAKEST_PRIOR)
    return level_df.withColumn("strength", lit(strength))
