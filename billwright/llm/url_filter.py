"""Rule-based URL filtering that propagates blocks to redirect and canonical aliases."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns
from billwright.llm.components import connected_components
from billwright.llm.frames import checkpoint, pack_rows, unpack_rows
from billwright.operators.joins import lookup_join
from billwright.sources.schemas import create_literal_df

# Captures link and meta tags in group 1. Comments and scripts are matched only to skip them.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_TAG = r"(?is)^link(?=.*\srel\s*=\s*[\x22\x27]?canonical\b)"
_REFRESH_TAG = r"(?is)^meta(?=.*\shttp-equiv\s*=\s*[\x22\x27]?refresh\b)"
_ATTRIBUTE_VALUE = r"\s*=\s*[\x22\x27]?\s*([^\x22\x27\s]+)"


def build_url_rules(
    spark: SparkSession, *, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A table of rules (``host``, ``path``, ``verdict``) from texts like ``example.org/es/``."""
    rules = []
    for verdict, patterns in (("allow", allow), ("block", block)):
        for pattern in patterns:
            host, slash, rest = pattern.partition("/")
            rules.append((host, slash + rest, verdict))
    return create_literal_df(spark, rules, "host STRING, path STRING, verdict STRING")


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``verdict`` column (``allow`` or ``block``) based on each row's ``url``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest matching rule applies, and ``allow`` wins ties.

    ``links`` (``url``, ``target``) holds redirects and canonical links from
    :func:`extract_page_links` or a crawler log. URLs in the same connected component are aliases.
    A URL with no matching rule is blocked if a rule blocks any of its aliases, even one absent from
    ``pages``, and is allowed otherwise. An explicitly allowed URL never inherits a block.

    Also adds ``host``, ``path``, ``rule`` (the applied rule's host and path, or null) and
    ``blocked_alias`` (the first alias a block was inherited from, or null).

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Links to or from
    such URLs are ignored, as are rules without a host. A rule with a null path matches all paths.
    Duplicate pages are each classified; duplicate rules and links count once. Any input may be
    empty.
    """
    rules, max_depth = _validate_rules(rules)
    components = connected_components(
        links.selectExpr(_normalize_url("url"), _normalize_url("target"))
    )
    nodes = components.selectExpr(
        "node AS address", "component", "concat('://', node) AS url"
    )
    blocked_components = checkpoint(
        _with_matching_rule(
            nodes.select(
                "address", "component", *aliased_columns(**_parse_host_and_path("url"))
            ),
            rules,
            max_depth,
        )
        .filter("ruled = 'block'")
        .groupBy("component")
        .agg(*aliased_columns(alias="min(address)"))
    )
    blocked_urls = checkpoint(
        lookup_join(nodes, blocked_components, ["component"]).select("address", "alias")
    )

    packed = pack_rows(
        pages, address=_normalize_url("url"), **_parse_host_and_path("url")
    )
    joined = lookup_join(
        _with_matching_rule(packed, rules, max_depth),
        blocked_urls,
        ["address"],
        "left",
        profile=packed,
    )
    return unpack_rows(
        joined.selectExpr(
            "*",
            "coalesce(ruled, IF(alias IS NULL, 'allow', 'block')) AS verdict",
            "IF(ruled IS NULL, alias, NULL) AS blocked_alias",
        ),
        *("host", "path", "rule", "verdict", "blocked_alias"),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as (``url``, ``target``).

    Relative targets are resolved against the page URL. Pages without HTML produce no rows.
    """
    canonical_expr = (
        rf"regexp_extract(tag, r'{_CANONICAL_TAG}.*?\shref{_ATTRIBUTE_VALUE}')"
    )
    refresh_expr = rf"regexp_extract(tag, r'{_REFRESH_TAG}.*?\burl{_ATTRIBUTE_VALUE}')"
    return (
        pages.selectExpr(
            "url", f"explode(regexp_extract_all(html, r'{_HEAD_TAGS}')) AS tag"
        )
        .selectExpr(
            "url",
            f"replace(concat({canonical_expr}, {refresh_expr}), '&amp;', '&') AS href",
        )
        .filter("href <> ''")
        .selectExpr("url", f"{_resolve_url('url', 'href')} AS target")
    )


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Validate verdicts and return the normalized rules and the maximum host label count."""
    rules = rules.filter("host <> ''").selectExpr(
        f"{_ascii_lower('host')} AS domain",
        "coalesce(path, '') AS prefix",
        "verdict AS ruled",
    )
    max_depth, invalid_count = rules.selectExpr(
        "max(size(split(domain, '[.]')))",
        "count_if(ruled IS NULL OR ruled NOT IN ('allow', 'block'))",
    ).first()
    if invalid_count:
        raise ConfigurationError(
            f"{invalid_count} URL rules say neither allow nor block"
        )
    return rules, max_depth or 1


def _with_matching_rule(df: DataFrame, rules: DataFrame, max_depth: int) -> DataFrame:
    """Add the best matching ``rule`` and its verdict, ``ruled``, for each row's host and path.

    Each URL is exploded into join keys: its domain suffixes, paired with its path truncated to each
    prefix length in that domain's rules. The cost therefore does not grow with the number of rules,
    even for a single site.
    """
    domains_expr = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    prefix_lengths = rules.groupBy("domain").agg(
        *aliased_columns(lengths="collect_set(length(prefix))")
    )
    url_domains = df.selectExpr(
        "host", "path", f"explode(array_distinct({domains_expr})) AS domain"
    )
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    candidates = lookup_join(url_domains, prefix_lengths, ["domain"]).selectExpr(
        "host", "path", "domain", f"explode({prefixes_expr}) AS prefix"
    )
    best_matches = checkpoint(
        lookup_join(candidates, rules, ["domain", "prefix"])
        .withColumn("rule", F.concat("domain", "prefix"))
        .groupBy("host", "path")
        .agg(*aliased_columns(best="min(struct(-length(rule), ruled, rule))"))
        .select("host", "path", "best.rule", "best.ruled")
    )
    return lookup_join(df, best_matches, ["host", "path"], "left")


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _parse_host_and_path(url: str) -> dict[str, str]:
    return {
        "host": _ascii_lower(f"coalesce(regexp_extract({url}, '://([^/?#]*)'), '')"),
        "path": f"coalesce(regexp_extract({url}, '://[^/?#]*([^?#]*)'), '')",
    }


def _normalize_url(url: str) -> str:
    """Build SQL that strips the scheme, fragment and UTM parameters (null if there is no host)."""
    host, path = _parse_host_and_path(url).values()
    query_params = f"split(regexp_extract({url}, '://[^?#]*[?]?([^#]*)'), '&')"
    query = f"array_join(filter({query_params}, p -> p <> '' AND NOT startswith(p, 'utm_')), '&')"
    host_and_path = f"concat(nullif({host}, ''), coalesce(nullif({path}, ''), '/'))"
    return f"concat({host_and_path}, coalesce(concat('?', nullif({query}, '')), ''))"


def _resolve_url(base: str, reference: str) -> str:
    """Build SQL that resolves ``reference`` against the ``base`` URL, per RFC 3986."""
    extract_prefix = f"regexp_extract({base}, '(?s)^({{}})')".format
    origin = extract_prefix(".*?://[^/?#]*")
    reference_path = f"regexp_extract({reference}, '^([^?#]*)')"
    base_dir = f"regexp_extract({base}, '://[^/?#]*+([^?#]*)/')"
    path = f"IF(startswith({reference}, '/'), {reference_path}, concat({base_dir}, '/', {reference_path}))"
    normalized_path = rf"""
        aggregate(
            split(substr(regexp_replace({path}, r'(/[.][.]?)\z', '$1/'), 2), '/'),
            CAST(array() AS ARRAY<STRING>),
            (kept, step) -> CASE step
                WHEN '.' THEN kept
                WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
                ELSE array_append(kept, step)
            END,
            kept -> concat('/', array_join(kept, '/'))
        )
    """
    return f"""
        CASE
            WHEN {reference} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN {reference}
            WHEN startswith({reference}, '//') THEN concat({extract_prefix('[^:]*:')}, {reference})
            WHEN startswith({reference}, '#') THEN concat({extract_prefix('[^#]*')}, {reference})
            WHEN startswith({reference}, '?') THEN concat({extract_prefix('[^?#]*')}, {reference})
            ELSE concat({origin}, {normalized_path}, substr({reference}, length({reference_path}) + 1))
        END
    """
