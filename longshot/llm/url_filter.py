"""Allow or block URLs by pattern rules using built-in SQL functions.

Testing every rule against every URL does not scale. Instead, each rule is indexed by its literal
token that is rarest among the URLs. Joining a URL's tokens to this index yields a few candidate
rules, and only their regular expressions are evaluated.

Patterns are matched against the text after ``://``, with the host lowercased:

- ``*`` matches any text, and ``^`` matches one non-alphanumeric character, or the start or end.
- A leading ``||`` anchors the pattern to the start of the host or of one of its labels.
- A trailing ``|`` anchors it to the end. All other characters match literally.
"""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.operators.keyed import join_lookup
from longshot.session import materialize_iteration

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = (
    "rule string, pattern string, verdict string, priority int, match_case boolean"
)

# Indexes up to this size are broadcast; larger ones use a sort-merge join.
MAX_BROADCAST_BYTES = 32 * 2**20

# Common URL patterns for advertising, gambling, adult and spam pages, and pages without prose.
UNWANTED_PATTERNS = (
    "||ads^",
    "||adserver^",
    "||adult-",
    "||casino^",
    "||spam^",
    "||tracker.",
    "^cheap^pills^",
    "^free^bets^",
    "^online^casino^",
    "^porn^",
    "^viagra^",
    "^xxx^",
    "/cgi-bin/*.cgi^",
    "/wp-admin/",
    "/wp-login.php^",
    "^add-to-cart=",
    "^phpsessid=",
    ".apk|",
    ".exe|",
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
# Join key for rules without a literal token. Every URL emits this token.
_WILDCARD_TOKEN = ""


class Rule(NamedTuple):
    """A row of a rule table. ``rule`` is the rule's name."""

    rule: str
    pattern: str
    verdict: str
    priority: int
    match_case: bool


def pattern_rule(pattern: str, verdict: str = BLOCK) -> Rule:
    """Create an ASCII case-insensitive rule named after its pattern."""
    return Rule(pattern, pattern, verdict, 0, False)


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """Create a path-prefix rule for a host and its subdomains. Overrides any ``pattern_rule``."""
    if not path.startswith("/") or re.search(r"[*^|?#]", host + path):
        raise ValueError(f"not a plain host and path: {host}{path}")
    return Rule(host + path, f"||{host.lower()}{path}", verdict, 1, True)


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a DataFrame from a few rules. Read long lists from a file with ``RULE_COLUMNS``."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(rows.cast(f"array<struct<{RULE_COLUMNS}>>"))
    )


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", _URL_PARTS_PATTERN, group_index), F.lit("")
    )


def _url_tokens(urls: DataFrame) -> DataFrame:
    """Explode each ``url`` into one row per ``token``, adding the ``subject`` to match against."""
    subjects = urls.withColumn(
        "subject",
        F.concat(
            _lower(_extract_url_part(1)), _extract_url_part(2), _extract_url_part(3)
        ),
    )
    tokens = F.array_union(
        F.split(_lower(F.col("subject")), "[^a-z0-9]+"), F.lit([_WILDCARD_TOKEN])
    )
    return subjects.withColumn("token", F.explode(tokens))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to an ``entry`` holding its regex, with one row per required ``token``."""
    pattern = F.col("pattern")
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.rlike(r"(?<!^\|)\|\z")
    body = F.regexp_replace(pattern, r"^\|\||\|\z", "")

    escaped = F.regexp_replace(body, r"[\\.\[\]{}()+?$|]", r"\\$0")
    with_separators = F.replace(escaped, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    # Atomic groups stop each wildcard at the first match of the text after it, with no backtracking.
    with_wildcards = F.regexp_replace(
        with_separators, r"\*++([^*]+)(?=\*)", "(?>.{0,}?$1)"
    )
    regex = F.concat(
        F.when(F.col("match_case"), "(?s)").otherwise("(?si)"),
        F.when(host_anchored, r"\A(?:[^/?#]*\.)?").otherwise(""),
        F.regexp_replace(with_wildcards, r"\*+", ".*"),
        F.when(end_anchored, r"\z").otherwise(""),
    )

    # Skip literals next to a wildcard or unanchored end, as they may be only part of a URL token.
    padded = F.concat(
        F.when(host_anchored, "").otherwise("*"),
        body,
        F.when(end_anchored, "").otherwise("*"),
    )
    tokens = F.regexp_extract_all(
        _lower(padded), F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    entry = F.struct(
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.length(pattern).alias("length"),
        "verdict",
        F.coalesce("rule", pattern).alias("rule"),
        regex.alias("expression"),
    )
    valid_rules = rules.where(
        (F.length(body) > 0) & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule_tokens = valid_rules.select(
        entry.alias("entry"), F.explode_outer(tokens).alias("token")
    )
    return rule_tokens.fillna(_WILDCARD_TOKEN, "token")


def _join_hint(df: DataFrame) -> str:
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return "broadcast" if total_bytes <= MAX_BROADCAST_BYTES else "merge"


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Index each rule's ``entry`` by its rarest ``token`` in ``urls``; ties go to the longest."""
    rule_tokens = materialize_iteration(_compile_rules(rules))
    distinct_tokens = (
        rule_tokens.select("token").distinct().hint(_join_hint(rule_tokens))
    )
    token_counts = (
        _url_tokens(urls)
        .join(distinct_tokens, "token", "semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rarest_token = F.min_by("token", sort_key).alias("token")
    return materialize_iteration(
        join_lookup(rule_tokens, token_counts, ["token"])
        .groupBy("entry")
        .agg(rarest_token)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each page's URL using the best matching rule.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``verdict``, ``rule`` and ``priority``.

    ``rules`` has the schema ``RULE_COLUMNS``. Matches are ranked by highest ``priority``, then
    longest pattern, then ``block`` over ``allow``, then lexicographically greatest name. Unmatched
    URLs get the ``default`` verdict. Rules without a pattern or a known verdict are ignored. A null
    name defaults to the pattern, a null priority to 0 and a null ``match_case`` to false.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. URLs are
    never truncated. Null ``page_id`` values and duplicate rows are preserved, empty input returns
    no rows, and other columns are ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string"))
    urls = pages.select("url").where(F.col("url").contains("://"))
    index = index_rules(rules, urls)
    candidates = _url_tokens(urls).join(index.hint(_join_hint(index)), "token")
    matches = candidates.where(F.regexp_like("subject", "entry.expression"))
    best_rule = F.max(F.col("entry").dropFields("expression"))
    best_matches = matches.groupBy("url").agg(best_rule.alias("won"))
    return join_lookup(pages, best_matches, ["url"]).select(
        *pages.columns,
        _lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"),
        "won.rule",
        "won.priority",
    )
