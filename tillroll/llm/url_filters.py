"""Allow or block pages by URL rules, using only DataFrame functions.

Matching every rule against every URL does not scale to a real blocklist. Instead, each rule is indexed by one token
that any matching URL must contain, choosing the least frequent among the URLs. Joining on a URL's tokens then yields
a few candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    zeroifnull,
)

from tillroll.llm.batches import text_or_empty
from tillroll.llm.skew import join_skewed
from tillroll.llm.storage import store
from tillroll.operators.joins import fits_broadcast

ALLOW, BLOCK = "allow", "block"
BROADCAST_CHARACTERS = 20_000_000

_RULES_SCHEMA = (
    "array<struct<verdict: string, host: string, path: string, priority: int>>"
)
_CATCH_ALL_TOKEN = ""  # index key for rules that have no literal token
_TOKEN_EDGE = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any text and ``^`` matches the boundary of an ASCII alphanumeric token. Host matching
    is case-insensitive for A-Z; path matching is case-sensitive.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small set of rules. Large rule lists should be read from files instead."""
    rules_array = from_json(
        lit(json.dumps([asdict(rule) for rule in rules])), _RULES_SCHEMA
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def _lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the lower-cased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if missing."""
    return _lower(regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path that follows the host, up to ``?``, ``#`` or the end."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def _extract_tokens(host: Column, path: Column, regex: str) -> Column:
    """Return the distinct matches of ``regex`` plus `_CATCH_ALL_TOKEN`. Path tokens are prefixed with a slash."""
    path_tokens = transform(
        regexp_extract_all(path, lit(regex), 0), lambda token: concat(lit("/"), token)
    )
    return array_distinct(
        concat(
            regexp_extract_all(host, lit(regex), 0),
            path_tokens,
            array(lit(_CATCH_ALL_TOKEN)),
        )
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("^"), lit(_TOKEN_EDGE)), lit("*"), lit(wildcard_regex)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = _lower(col("host"))
    path = text_or_empty("path")
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    name = concat(host, path)
    precedence = struct(
        zeroifnull("priority").alias("priority"),
        length(name).alias("length"),
        "verdict",
        name.alias("rule"),
    )
    # Skip tokens next to a wildcard or at the end of the path prefix, as they may match only part of a URL token.
    literals = _extract_tokens(
        host, concat(path, lit("*")), "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
    )
    valid_rules = rules.filter(
        col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.select(
        precedence.alias("precedence"),
        regex.alias("regex"),
        explode(literals).alias("token"),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule's ``regex`` and ``precedence`` by its ``token`` that occurs in the fewest URLs."""
    rule_tokens = _compile_rules(rules)
    token_counts = (
        url_tokens.groupBy("token")
        .count()
        .join(rule_tokens.select("token").distinct(), "token")
    )
    sort_key = struct(col("token") == _CATCH_ALL_TOKEN, zeroifnull("count"), "token")
    rule_token_counts = join_skewed(rule_tokens, token_counts, "token", "left")
    return rule_token_counts.groupBy("precedence", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule``, its ``priority``, and ``verdict``.

    ``rules`` has the fields of `Rule` and may be of any size. Matching rules are ranked by highest priority, then
    longest pattern, then block over allow. If none matches, the rule is null and the verdict is ``default``. Rules
    without a host or a valid verdict are ignored, and rules without a literal token are evaluated against every URL.

    A ``url`` that is null or has no ``://`` has an empty host and path. Duplicate rows and null ids are preserved,
    and other columns are ignored.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    tokens = urls.withColumn(
        "token", explode(_extract_tokens(col("host"), col("path"), "[A-Za-z0-9]+"))
    )
    index = store(build_rule_index(rules, tokens))
    if fits_broadcast(index, F.sum(length("regex")), BROADCAST_CHARACTERS):
        candidates = tokens.join(broadcast(index), "token")
    else:
        candidates = join_skewed(tokens, index, "token")

    page_key = struct("page_id", "host", "path")
    matches = candidates.filter(regexp_instr(concat("host", "path"), col("regex")) > 0)
    best_matches = matches.groupBy(page_key.alias("page")).agg(
        F.max("precedence").alias("winner")
    )
    return urls.join(best_matches, page_key == col("page"), "left").select(
        *urls.columns,
        "winner.rule",
        "winner.priority",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
