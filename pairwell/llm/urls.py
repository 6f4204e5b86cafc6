"""URL filtering with rules indexed by their rarest literal token, using only built-in functions.

A rule is a host and a path, such as ``example.com/en/``. It matches that host and its subdomains
when the URL's path starts with the rule's path. In both parts ``*`` matches any characters, and
``^`` the boundary of a *token*, a run of ASCII letters and digits: ``*^casino^*`` matches every
host that contains that token.

A URL can only match a rule if it contains all the rule's complete tokens. Each rule is therefore
indexed by the one that occurs in the fewest URLs. A URL looks up candidate rules by its own tokens,
and only those few are evaluated as regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from pairwell.llm.expressions import ascii_lower, text_or_empty
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.pinning import Materialized, pin

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token of a rule is complete unless a wildcard or the open end of the path could extend it.
_COMPLETE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Sentinel token added to every URL, used to index rules that have no complete token.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``priority`` and the ``verdict``.

    ``rules`` are ``(rule, verdict, priority)``. Matching rules are ranked by highest priority, then
    longest rule, then last verdict alphabetically, so that ``block`` overrides ``allow``. If none
    matches, the rule is null and the verdict is ``default``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#`` and has A-Z lower-cased; the path
    follows up to ``?`` or ``#``. Both are empty for a URL that is null or has no ``://``. Rules
    that are null or empty or lack a verdict are ignored, and a null priority is 0. All rows,
    including duplicates, are preserved, as are all columns not overwritten by the added ones.
    """
    url = text_or_empty("url")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    target = concat(ascii_lower(host), path).alias("target")
    rows = pages.select(struct("*").alias("row"), target)
    index = index_rules(
        rules, rows.select(explode(_extract_tokens(col("target"))).alias("token"))
    )
    match_rules = _match_by_broadcast if index.fits_broadcast else _match_by_join
    new_columns = {
        "host": _extract_host(col("target")),
        "path": _extract_path(col("target")),
        "rule": col("best.rule"),
        "priority": col("best.priority"),
        "verdict": coalesce("best.verdict", lit(default)),
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return match_rules(rows, index).select(row.alias("row")).select("row.*")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> Materialized:
    """Index each rule by its rarest token in the URLs: ``(rule, verdict, priority, regex, token)``."""
    rule = col("rule")
    host = ascii_lower(_extract_host(rule))
    path = _extract_path(rule)
    subdomains = lit(r"(?s)\A(?:[^/]*\.)?")
    end_of_host = lit("(?![^/])")
    regex = concat(
        subdomains, _as_regex(host, "[^/]*"), end_of_host, _as_regex(path, ".*")
    )
    rule_glob = concat(host, lit("/"), path, lit("*"))
    tokens = array_append(
        regexp_extract_all(rule_glob, lit(_COMPLETE_TOKEN_PATTERN), 0), _MATCH_ALL_TOKEN
    )
    priority = coalesce(col("priority").cast("int"), lit(0))
    rule_tokens = pin(
        rules.where((rule != "") & isnotnull("verdict")).select(
            "rule",
            "verdict",
            priority.alias("priority"),
            regex.alias("regex"),
            explode(tokens).alias("token"),
        )
    )
    distinct_tokens = rule_tokens.reduced_to(
        rule_tokens.frame.select("token").distinct()
    )
    matched_tokens = lookup_join(
        url_tokens.select("token"), distinct_tokens, ["token"], "left_semi"
    )
    token_counts = rule_tokens.reduced_to(matched_tokens.groupBy("token").count())
    sort_key = struct(coalesce("count", lit(0)), -F.length("token"), "token")
    with_counts = lookup_join(rule_tokens, token_counts, ["token"], "left")
    rarest_token = F.min(sort_key)["token"].alias("token")
    return pin(
        with_counts.groupBy("rule", "verdict", "priority", "regex").agg(rarest_token)
    )


def _match_by_broadcast(rows: DataFrame, index: Materialized) -> DataFrame:
    """Add the ``best`` rule using a broadcast hash table, to avoid shuffling the pages."""
    n_buckets = max(index.rows, 1)

    def hash_to_bucket(token: Column) -> Column:
        return pmod(xxhash64(token), n_buckets)

    bucketed_rules = index.frame.withColumn("id", hash_to_bucket(col("token")))
    entry = when(isnotnull("rule"), struct("token", "regex", _rule_precedence()))
    buckets = (
        index.spark.range(n_buckets).join(bucketed_rules, "id", "left").groupBy("id")
    )
    buckets = buckets.agg(collect_list(entry).alias("chain"))
    hash_table = buckets.agg(sort_array(collect_list(struct("id", "chain")))["chain"])

    def find_matching_rules(token: Column) -> Column:
        candidates = F.filter(
            col("hash_table")[hash_to_bucket(token)], lambda rule: rule.token == token
        )
        return F.filter(candidates, lambda rule: regexp_like("target", rule.regex))

    matches = flatten(transform(_extract_tokens(col("target")), find_matching_rules))
    # The explode is an optimizer barrier: it keeps the hash table out of the projection below,
    # which would copy it into every row.
    with_barrier = rows.withColumn("target", explode(array("target")))
    with_table = with_barrier.withColumn("hash_table", hash_table.scalar())
    return with_table.select(
        *rows.columns, array_max(matches["standing"]).alias("best")
    )


def _match_by_join(rows: DataFrame, index: Materialized) -> DataFrame:
    """Add the ``best`` rule by joining an index of any size, matching each distinct target once."""
    targets = rows.select("target").distinct()
    target_tokens = targets.withColumn("token", explode(_extract_tokens(col("target"))))
    matches = many_to_many_join(target_tokens, index, ["token"]).where(
        regexp_like("target", "regex")
    )
    best_rules = matches.groupBy("target").agg(F.max(_rule_precedence()).alias("best"))
    return lookup_join(rows, best_rules, ["target"], "left")


def _rule_precedence() -> Column:
    length = F.length("rule").alias("length")
    return struct("priority", length, "verdict", "rule").alias("standing")


def _extract_tokens(target: Column) -> Column:
    return array_union(
        regexp_extract_all(target, lit(_TOKEN_PATTERN), 0), lit([_MATCH_ALL_TOKEN])
    )


def _extract_host(target: Column) -> Column:
    return substring_index(target, "/", 1)


def _extract_path(target: Column) -> Column:
    return substr(target, F.length(_extract_host(target)) + 1)


def _as_regex(rule_part: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(rule_part, r"[\\.+?()\[\]{}|$]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit("(?!(?<=[A-Za-z0-9])[A-Za-z0-9])"))
    return replace(with_boundaries, lit("*"), lit(wildcard_regex))
