"""Tests that indexed URL rule matching agrees with brute-force evaluation of every rule."""

import random
import re

from pyspark.sql.functions import col, isnotnull, spark_partition_id, when

from pairwell.llm.jobs import SITE_RULES, url_verdicts
from pairwell.llm.urls import index_rules, apply_url_rules
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpora import write_input_tables, is_jvm_only, read_stored_rows, table
from tests.sessions import executed_plans

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "rule string, verdict string, priority int"


def parse_host_and_path(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (match[1].encode().lower().decode(), match[2]) if match else ("", "")


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path, small_tables):
    # These URLs are synthetic.
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://xcom/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/x",
        "http://xwww.example.com/en/",
        "x://example.com/EN/",
    ]
    urls += [
        "http://a.net/es?/",
        "http://a.net:80/es/",
        "http://É.net/fr/\n#://com/",
        "a://b?c/d",
    ]
    urls += [
        "http://casino-win.example.com/de/",
        "http://a.org/x.net/fr/",
        "http://com\n/",
    ]
    pages = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    pages += read_stored_rows(small_tables, "pages", "page_id", "url")
    expected = []
    for page_id, url in pages:
        host, path = parse_host_and_path(url)
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith("." + rule.partition("/")[0])
            and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(matching_rules, key=len, default=None)
        expected.append((page_id, host, path, rule, SITE_RULES.get(rule)))
    tables = write_input_tables(tmp_path, pages=table(spark, pages, PAGES_SCHEMA))
    with executed_plans(spark) as plans:
        rule_verdict = when(isnotnull("rule"), col("verdict"))
        verdicts_df = url_verdicts(spark, tables).withColumn("verdict", rule_verdict)
        assert_rows(verdicts_df.drop("pattern"), expected)
    assert is_jvm_only(plans)


def test_blocked_keywords_match_only_whole_host_tokens(spark, tmp_path):
    urls = [
        "http://m.casino-win.example.org",
        "http://roads.example.org/",
        "http://a.org/casino",
    ]
    tables = write_input_tables(
        tmp_path, pages=table(spark, list(enumerate(urls)), PAGES_SCHEMA)
    )
    expected = [(0, None, "block", "*^casino^*")] + [
        (page_id, None, "allow", None) for page_id in (1, 2)
    ]
    assert_rows(url_verdicts(spark, tables).drop("host", "path"), expected)


def matches_rule(rule, url):
    def to_regex(pattern):
        return "".join(
            {"*": ".*", "^": r"(?!(?<=\w)\w)"}.get(char, re.escape(char))
            for char in pattern
        )

    (host, path), (rule_host, slash, rule_path) = parse_host_and_path(
        url
    ), rule.partition("/")
    host_match = re.fullmatch(rf"(.*\.)?{to_regex(rule_host.lower())}", host)
    return host_match and re.match(to_regex(slash + rule_path), path)


def test_index_matches_brute_force_on_random_patterns(spark, any_limits):
    rng = random.Random(1)

    def random_string(fragments, upper_bound):
        return "".join(rng.choices(fragments, k=rng.randrange(1, upper_bound)))

    fragments = ["a", "b", "ab", "B", "1", ".", ".", "-", "/", "(", "+"]
    pages = [(page_id, "x://" + random_string(fragments, 9)) for page_id in range(500)]
    rules = [
        (
            random_string([*fragments, "*", "*", "^"], 7),
            rng.choice(["allow", "block"]),
            rng.randrange(2),
        )
        for _ in range(300)
    ]
    rules = [rule for rule in rules if re.search(r"\w", rule[0])]
    expected = []
    for page_id, url in pages:
        matches = [
            (priority, len(rule), verdict, rule)
            for rule, verdict, priority in rules
            if matches_rule(rule, url)
        ]
        expected.append((page_id, *max(matches, default=(0, 0, "neutral", None))[2:]))
    invalid_rules = [(None, "block", 9), ("", "block", 9), ("*", None, 9)]
    pages_df = table(spark, pages, PAGES_SCHEMA)
    verdicts_df = apply_url_rules(
        pages_df,
        table(spark, rules + rules[:9] + invalid_rules, RULES_SCHEMA),
        "neutral",
    )
    assert verdicts_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "priority",
        "verdict",
    ]
    assert_rows(verdicts_df.select("page_id", "verdict", "rule"), expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    expected_tokens = {
        "www.shop.com/": "shop",
        "com/rare": "com",
        "com/rare/": "rare",
        "sh*.c*": "",
    }
    rules_df = table(
        spark, [(rule, "block", None) for rule in expected_tokens], RULES_SCHEMA
    )
    tokens = [
        (token,) for token in ["", "", "", "com", "com", "com", "www", "www", "shop"]
    ]
    index = index_rules(rules_df, spark.createDataFrame(tokens, "token string"))
    assert dict(collect_sorted(index.frame.select("rule", "token"))) == expected_tokens


def test_large_rule_set_does_not_shuffle_pages(spark):
    rules_df = spark.sql(
        "SELECT 's' || id || '.org/' AS rule, 'block' AS verdict, 0 AS priority FROM range(30000)"
    )
    pages_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "id", "'http://www.s' || id || '.org/a' AS url"
    )
    counts_df = (
        apply_url_rules(pages_df, rules_df)
        .groupBy(spark_partition_id(), "verdict")
        .count()
    )
    with executed_plans(spark) as plans:
        assert_rows(
            counts_df,
            [(0, "block", 30_000), (1, "allow", 30_000), (2, "allow", 30_000)],
        )
    assert "AS hash_table" not in plans[0]


def test_handles_empty_pages_and_rules(spark):
    empty_rules_df = table(spark, [], RULES_SCHEMA)
    assert not collect_sorted(
        apply_url_rules(table(spark, [], PAGES_SCHEMA), empty_rules_df)
    )
    long_url = "http://a.com/" + "x/" * 100_000
    assert (
        apply_url_rules(table(spark, [(1, long_url)], PAGES_SCHEMA), empty_rules_df)
        .first()
        .verdict
        == "allow"
    )
