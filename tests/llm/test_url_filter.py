"""Tests for URL classification and rule mining. All URLs are synthetic."""

import random
import string
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from pledgemill.llm.queries import SITE_RULES, label_urls
from pledgemill.llm.url_filter import (
    MinedRule,
    MiningSettings,
    PrefixRule,
    classify_urls,
    mine_url_rules,
)
from tests.llm.corpus import prose, with_colliding_columns
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    create_df,
    collect_tuples,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, n):
    """Yield (url, noisy label, tokens, true label) tuples.

    A URL should be blocked if its host contains `casino`, or both `free` and `bets`.
    """
    rng = random.Random(seed)
    for _ in range(n):
        first, second = rng.sample(
            ["free", "bets", "news", "casino", "books", "shop"], 2
        )
        section = rng.choice(["en", "de", "blog"])
        should_block = "casino" in (first, second) or {first, second} == {
            "free",
            "bets",
        }
        url = f"https://{first}-{second}.test/{section}/{rng.randrange(10**6)}"
        tokens = sorted(
            [f"host:{first}", f"host:{second}", "host:test", f"path:{section}"]
        )
        yield url, should_block != (rng.random() < 0.03), tokens, should_block


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "x://WWW.Example.COM/en/a?b/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/#/fr/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://net/fr/a\nb://com/", "net", "/fr/a\nb://com/", "net/fr/", "block"),
        ("http://planet/fr/", "planet", "/fr/", None, "other"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "other"),
        ("http://a.com?/", "a.com", "", None, "other"),
        (
            "http://a.net/es/" + "x/" * 50_000,
            "a.net",
            "/es/" + "x/" * 50_000,
            "net/es/",
            "block",
        ),
        *[
            (url, "", "", None, "other")
            for url in ("example.com/en/", "", "://", None, None)
        ],
    ]
    urls_df = with_colliding_columns(
        create_df(spark, "url string", [case[:1] for case in cases])
    )
    classified_df = classify_urls(urls_df, SITE_RULES, default="other")
    assert (
        collect_tuples(classified_df.select("url", "host", "path", "rule", "verdict"))
        == cases
    )
    assert classified_df.filter("_tokens <> 'mine' OR _best <> 'mine'").isEmpty()


def test_rule_tie_breaking(spark):
    prefix_rules = [PrefixRule("allow", "a.test"), PrefixRule("block", "a.test")]
    prefix_rules += [PrefixRule("block", "test", "/xy"), PrefixRule("allow", "b.test")]
    mined_rules = [MinedRule(("host:test",), "block", 0.9, 50)]
    urls_df = create_df(
        spark, "url string", [(f"http://{host}.test/xyz",) for host in "ab"]
    )
    assert collect_tuples(
        classify_urls(urls_df, prefix_rules, mined_rules).select("verdict")
    ) == [("block",), ("allow",)]


def test_classification_with_mined_rules_matches_brute_force(spark):
    train = list(generate_labelled_urls(0, 3000))
    test = list(generate_labelled_urls(1, 500))
    rules = mine_url_rules(
        create_df(spark, LABELLED_URL_SCHEMA, [row[:2] for row in train])
    )

    def get_subsets(tokens):
        return [subset for n in (1, 2, 3) for subset in combinations(tokens, n)]

    counts = Counter(
        (subset, label)
        for _, label, tokens, _ in train
        for subset in get_subsets(tokens)
    )
    strong_rules = {
        subset: (-n / (n + counts[subset, not label]), -n, len(subset), subset)
        for (subset, label), n in counts.items()
        if n >= 20 and n >= 4 * counts[subset, not label]
    }
    urls_df = create_df(spark, "url string", [row[:1] for row in test]).repartition(2)
    classified_df = classify_urls(urls_df, mined_rules=rules)
    rows_by_url = {row["url"]: row for row in collect_dicts(classified_df)}
    for url, _, tokens, should_block in test:
        neg_confidence, *_, best_tokens = min(
            strong_rules[subset]
            for subset in get_subsets(tokens)
            if subset in strong_rules
        )
        assert rows_by_url[url]["mined_rule"] == " & ".join(best_tokens)
        assert rows_by_url[url]["confidence"] == -neg_confidence
        assert (rows_by_url[url]["verdict"] == "block") == should_block
    assert len(rules) < len(strong_rules)
    assert not [
        node
        for node in ("Python", "Join", "from_json")
        if node in get_executed_plan(classified_df)
    ]


def test_mining_handles_duplicated_long_url(spark):
    long_url = "http://spam.test/" + prose(0, 60).replace(" ", "/")
    rows = [(long_url, True)] * 40 + [
        ("http://fine.test/", False),
        (None, True),
        ("", None),
    ] * 40
    labelled_df = with_colliding_columns(create_df(spark, LABELLED_URL_SCHEMA, rows))
    classified_df = classify_urls(
        labelled_df, mined_rules=mine_url_rules(labelled_df), default="other"
    )
    assert_same_rows(
        classified_df.select("url", "verdict").distinct(),
        [
            (long_url, "block"),
            ("http://fine.test/", "allow"),
            (None, "other"),
            ("", "other"),
        ],
    )


def test_mines_token_pair_separated_by_rare_words(spark):
    def mine_rules(n_rare_words):
        rows = []
        for n in range(120):
            host, query = [("free", "bets"), ("free", "books"), ("news", "bets")][n % 3]
            slug = "-".join(
                "x" * (n + 1) + "y" * position for position in range(n_rare_words)
            )
            rows.append((f"http://{host}.test/{slug}?{query}", n % 3 == 0))
        return mine_url_rules(create_df(spark, LABELLED_URL_SCHEMA, rows))

    long_url_rules = mine_rules(30)
    assert MinedRule(("host:free", "query:bets"), "block", 1.0, 40) in long_url_rules
    assert long_url_rules == mine_rules(0)


def test_mines_token_pair_separated_by_long_path_template(spark):
    template = "/".join("abcdefghijkl")
    pairs = [("free", "bets"), ("free", "books"), ("news", "bets")]
    urls = [f"http://{host}.test/{template}?{query}" for host, query in pairs]
    labelled_df = create_df(
        spark, LABELLED_URL_SCHEMA, [(url, url == urls[0]) for url in urls] * 40
    )
    rules = mine_url_rules(labelled_df)
    assert MinedRule(("host:free", "query:bets"), "block", 1.0, 40) in rules
    verdict_counts_df = (
        classify_urls(labelled_df, mined_rules=rules)
        .groupBy("blocked", "verdict")
        .count()
    )
    assert_same_rows(verdict_counts_df, [(True, "block", 40), (False, "allow", 80)])


@pytest.mark.parametrize("longest, joins", [(3, "no_broadcast"), (4, "spark")])
def test_support_and_confidence_are_exact_for_mixed_url_lengths(
    spark, request, longest, joins
):
    request.getfixturevalue(joins)
    rng = random.Random(0)
    rows = []
    counts = Counter()
    for n in range(600):
        words = (
            rng.sample("abcdefghijklmnopqr", 14)
            if n % 3 == 0
            else rng.sample("abjqrxyz", 4)
        )
        is_blocked = (
            {*"ajr"} <= {*words}
            or {*"bx"} <= {*words}
            or "z" in words
            or rng.random() < 0.1
        )
        rows.append(("http://test/" + "/".join(words), is_blocked))
        tokens = ["host:test", *sorted(f"path:{word}" for word in words)]
        for length in range(1, longest + 1):
            counts.update(
                (subset, is_blocked) for subset in combinations(tokens, length)
            )

    strong_rules = [
        MinedRule(
            tokens,
            "block" if is_blocked else "allow",
            n / (n + counts[tokens, not is_blocked]),
            n,
        )
        for (tokens, is_blocked), n in counts.items()
        if n >= 20 and n >= 4 * counts[tokens, not is_blocked]
    ]
    expected = []
    for rule in sorted(
        strong_rules, key=lambda r: (-r.confidence, -r.support, len(r.tokens), r.tokens)
    ):
        if not any(
            {*higher_ranked.tokens} < {*rule.tokens} for higher_ranked in expected
        ):
            expected.append(rule)
    assert (
        mine_url_rules(
            create_df(spark, LABELLED_URL_SCHEMA, rows),
            MiningSettings(max_rule_tokens=longest),
        )
        == expected
    )


@pytest.mark.parametrize("n_hosts, n_words", [(70, 12), (20_001, 1)])
def test_keeps_lower_confidence_rule_among_many_high_confidence_rules(
    spark, n_hosts, n_words
):
    words = map("".join, product(string.ascii_lowercase, repeat=4))
    hosts = [".".join(next(words) for _ in range(n_words)) for _ in range(n_hosts)]
    rows = [(f"http://{host}/", False) for host in hosts] * 2
    rows += [("http://casino/", n > 0) for n in range(10)]
    rules = mine_url_rules(
        create_df(spark, LABELLED_URL_SCHEMA, rows),
        MiningSettings(min_support=0, min_examples=2),
    )
    assert len(rules) == n_hosts * n_words + 1
    assert rules[-1] == MinedRule(("host:casino",), "block", 0.9, 9)
    urls_df = create_df(
        spark, "url string", [("http://casino/",), (f"http://casino.{hosts[0]}/",)]
    )
    classified_df = classify_urls(urls_df, mined_rules=rules).select(
        "verdict", "mined_rule"
    )
    assert_same_rows(classified_df, [("block", "host:casino"), ("allow", "host:aaaa")])


@pytest.mark.parametrize("index_rules, joins", [(0, "spark"), (1, "no_broadcast")])
def test_join_based_classification_matches_index_lookup(
    spark, request, index_rules, joins
):
    request.getfixturevalue(joins)
    rules = [
        MinedRule(("host:bets", "host:free"), "block", 1.0, 30),
        MinedRule(("host:news", "path:en"), "allow", 0.95, 30),
        MinedRule(("host:casino",), "block", 0.9, 30),
        MinedRule(("path:en",), "allow", 0.8, 30),
    ]
    rows = [
        *[row[:1] for row in generate_labelled_urls(2, 100)],
        (None,),
        ("",),
        ("http://casino.com/",),
    ] * 2
    urls_df = with_colliding_columns(create_df(spark, "url string", rows)).withColumn(
        "_joined", F.lit("mine")
    )
    indexed_df = classify_urls(urls_df, SITE_RULES, rules, "other")
    joined_df = classify_urls(urls_df, SITE_RULES, rules, "other", index_rules)
    assert joined_df.columns == indexed_df.columns
    assert_same_rows(joined_df, collect_tuples(indexed_df))


def test_mines_no_rules_from_empty_input_or_too_few_examples(spark):
    empty_df, small_df = (
        create_df(spark, LABELLED_URL_SCHEMA, [("http://a.test/", True)] * n)
        for n in (0, 5)
    )
    assert mine_url_rules(empty_df) == mine_url_rules(small_df) == []
    assert len(mine_url_rules(small_df, MiningSettings(min_examples=5))) == 2
    assert collect_dicts(classify_urls(empty_df, SITE_RULES)) == []


def test_label_urls_joins_labels_on_doc_id(spark):
    suffixes = ["1.html", "2/?page=1", "3#top", "4", "9" * 30, "about"]
    pages_df = create_df(
        spark, "url string", [(f"http://a.test/en/{suffix}",) for suffix in suffixes]
    )
    label_rows = [(1, 1, 0), (2, 0, 0), (3, 1, 1)]
    labels_df = create_df(spark, "doc_id bigint, quality int, toxic int", label_rows)
    labelled_df = label_urls(pages_df, labels_df).select("doc_id", "blocked")
    assert_same_rows(labelled_df, [(1, False), (2, True), (3, True)])
