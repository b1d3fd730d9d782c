"""Allow or block URLs using hand-written prefix rules and association rules mined from labels.

Mining and matching both run in the JVM. Classification is a single pass with no shuffle, so host
skew adds no cost. A join is only needed when there are too many rules to inline in the query plan.
"""

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.text import unique_column_name
from pledgemill.llm.expressions import nested_literal
from pledgemill.operators.joins import lookup_join
from pledgemill.session import get_shuffle_partitions
from pledgemill.sources.scratch import short_lived_scratch, stage

ALLOW, BLOCK = "allow", "block"
# Maximum number of mined rules inlined in the query plan. The rest are matched with a join.
MAX_INDEXED_RULES = 20_000

# Captures the host, path and query string after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class PrefixRule:
    """A verdict for URLs matching a lowercase host (or any subdomain) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MinedRule:
    """A verdict for URLs containing all of `tokens`, with its confidence and support."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: int


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must be supported by a `min_support` fraction of the labelled URLs, and by at least
    `min_examples`. FP-growth enumerates every subset of a frequent basket, so itemsets in URLs with
    more than `basket_tokens` frequent tokens are counted level-wise instead. `basket_tokens` only
    affects performance, not the resulting rules.
    """

    min_support: float = 0.002
    min_examples: int = 20
    min_confidence: float = 0.8
    max_rule_tokens: int = 3
    basket_tokens: int = 12


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; else empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`; empty if the URL is null or lacks `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct words prefixed by URL part, such as `host:news` or `path:en`."""

    def tokenize_part(part: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_url_rules(
    labelled_df: DataFrame, settings: MiningSettings = MiningSettings()
) -> list[MinedRule]:
    """Mine association rules that predict `blocked` from the tokens of `url`, best rule first.

    Rules are ranked by confidence, then support, then fewest tokens, then lexicographically. A rule
    that only adds tokens to a higher-ranked rule can never match first and is pruned. Rows with a
    null label or URL are ignored, duplicate rows each count, and too few rows yield no rules.
    """
    valid_df = labelled_df.filter(
        F.col("blocked").isNotNull() & F.col("url").isNotNull()
    )
    label = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    examples_df = valid_df.select(
        url_tokens(F.col("url")).alias("tokens"), label.alias("label")
    )
    with short_lived_scratch():
        examples_df = stage(
            examples_df.withColumn("row", F.monotonically_increasing_id()), "urls"
        )
        min_count = max(
            math.ceil(settings.min_support * examples_df.count()),
            settings.min_examples,
            1,
        )
        counts_df = _count_combinations(examples_df, min_count, settings)
        rules_df = stage(_select_confident_rules(counts_df, settings), "url_rules")
        sort_keys = [
            F.desc("confidence"),
            F.desc("support"),
            F.size("tokens"),
            "tokens",
        ]
        ranked_rows = _drop_dominated(rules_df).orderBy(*sort_keys).collect()
    return [MinedRule(tuple(tokens), *fields) for tokens, *fields in ranked_rows]


def classify_urls(
    df: DataFrame,
    prefix_rules: Sequence[PrefixRule] = (),
    mined_rules: Sequence[MinedRule] = (),
    default: str = ALLOW,
    max_indexed_rules: int = MAX_INDEXED_RULES,
) -> DataFrame:
    """Add a `verdict` for each `url`, along with its `host`, `path` and matching rules.

    `rule` is the longest matching prefix rule, formatted as host and path, and takes precedence.
    The fallback is `mined_rule`, the first mined rule whose tokens all appear in the URL, reported
    with its `mined_verdict` and `confidence`. If neither matches, the verdict is `default`.

    Ties between prefix rules go to the longer host, then to the blocking rule. A null URL, or one
    without `://`, has an empty host and path and matches no rule. Rows are classified
    independently, duplicates are preserved, and empty input gives empty output.

    Mined rules beyond `max_indexed_rules` are matched with a join, which scans the URLs again.
    """
    url = F.col("url")
    tokens_col, rule_index_col, joined_col = (
        unique_column_name(name, df) for name in ("_tokens", "_best", "_joined")
    )
    indexed_rules = mined_rules[:max_indexed_rules]
    overflow_rules = mined_rules[max_indexed_rules:]
    outcomes = nested_literal(
        [_rule_to_outcome(rule) for rule in indexed_rules],
        "array<struct<name: string, verdict: string, sure: double>>",
    )
    mined_match = F.get(outcomes, F.col(rule_index_col))
    if overflow_rules:
        matches_df = _match_rules_by_join(df, overflow_rules).withColumnRenamed(
            "outcome", joined_col
        )
        df, mined_match = lookup_join(df, matches_df, ["url"]), F.coalesce(
            mined_match, F.col(joined_col)
        )
    prefix_match = _longest_prefix_match(F.col("host"), F.col("path"), prefix_rules)
    verdict_columns = {
        "rule": prefix_match["name"],
        "verdict": F.coalesce(
            prefix_match["verdict"], mined_match["verdict"], F.lit(default)
        ),
        "mined_rule": mined_match["name"],
        "mined_verdict": mined_match["verdict"],
        "confidence": mined_match["sure"],
    }
    return (
        df.withColumns(
            {
                "host": extract_host(url),
                "path": extract_path(url),
                tokens_col: url_tokens(url),
            }
        )
        .withColumn(rule_index_col, _first_match(F.col(tokens_col), indexed_rules))
        .withColumns(verdict_columns)
        .drop(tokens_col, rule_index_col, joined_col)
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _count_combinations(
    examples_df: DataFrame, min_count: int, settings: MiningSettings
) -> DataFrame:
    """Return frequent itemsets (`tokens`) with their URL count `n`, `verdict` and `support`.

    FP-growth only runs on narrow baskets. Itemsets made of tokens from wide baskets are also
    counted over all URLs, so the larger of the two counts is the true total. Only supersets of a
    single-label itemset, which can never match first, may be missing or undercounted.
    """
    exploded_df = examples_df.withColumn("token", F.explode("tokens"))
    singletons_df = exploded_df.select(
        F.array("token").alias("tokens"), "label", F.lit(1).alias("count")
    )
    token_counts_df = stage(_aggregate_support(singletons_df, min_count), "url_tokens")
    mixed_tokens_df = _filter_mixed_label_itemsets(token_counts_df).select(
        F.explode("tokens").alias("token")
    )
    is_wide = F.size("tokens") > settings.basket_tokens
    pruned_df = _filter_tokens(examples_df.filter(is_wide), mixed_tokens_df)
    baskets_df = stage(
        examples_df.filter(~is_wide).unionByName(pruned_df), "url_baskets"
    )

    count_dfs = [token_counts_df, _fp_growth(baskets_df.filter(~is_wide), min_count)]
    if not (wide_df := baskets_df.filter(is_wide)).isEmpty():
        wide_tokens_df = stage(
            wide_df.select(F.explode("tokens").alias("token")).distinct(), "url_tokens"
        )
        count_dfs += _count_by_length(
            _filter_tokens(baskets_df, wide_tokens_df),
            min_count,
            settings.max_rule_tokens,
        )
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .filter(F.size("tokens").between(1, settings.max_rule_tokens))
        .groupBy("tokens")
        .agg(F.max("n").alias("n"), F.max(F.struct("support", "verdict")).alias("best"))
        .select("tokens", "n", "best.*")
    )


def _filter_tokens(examples_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Restrict `tokens` to the vocabulary and sort them, dropping examples with none left."""
    exploded_df = examples_df.select("row", "label", F.explode("tokens").alias("token"))
    return (
        lookup_join(exploded_df, vocabulary_df, ["token"], "left_semi")
        .groupBy("row", "label")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )


def _fp_growth(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Mine frequent itemsets. Those without a label give `n`; those with one give `support`."""
    items_df = baskets_df.select(
        F.array_append("tokens", F.col("label")).alias("items")
    )
    min_support = (min_count - 0.5) / max(items_df.count(), min_count)
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets_df.sparkSession),
    )
    itemsets_df = fp_growth.fit(items_df).freqItemsets.filter(
        F.col("freq") >= min_count
    )
    labels = F.array(F.lit(ALLOW), F.lit(BLOCK))
    label = F.get(F.array_intersect("items", labels), 0)
    return itemsets_df.select(
        F.sort_array(F.array_except("items", labels)).alias("tokens"),
        F.col("freq").alias("n"),
        F.when(label.isNotNull(), F.col("freq")).alias("support"),
        label.alias("verdict"),
    )


def _count_by_length(
    baskets_df: DataFrame, min_count: int, max_length: int
) -> Iterator[DataFrame]:
    """Yield itemset counts level-wise, starting with pairs and extending only mixed-label itemsets.

    Baskets must be sorted. Duplicate baskets, common with templated URLs, are exploded only once.
    """
    basket_counts_df = baskets_df.groupBy(
        F.col("tokens").alias("basket"), "label"
    ).count()
    candidates_df = (
        stage(basket_counts_df, "url_baskets")
        .repartition(get_shuffle_partitions(baskets_df.sparkSession))
        .select("*", F.posexplode("basket").alias("last", "token"))
        .select("basket", "label", "count", "last", F.array("token").alias("tokens"))
    )
    remaining_tokens = F.slice("basket", F.col("last") + 2, F.size("basket"))
    for length in range(2, max_length + 1):
        candidates_df = (
            candidates_df.select(
                "*", F.posexplode(remaining_tokens).alias("skipped", "token")
            )
            .withColumn("last", F.col("last") + F.col("skipped") + 1)
            .withColumn("tokens", F.concat("tokens", F.array("token")))
            .drop("skipped", "token")
        )
        counts_df = stage(
            _aggregate_support(candidates_df, min_count), "url_combinations"
        )
        yield counts_df
        if length < max_length:
            candidates_df = lookup_join(
                candidates_df,
                _filter_mixed_label_itemsets(counts_df),
                ["tokens"],
                "left_semi",
            )


def _aggregate_support(occurrences_df: DataFrame, min_count: int) -> DataFrame:
    """Sum `count` by `tokens`, keeping itemsets whose majority `label` reaches `min_count`."""
    n = F.sum("count")
    n_blocked = F.sum(F.when(F.col("label") == BLOCK, F.col("count")).otherwise(0))
    support = F.greatest(n_blocked, n - n_blocked)
    verdict = F.when(n_blocked == support, BLOCK).otherwise(ALLOW)
    return (
        occurrences_df.groupBy("tokens")
        .agg(n.alias("n"), support.alias("support"), verdict.alias("verdict"))
        .filter(F.col("support") >= min_count)
    )


def _filter_mixed_label_itemsets(counts_df: DataFrame) -> DataFrame:
    """Return itemsets seen with both labels. More tokens cannot improve a 100% confidence rule."""
    return counts_df.filter(F.col("support") < F.col("n")).select("tokens")


def _select_confident_rules(
    counts_df: DataFrame, settings: MiningSettings
) -> DataFrame:
    """Compute confidence as `support / n` and keep the rules that meet `min_confidence`."""
    confidence = (F.col("support") / F.col("n")).alias("confidence")
    rules_df = counts_df.select("tokens", "verdict", confidence, "support")
    return rules_df.filter(F.col("confidence") >= settings.min_confidence)


def _drop_dominated(rules_df: DataFrame) -> DataFrame:
    """Keep rules whose (confidence, support) beats all rules on a proper subset of their tokens."""
    score = F.struct("confidence", "support")
    masks = F.sequence(F.lit(1), F.pow(2, F.size("tokens")).cast("bigint") - 2)
    subset = F.filter("tokens", lambda _, index: F.getbit("mask", index) == 1)
    subsets_df = (
        rules_df.filter(F.size("tokens") > 1)
        .withColumn("mask", F.explode(masks))
        .withColumn("part", subset)
    )
    scores_df = rules_df.select(F.col("tokens").alias("part"), score.alias("rival"))
    dominated_df = lookup_join(subsets_df, scores_df, ["part"], "inner").filter(
        F.col("rival") >= score
    )
    return rules_df.join(dominated_df.select("tokens"), "tokens", "anti")


def _rule_to_outcome(rule: MinedRule) -> dict:
    return {
        "name": " & ".join(rule.tokens),
        "verdict": rule.verdict,
        "sure": rule.confidence,
    }


def _match_rules_by_join(df: DataFrame, rules: Sequence[MinedRule]) -> DataFrame:
    """Return each distinct `url` that matches a rule, with the `outcome` of its first match.

    Builds the same inverted index as `_first_match`, but as a table with one row per token.
    """
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    entries = [
        {"token": min(rule.tokens, key=token_counts.get), "number": rule_index}
        | {"needs": list(rule.tokens), **_rule_to_outcome(rule)}
        for rule_index, rule in enumerate(rules)
    ]
    outcome = F.struct("name", "verdict", "sure").alias("outcome")
    postings_df = (
        df.sparkSession.createDataFrame(pa.Table.from_pylist(entries))
        .groupBy("token")
        .agg(F.collect_list(F.struct("number", "needs", outcome)).alias("rules"))
    )
    urls_df = stage(
        df.select("url").distinct().withColumn("tokens", url_tokens(F.col("url"))),
        "urls",
    )
    exploded_df = urls_df.withColumn("token", F.explode("tokens"))
    matching_rules = F.filter(
        "rules",
        lambda rule: F.forall(
            rule.needs, lambda required: F.array_contains("tokens", required)
        ),
    )
    matches_df = (
        lookup_join(exploded_df, stage(postings_df, "url_rules"), ["token"], "inner")
        .select("url", F.array_min(matching_rules).alias("first"))
        .groupBy("url")
        .agg(F.min("first")["outcome"].alias("outcome"))
    )
    return stage(matches_df.filter(F.col("outcome").isNotNull()), "url_matches")


def _first_match(tokens: Column, rules: Sequence[MinedRule]) -> Column:
    """Return the index of the first rule whose tokens are all present, or null.

    An inverted index keys each rule by its rarest token across all rules, so a URL is only checked
    against the posting lists of its own tokens. The lists are stored in an array bucketed by token
    checksum, because a Spark map lookup would be a linear scan for every token.
    """
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    postings = [[] for _ in range(2 * len(token_counts) + 1)]
    for rule_index, rule in enumerate(rules):
        checksum = zlib.crc32(min(rule.tokens, key=token_counts.get).encode())
        postings[checksum % len(postings)].append(
            {"number": rule_index, "needs": rule.tokens}
        )
    inverted_index = nested_literal(
        postings, "array<array<struct<number: int, needs: array<string>>>>"
    )

    def first_match_for_token(token: Column) -> Column:
        matching_rules = F.filter(
            inverted_index[(F.crc32(token.cast("binary")) % len(postings)).cast("int")],
            lambda rule: F.forall(
                rule.needs, lambda required: F.array_contains(tokens, required)
            ),
        )
        return F.get(matching_rules, 0).number

    return F.array_min(F.transform(tokens, first_match_for_token))


def _longest_prefix_match(
    host: Column, path: Column, rules: Sequence[PrefixRule]
) -> Column:
    """Return the name and verdict of the longest matching prefix rule, or null."""

    def get_priority(rule: PrefixRule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    sorted_rules = nested_literal(
        [
            {"name": rule.host + rule.path, "verdict": rule.verdict}
            | {"ending": f".{rule.host}", "path": rule.path}
            for rule in sorted(rules, key=get_priority, reverse=True)
        ],
        "array<struct<name: string, verdict: string, ending: string, path: string>>",
    )
    dotted_host = F.concat(F.lit("."), host)
    matching_rules = F.filter(
        sorted_rules,
        lambda r: dotted_host.endswith(r["ending"]) & path.startswith(r["path"]),
    )
    return F.get(matching_rules, 0)
