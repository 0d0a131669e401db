"""Classify URLs as allowed or blocked using manual site rules, then association rules mined from labelled URLs."""

import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TokenRule:
    """Blocks URLs that contain all of ``tokens``. ``support`` is the fraction of bad examples that match."""

    tokens: tuple[str, ...]
    support: float
    confidence: float


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for mining token rules.

    FP-growth enumerates every frequent subset of a URL's tokens, which is exponential in the token count. It is
    therefore limited to bad URLs with at most ``basket_tokens`` frequent tokens; itemsets in longer baskets are
    counted level-wise. The value of ``basket_tokens`` does not affect the resulting rules.
    """

    min_support: float = 0.01
    min_examples: int = 10
    min_confidence: float = 0.8
    max_tokens: int = 3
    basket_tokens: int = 12


def mine_token_rules(
    examples: DataFrame, config: MiningConfig = MiningConfig()
) -> list[TokenRule]:
    """Mine rules from all rows of ``examples`` (``url``, boolean ``bad``), sorted by descending confidence.

    Rows with a null ``bad`` are ignored, a null URL has no tokens, and rows are not deduplicated. A rule is
    dropped if a proper subset of its tokens is already a rule. Returns no rules if there are no bad examples.
    ``config`` bounds the FP-growth candidate count to the number of subsets of one basket divided by ``min_support``.
    """
    with scratch_scope(examples.sparkSession):
        labelled = materialize(
            examples.select(url_tokens(col("url")).alias("tokens"), "bad").dropna(
                subset="bad"
            )
        )
        bad_url_count = labelled.filter("bad").count()
        min_count = max(config.min_examples, config.min_support * bad_url_count, 1)
        if bad_url_count < min_count:
            return []
        tokens = labelled.filter("bad").select(explode("tokens").alias("token"))
        frequent_tokens = (
            tokens.groupBy("token")
            .count()
            .filter(col("count") >= min_count)
            .select("token")
        )
        baskets = materialize(_build_baskets(labelled.filter("bad"), frequent_tokens))
        # An itemset either occurs in a long basket and is counted over all URLs, or occurs only in short baskets.
        long_basket_tokens = baskets.filter(
            F.size("items") > config.basket_tokens
        ).select(explode("items").alias("token"))
        itemset_counts = (
            []
            if long_basket_tokens.isEmpty()
            else _find_confident_itemsets(
                _build_baskets(labelled, long_basket_tokens.distinct()),
                min_count,
                config,
            )
        )
        candidates = _find_frequent_itemsets(baskets, min_count / bad_url_count, config)
        matches = labelled.select(
            explode(_matching_itemsets(candidates, col("tokens"))).alias("number"),
            "bad",
        )
        candidate_counts = (
            matches.groupBy("number").agg(count_if("bad"), F.count("*")).collect()
        )
    itemset_counts += [
        (candidates[index], bad, total) for index, bad, total in candidate_counts
    ]
    rules = [
        TokenRule(tuple(tokens), bad / bad_url_count, bad / total)
        for tokens, bad, total in itemset_counts
    ]
    confident_rules = {
        rule.tokens: rule for rule in rules if rule.confidence >= config.min_confidence
    }
    minimal_rules = [
        rule
        for tokens, rule in confident_rules.items()
        if not any(
            subset in confident_rules
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    ]
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, its site ``rule``, its ``token_rule`` and the ``verdict``.

    The longest matching site rule takes precedence, with ties going to the earlier rule. If none matches, a URL is
    blocked when any token rule matches, and the first match is reported. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Each row is classified independently on its full URL, without a shuffle.
    """
    url = col("url")
    host = translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)
    first_match = get(
        _matching_itemsets([rule.tokens for rule in token_rules], url_tokens(url)), 0
    )
    token_rule_names = split(
        lit("\n".join(" ".join(rule.tokens) for rule in token_rules)), "\n"
    )
    parsed = pages.withColumns(
        {
            "host": host,
            "path": _url_part(url, 2),
            "token_rule": get(token_rule_names, first_match),
        }
    )

    site_rule_name = lit(None).cast("string")
    verdict = when(col("token_rule").isNull(), ALLOW).otherwise(BLOCK)
    for rule in sorted(
        reversed(site_rules), key=lambda rule: len(rule.host + rule.path)
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        site_rule_name = when(is_match, rule.host + rule.path).otherwise(site_rule_name)
        verdict = when(is_match, rule.verdict).otherwise(verdict)
    return parsed.withColumns({"rule": site_rule_name, "verdict": verdict})


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase alphabetic tokens, prefixed with their component, e.g. ``host:casino``."""

    def extract_tokens(prefix: str, group: int) -> Column:
        tokens = regexp_extract_all(lower(_url_part(url, group)), lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)


def _build_baskets(labelled: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each URL's ``bad`` label and a sorted ``items`` array of its tokens that are in ``vocabulary``."""
    indexed = materialize(labelled.withColumn("row", monotonically_increasing_id()))
    tokens = indexed.select("row", "bad", explode_outer("tokens").alias("token"))
    joined = join_lookup(
        tokens, materialize(vocabulary.withColumn("item", col("token"))), ["token"]
    )
    return (
        joined.groupBy("row", "bad")
        .agg(sort_array(collect_list("item")).alias("items"))
        .drop("row")
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_support: float, config: MiningConfig
) -> list[tuple[str, ...]]:
    """Return itemsets of up to ``max_tokens`` tokens that reach ``min_support`` overall from short baskets alone."""
    short_basket = when(
        F.size("items") <= config.basket_tokens, col("items")
    ).otherwise(array())
    itemsets = (
        FPGrowth(minSupport=min_support * (1 - 1e-12))
        .fit(baskets.select(short_basket.alias("items")))
        .freqItemsets
    )
    return sorted(
        tuple(sorted(row.items))
        for row in itemsets.filter(F.size("items") <= config.max_tokens).collect()
    )


def _find_confident_itemsets(
    baskets: DataFrame, min_count: float, config: MiningConfig
) -> list[tuple]:
    """Return the minimal itemsets that meet the support and confidence thresholds, with bad and total URL counts.

    Identical baskets are aggregated into one weighted row. An itemset is extended only if it is frequent, is not yet
    a rule, and each of its tokens excludes some good URL. Dropping a token that excludes none would leave any rule at
    least as confident.
    """
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights = count_if("bad").alias("bad"), count_if(~col("bad")).alias("good")
    frontier = materialize(baskets.groupBy("items").agg(*weights)).withColumn(
        "tokens", array().cast("array<string>")
    )
    url_count = col("bad") + col("good")
    is_confident = col("bad") / url_count >= config.min_confidence
    results = []
    previous_level = None
    for size in range(1, config.max_tokens + 1):
        candidates = frontier.select(
            "*", posexplode("items").alias("place", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("items", col("place") + 2, F.size("items")).alias("items"),
            "bad",
            "good",
        )
        itemsets = candidates.groupBy("tokens").agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good")
        )
        itemsets = itemsets.filter(col("bad") >= min_count)
        for position in range(size) if size > 1 else ():
            subsets = itemsets.withColumn(
                "part", array_remove("tokens", col("tokens")[position])
            )
            itemsets = (
                join_lookup(subsets, previous_level, ["part"], "inner")
                .filter("good < part_good")
                .select(itemsets.columns)
            )
        itemsets = materialize(itemsets)
        results += (
            itemsets.filter(is_confident).select("tokens", "bad", url_count).collect()
        )
        if size == config.max_tokens or itemsets.filter(~is_confident).isEmpty():
            break
        previous_level = materialize(
            itemsets.filter(~is_confident).selectExpr(
                "tokens AS part", "good AS part_good"
            )
        )
        # Repartition by first token to spread the itemsets of a very long basket across tasks.
        candidates = (
            candidates.repartition(num_partitions, "tokens", "items")
            if size == 1
            else candidates
        )
        frontier = join_lookup(
            candidates.withColumn("part", col("tokens")),
            previous_level,
            ["part"],
            "left_semi",
        )
    return results


def _matching_itemsets(itemsets: Sequence[tuple[str, ...]], tokens: Column) -> Column:
    """Return the sorted indices of the itemsets contained in ``tokens``, using an inverted index."""
    sizes = [len(itemset) for itemset in itemsets]
    inverted_index = defaultdict(list)
    for itemset_id, itemset in enumerate(itemsets):
        for token in itemset:
            inverted_index[token].append(itemset_id)

    def match_itemsets(row_tokens: list[str]) -> list[int]:
        match_counts = Counter(
            itemset_id
            for token in row_tokens
            for itemset_id in inverted_index.get(token, ())
        )
        return sorted(
            itemset_id
            for itemset_id, count in match_counts.items()
            if count == sizes[itemset_id]
        )

    @arrow_udf("array<int>")
    def match_itemsets_udf(column: pa.Array) -> pa.Array:
        return pa.array(map(match_itemsets, column.to_pylist()), pa.list_(pa.int32()))

    return match_itemsets_udf.asNondeterministic()(tokens)
