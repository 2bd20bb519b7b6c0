"""Fuzzy matching of duplicate customer accounts with misspelled names or differing contact details.

Two names are *similar* if, ignoring case, accents and punctuation, they have the same words in any order
or become equal after deleting at most one character from each. This covers a substitution, deletion,
insertion or transposition. These name variants serve as blocking keys: each account is compared with the
lowest-ID account that shares a variant, and with the lowest-ID account that also shares a contact, so
the number of comparisons stays linear.

Candidate pairs are scored by weighing the prior probability of a duplicate account against the expected
number of unrelated accounts that match equally well by chance. That number grows with the customer base,
so a name that is distinctive among thousands of customers may not be among millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import clean_email, clean_name, clean_phone
from starloom.operators.columns import drop_null_rows
from starloom.operators.dedupe import originals
from starloom.operators.joins import lookup
from starloom.operators.rows import repartition_across_cores
from starloom.quality.identity import contacts_of
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize, materialize_with_metrics

MIN_SCORE = 0.5
# Priors: the fraction of accounts that are duplicates, and the fractions of duplicates with the same contact or name.
DUPLICATE_SHARE = 0.05
SHARED_CONTACT_SHARE = 0.9
SAME_NAME_SHARE = 0.5
# Probability that a value shared by two accounts is a placeholder, and its multiplier per additional account.
# The multiplier is lower for names: all of a person's accounts share the name, but only a few share each contact.
PLACEHOLDER_CHANCE = 1e-5
PLACEHOLDER_GROWTH = {"holders": 2.5, "sharers": 5}
# The estimated frequency of a word found in no other name is divided by this factor for each of its bytes.
RARITY_PER_BYTE = 4


def find_fuzzy_matches(customers: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return likely duplicate accounts, each with its matching lower-ID account and a `score` from 0 to 1.

    Among matches scoring at least `min_score`, a shared email or phone (`evidence` is 'name and contact')
    takes precedence over a name-only match ('rare name'). Ties go to the lowest ID. Matching is not transitive.
    """
    cleaned = customers.select(
        "customer_id", "email", "phone", clean_name("full_name").alias("name")
    )
    named_customers = materialize(drop_null_rows(cleaned, "name"))
    has_contact = F.some(
        F.coalesce(clean_email("email"), clean_phone("phone")).isNotNull()
    ).alias("has_contact")
    names, metrics = materialize_with_metrics(
        named_customers.groupBy("customer_id", "name").agg(has_contact),
        accounts=F.count("*"),
    )
    population = max(metrics["accounts"], 1)

    contact_counts = (
        contacts_of(customers)
        .groupBy("value")
        .agg(F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    shared_contacts = drop_null_rows(
        lookup(contacts_of(named_customers, "name"), contact_counts, "value"), "sharers"
    )
    name_variants = _hash_name_variants(names)
    shared_variants = materialize(_find_shared_keys(name_variants, "spelling"))
    name_candidates = lookup(name_variants, shared_variants, "spelling")
    name_contact_keys = materialize(
        _hash_name_variants(shared_contacts).withColumn(
            "both", F.xxhash64("spelling", "value")
        )
    )
    contact_pairs = lookup(
        name_contact_keys,
        _find_shared_keys(name_contact_keys, "both"),
        "both",
        lowest="lowest",
    )
    contact_candidates = lookup(
        contact_pairs, shared_variants, "spelling", holders="holders"
    )
    candidates = name_candidates.unionByName(
        contact_candidates, allowMissingColumns=True
    ).filter("lowest < customer_id")

    scored = lookup(
        materialize(candidates),
        materialize(_estimate_name_frequencies(names, population)),
        "name",
    ).selectExpr(
        "customer_id",
        "sharers IS NULL AS by_name",
        "lowest",
        f"{_match_score_sql(population)} AS score",
    )
    best_match = F.expr(
        "min_by(struct(by_name, lowest, score), (by_name, lowest, -score)) AS best"
    )
    matches = (
        scored.filter(F.col("score") >= min_score)
        .groupBy("customer_id")
        .agg(best_match)
        .select("customer_id", "best.*")
    )
    raw_names = originals(drop_null_rows(customers, "full_name"), "customer_id")
    matches = lookup(matches, raw_names, "customer_id", full_name="full_name")
    return lookup(
        matches, raw_names, "lowest", "customer_id", matched_name="full_name"
    ).select(
        "customer_id",
        F.col("lowest").alias("matched_customer_id"),
        "full_name",
        "matched_name",
        F.levenshtein(clean_name("full_name"), clean_name("matched_name")).alias(
            "name_distance"
        ),
        F.expr("IF(by_name, 'rare name', 'name and contact') AS evidence"),
        "score",
    )


def customer_fuzzy_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely duplicate customer accounts with the matched account and a confidence score."""
    return find_fuzzy_matches(Exports(spark, folder)["customer"])


def _match_score_sql(population: int) -> str:
    """Build SQL for the probability that a candidate pair is a true duplicate rather than a chance match."""
    name_weight = f"IF(is_same, {SAME_NAME_SHARE}D, 1 - {SAME_NAME_SHARE}D)"
    shared_contact_weight = f"{SHARED_CONTACT_SHARE}D * {population} / {_expected_chance_matches_sql('sharers')}"
    contact_weight = f"IF(sharers IS NOT NULL, {shared_contact_weight}, IF(has_contact, 1 - {SHARED_CONTACT_SHARE}D, 1))"
    chance_matches = f"{population} * IF(is_same, same_share, alike_share) + {_expected_chance_matches_sql('holders')}"
    return f"1 / (1 + ({chance_matches}) / ({DUPLICATE_SHARE}D * {name_weight} * {contact_weight}))"


def _hash_name_variants(names: DataFrame) -> DataFrame:
    """Explode each name into hashed variants: its sorted words (`is_same`) and deletions of at most one character."""
    variant = F.expr(
        "IF(gap = 0, array_join(sort_array(split(name, ' ')), ' '), overlay(name, '', gap, 1))"
    )
    exploded = repartition_across_cores(names, "customer_id").selectExpr(
        "*", "explode(sequence(0, length(name) + 1)) AS gap"
    )
    return exploded.withColumn("is_same", F.col("gap") == 0).withColumn(
        "spelling", F.xxhash64(variant, "is_same")
    )


def _find_shared_keys(account_keys: DataFrame, key: str) -> DataFrame:
    """Return keys shared by multiple accounts, with the account count (`holders`) and minimum ID (`lowest`)."""
    grouped = account_keys.select("customer_id", key).distinct().groupBy(key)
    return grouped.agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("holders")
    ).filter("holders > 1")


def _expected_chance_matches_sql(count_column: str) -> str:
    """Build SQL for the expected number of unrelated accounts sharing a value, based on its frequency alone."""
    growth = f"pow({PLACEHOLDER_GROWTH[count_column]}, least({count_column} - 2, 99))"
    return f"least({PLACEHOLDER_CHANCE}D * {growth}, {count_column} - 1)"


def _estimate_name_frequencies(names: DataFrame, population: int) -> DataFrame:
    """Estimate the fractions of unrelated accounts with the same or a similar `name`, assuming independent words.

    A word's frequency is the number of other contexts (the remaining words of a name) in which it, or a
    word one edit away, occurs. This excludes the person's own accounts, which have nearly the same context.
    A zero count is weak evidence when most words of that length do occur in other contexts, so counts are
    smoothed by adding the fraction that do.
    """
    words = (
        names.select("name")
        .distinct()
        .selectExpr("name", "explode(array_distinct(split(name, ' '))) AS word")
    )
    word_contexts = materialize(
        words.selectExpr(
            "*", "xxhash64(sort_array(array_remove(split(name, ' '), word))) AS rest"
        )
    )
    variant_sql = "explode(array_distinct(transform(sequence(1, length(word) + 1), gap -> overlay(word, '', gap, 1)))) AS v"
    context_counts = (
        word_contexts.selectExpr("rest", variant_sql)
        .groupBy("v")
        .agg(F.count_distinct("rest").alias("rests"))
    )
    # Every variant's count includes the word's own contexts, so count those only once.
    count_aggs = F.expr("min(rests) - 1 AS same"), F.expr(
        "sum(rests) - count(*) * min(rests) AS alike"
    )
    variants = word_contexts.select("word").distinct().selectExpr("word", variant_sql)
    word_counts = materialize(
        lookup(variants, context_counts, "v")
        .groupBy("word", F.length("word").alias("size"))
        .agg(*count_aggs)
    )
    length_priors = word_counts.groupBy("size").agg(
        *(F.expr(f"avg(sign({c})) AS usual_{c}") for c in ("same", "alike"))
    )
    unseen_freq_sql = f"least(0.5D / {population}, pow({RARITY_PER_BYTE}, -least(octet_length(word), 99)))"
    exact_freq, similar_freq = (
        F.expr(f"({c} + usual_{c}) / {population} + {unseen_freq_sql}")
        for c in ("same", "alike")
    )
    # A similar name differs in one word and matches exactly on the rest.
    freq_aggs = F.product(exact_freq).alias("same_share"), (
        F.product(exact_freq) * F.sum(similar_freq / exact_freq)
    ).alias("alike_share")
    return (
        lookup(word_contexts, lookup(word_counts, length_priors, "size"), "word")
        .groupBy("name")
        .agg(*freq_aggs)
    )
