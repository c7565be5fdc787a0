"""Entity resolution for firms whose value would otherwise be split across customer accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_to_cents
from tallyhouse.functions.names import tokenize_name
from tallyhouse.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from tallyhouse.operators.lookup import join_lookup, join_aggregate
from tallyhouse.operators.typos import typo_cost, generate_typo_keys
from tallyhouse.plans.sales.customers import aggregate_customer_totals
from tallyhouse.plans.sales.lines import orders_with_totals
from tallyhouse.sources.workspace import working_table

# Maximum typo cost for two names to match: a per-letter allowance based on the longer name, plus
# an extra allowance if the accounts share a country or a phone number.
TYPOS_PER_LETTER = 0.15
TYPO_ALLOWANCE_BY_ATTRIBUTE = {"country": 0.25, "phone": 1.5}

# Reject placeholder phone numbers: fewer than six digits, or a single repeated digit.
_VALID_PHONE_PATTERN = r"^(?!(\d)\1*$)\d{6,}$"


def compute_group_values(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each customer with the id, size and lifetime value of its group.

    A group is a connected component of accounts linked by company name (trimmed, case-insensitive)
    or phone number (digits only). The group id is its minimum customer id.
    """
    match_keys = F.array(
        F.lower(F.trim("company_name")), F.regexp_replace("phone", "[^0-9]", "")
    )
    account_keys = customers.select(
        "customer_id", F.posexplode(match_keys).alias("kind", "key")
    )
    components = _find_components_by_shared_keys(
        account_keys.filter(F.col("key") != "")
    )
    accounts = _with_component(customers.select("customer_id"), components)
    groups = (
        accounts.join(
            aggregate_customer_totals(orders_with_totals(orders, lines)),
            "customer_id",
            "left",
        )
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("n_accounts"),
            sum_to_cents("revenue").alias("group_value"),
        )
    )
    return join_lookup(accounts, groups, ["component"], origin=components).drop(
        "component"
    )


def match_company_names(customers: DataFrame) -> DataFrame:
    """Assign each customer to a firm by fuzzy matching on company name.

    Names that differ only in case, accents, punctuation, legal form, a care-of line, spacing or
    word order normalize to one spelling. A spelling joins a firm only if it directly matches the
    firm's canonical spelling (its leader), so fuzzy matches are not transitive. A match requires at
    most one typo per word, identical tokens where they contain digits, and a typo cost within a
    length-based threshold. The threshold is higher if any accounts of the two spellings share a
    country or phone number. The leader is the spelling with the most accounts, and its account with
    the lowest id provides ``firm_id`` and ``firm_name``. ``relation`` classifies each name against
    that firm name: only_account, same_name, reworded or misspelt.

    Two names are compared only if they share a blocking key and one of them leads that block.
    """
    accounts = _with_normalized_names(customers)
    name_priority = F.struct(-F.size(F.split("name", " ")), "customer_id", "name")
    spellings = working_table(
        accounts.groupBy("spelling").agg(
            F.min("customer_id").alias("firm_id"),
            F.min_by("company_name", "customer_id").alias("firm_name"),
            F.count("*").alias("n_accounts"),
            F.min(name_priority)["name"].alias("name"),
        ),
        "spellings",
    )
    assignments = _assign_leaders(
        _find_candidate_leaders(
            spellings.filter(F.col("name") != ""), _extract_match_attributes(accounts)
        )
    )
    spellings_with_leader = spellings.join(assignments, "spelling", "left")
    firms = (
        spellings_with_leader.groupBy(
            F.coalesce("leader", "spelling").alias("spelling")
        )
        .agg(F.sum("n_accounts").alias("n_accounts"))
        .join(spellings.select("spelling", "firm_id", "firm_name"), "spelling")
        .withColumnRenamed("spelling", "leader")
    )
    members = join_lookup(accounts, assignments, ["spelling"], "left")
    members = members.withColumn("leader", F.coalesce("leader", "spelling"))
    relation = (
        F.when(F.col("n_accounts") == 1, "only_account")
        .when(F.col("company_name") == F.col("firm_name"), "same_name")
        .when(F.col("spelling") == F.col("leader"), "reworded")
        .otherwise("misspelt")
    )
    return join_lookup(members, firms, ["leader"]).select(
        "customer_id",
        "company_name",
        "firm_id",
        "firm_name",
        "n_accounts",
        relation.alias("relation"),
    )


def _find_components_by_shared_keys(account_keys: DataFrame) -> DataFrame:
    """Return the ``component`` of each account that shares a ``(kind, key)`` with another."""
    edges = build_edges_by_shared_key(account_keys, "customer_id", ["kind", "key"])
    return connected_components(edges).withColumnRenamed("node", "customer_id")


def _with_component(accounts: DataFrame, components: DataFrame) -> DataFrame:
    labelled = accounts.join(components, "customer_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "customer_id"))


def _with_normalized_names(customers: DataFrame) -> DataFrame:
    """Add a normalized ``name`` and a ``spelling`` id that ignores word order and spacing."""
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    accounts = working_table(
        customers.select(
            "customer_id",
            "company_name",
            "country",
            F.when(phone_digits.rlike(_VALID_PHONE_PATTERN), phone_digits).alias(
                "phone"
            ),
            F.array_join(tokenize_name(F.col("company_name")), " ").alias("name"),
        ),
        "names",
    )
    words = F.split("name", " ")
    name_keys = F.array(F.array_join(F.sort_array(words), " "), F.array_join(words, ""))
    account_keys = accounts.filter(F.col("name") != "").select(
        "customer_id",
        F.lit(0).alias("kind"),
        F.explode(F.array_distinct(name_keys)).alias("key"),
    )
    labelled = _with_component(accounts, _find_components_by_shared_keys(account_keys))
    return working_table(
        labelled.withColumnRenamed("component", "spelling"), "accounts"
    )


def _extract_match_attributes(accounts: DataFrame) -> DataFrame:
    """Return a ``(spelling, trait, value)`` row per distinct country and phone of each spelling."""
    attributes = accounts.unpivot(
        "spelling", list(TYPO_ALLOWANCE_BY_ATTRIBUTE), "trait", "value"
    )
    return working_table(
        attributes.filter(F.col("value").isNotNull()).distinct(), "traits"
    )


def _find_candidate_leaders(spellings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pair each ``spelling`` with higher-ranked ``leader`` candidates within the typo threshold.

    Each blocking key has one overall leader, one per country and one per phone number.
    """
    rank = F.struct(
        -F.col("n_accounts"), -F.length("name"), F.xxhash64("name"), "spelling"
    )
    scopes = spellings.select("spelling", F.lit("").alias("scope")).union(
        attributes.select("spelling", F.concat("trait", "value"))
    )
    blocking_keys = working_table(
        _build_blocking_keys(spellings)
        .join(spellings, "spelling")
        .join(scopes, "spelling")
        .select("key", rank.alias("node"), "scope"),
        "name-keys",
    )
    edges = build_edges_by_shared_key(blocking_keys, "node", ["key", "scope"]).select(
        "a.spelling", F.col("b.spelling").alias("leader"), F.col("b").alias("rank")
    )
    pairs = working_table(edges.distinct(), "name-pairs")
    spelling_names = spellings.select("spelling", F.col("name").alias("own"))
    spelling_name = F.col("own")
    leader_name = F.col("lead")
    n_letters = F.greatest(
        *[
            F.length(F.replace(name, F.lit(" ")))
            for name in (spelling_name, leader_name)
        ]
    )
    max_cost = n_letters * TYPOS_PER_LETTER + sum(
        F.when(F.array_contains("shared", attribute), allowance).otherwise(0)
        for attribute, allowance in TYPO_ALLOWANCE_BY_ATTRIBUTE.items()
    )
    cost = typo_cost(F.split(spelling_name, " "), F.split(leader_name, " "))
    candidates = _with_shared_attributes(pairs, attributes).join(
        spelling_names, "spelling"
    )
    name_pairs = join_aggregate(
        candidates, spelling_names.toDF("leader", "lead"), ["leader"]
    )
    return working_table(
        name_pairs.filter(cost <= max_cost).select(*pairs.columns), "leaders"
    )


def _with_shared_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add ``shared``: the attributes for which both spellings share a value, or null if none."""
    leader_attributes = attributes.withColumnRenamed("spelling", "leader")
    shared_attributes = (
        pairs.join(attributes, "spelling")
        .join(leader_attributes, leader_attributes.columns, "left_semi")
        .groupBy("spelling", "leader")
        .agg(F.collect_set("trait").alias("shared"))
    )
    return pairs.join(shared_attributes, ["spelling", "leader"], "left")


def _assign_leaders(pairs: DataFrame) -> DataFrame:
    """Assign at most one ``leader`` per spelling, so that no leader is itself assigned to another.

    A spelling with no candidates is a leader. Spellings whose candidates were all assigned to other
    leaders are re-evaluated without those candidates. This converges within a few iterations
    because rank ties are broken pseudo-randomly by hash.
    """
    assignments = pairs.drop("rank").limit(0)
    while not pairs.isEmpty():
        unresolved = pairs.select(F.col("spelling").alias("leader")).distinct()
        new_assignments = working_table(
            join_lookup(pairs, unresolved, ["leader"], "left_anti")
            .groupBy("spelling")
            .agg(F.min_by("leader", "rank").alias("leader")),
            "followers",
        )
        assignments = assignments.unionByName(new_assignments)
        remaining_pairs = join_lookup(
            pairs,
            new_assignments.drop("leader").toDF("leader"),
            ["leader"],
            "left_anti",
        )
        pairs = working_table(
            remaining_pairs.join(new_assignments, "spelling", "left_anti"), "leaders"
        )
    return assignments


def _build_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Return ``(spelling, key)`` rows linking names with a word one typo apart in the same context.

    A word's context is the other words in the name. It is hashed both as written and with each word
    in its canonical form (the most frequent word within one typo). The canonical context allows
    names with several misspelt words to match.
    """
    name_words = spellings.select(
        "spelling", F.explode(F.split("name", " ")).alias("word")
    )
    name_words = working_table(
        name_words.distinct().withColumn("word_id", F.xxhash64("word")), "name-words"
    )
    vocabulary = name_words.groupBy("word", "word_id").count()
    typo_keys = working_table(
        generate_typo_keys(vocabulary.filter(~F.col("word").rlike(r"\p{N}"))),
        "typo-keys",
    )
    most_frequent_word = F.max(F.struct("count", "word_id")).alias("commonest")
    shared_keys = (
        typo_keys.join(vocabulary, "word_id")
        .groupBy("key")
        .agg(most_frequent_word, F.count("*").alias("n_words"))
        .filter(F.col("n_words") > 1)
    )
    words_with_variants = (
        typo_keys.join(shared_keys, "key")
        .groupBy("word_id")
        .agg(
            F.max("commonest")["word_id"].alias("usual_id"),
            F.collect_set("key").alias("keys"),
        )
    )
    spelling_window = Window.partitionBy("spelling")
    word_ids = F.col("word_id"), F.coalesce("usual_id", "word_id")
    contexts = F.array(
        *[
            F.bit_xor(word_id).over(spelling_window).bitwiseXOR(word_id)
            for word_id in word_ids
        ]
    )
    blocking_keys = (
        join_lookup(name_words, words_with_variants, ["word_id"], "left")
        .withColumn("contexts", F.array_distinct(contexts))
        .select("spelling", "keys", F.explode("contexts").alias("context"))
        .select("spelling", "context", F.explode("keys").alias("key"))
        .select("spelling", F.xxhash64("context", "key").alias("key"))
    )
    blocking_keys = working_table(blocking_keys, "context-keys")
    return blocking_keys.join(
        blocking_keys.groupBy("key").count().filter(F.col("count") > 1),
        "key",
        "left_semi",
    )
