"""Identity resolution: find accounts that belong to the same person so customer reports can deduplicate them.

Accounts are never compared pairwise. Each gets a few match keys, and accounts that share a key are linked
and grouped into connected components, so a key shared by a million accounts produces only a million rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    size,
    sort_array,
    split,
    trim,
    when,
)

from tillmark.functions.text import (
    chars_not_in_name,
    extract_email_domain,
    normalize_email_local_part,
    normalize_email,
    normalize_name,
    generate_deletion_variants,
)
from tillmark.operators.components import find_connected_components, link_ids_by_key
from tillmark.operators.joins import lookup_join, union_all
from tillmark.operators.top import get_top_n_per_group
from tillmark.reports import facts
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

# Types of evidence that two accounts belong to the same person, strongest first.
SAME_EMAIL = "same_email"
SAME_MAILBOX = "same_name_and_mailbox"
SIMILAR_NAME = "similar_name_same_mailbox"
SIMILAR_MAILBOX = "same_name_similar_mailbox"
SAME_HABITS = "same_name_and_habits"
EVIDENCE_BY_STRENGTH = [
    SAME_EMAIL,
    SAME_MAILBOX,
    SIMILAR_NAME,
    SIMILAR_MAILBOX,
    SAME_HABITS,
]


def linked_accounts(shop: Shop) -> DataFrame:
    """Group accounts from the customers table and feed that share an email address in any record version."""
    versions = union_all(
        table.filter(facts.is_set("id")).select(
            "id", normalize_email("email").alias("key")
        )
        for table in (shop.customers, shop.table("customer_feed"))
    )
    edges = link_ids_by_key(versions).select("id", "anchor").distinct()
    return find_connected_components(
        versions.select("id").distinct(), edges
    ).withColumnRenamed("id", "customer_id")


def with_merged_accounts(shop: Shop, groups: DataFrame) -> Shop:
    """Return the shop with each (customer_id, group_id) group merged into one account, so reports count people.

    A group's orders are reassigned to its lowest id in the customers table, and its other accounts are dropped.
    """
    canonical_ids = (
        groups.join(facts.accounts(shop), "customer_id", "left_semi")
        .groupBy("group_id")
        .agg(F.min("customer_id").alias("leader_id"))
    )
    id_mapping = materialize(
        lookup_join(groups, canonical_ids, "group_id")
        .filter(col("customer_id") != col("leader_id"))
        .select("customer_id", "leader_id")
    )
    orders = shop.orders.join(id_mapping, "customer_id", "left")
    return shop.with_tables(
        shop_orders=orders.withColumn(
            "customer_id", coalesce("leader_id", "customer_id")
        ).drop("leader_id"),
        shop_customers=shop.customers.join(
            id_mapping.withColumnRenamed("customer_id", "id"), "id", "left_anti"
        ),
    )


def _filter_shared_values(accounts: DataFrame, column: str) -> DataFrame:
    """Keep accounts with a duplicate value in `column`, adding the number of other accounts sharing it as `others`."""
    shared_values = (
        accounts.groupBy(column)
        .agg((count("*") - 1).alias("others"))
        .filter(col("others") > 0)
    )
    return materialize(lookup_join(accounts, shared_values, column))


def _with_match_scopes(
    accounts: DataFrame, min_extra_chars: int, max_word_frequency: int
) -> DataFrame:
    """Add the `scopes` in which an email local part is unlikely to match an unrelated person, on any domain.

    People with the same name often choose a local part that just spells that name. Such a local part
    counts as evidence only if the name contains a rare word, and only within one country.
    """
    words = accounts.select(
        "id", explode(array_distinct(split("name", " "))).alias("word")
    )
    rare_words = (
        words.groupBy("word").count().filter(col("count") <= max_word_frequency)
    )
    rare_name_flags = (
        lookup_join(words, rare_words, "word", "left_semi")
        .select("id", lit(True).alias("is_rare"))
        .distinct()
    )
    scopes = array(
        when(
            length(chars_not_in_name(col("mailbox"), col("name"))) >= min_extra_chars,
            "anywhere",
        ),
        when(col("is_rare"), concat_ws(" ", lit("in"), "country")),
    )
    return accounts.join(rare_name_flags, "id", "left").withColumn(
        "scopes", array_compact(scopes)
    )


def _get_distinctive_products(
    shop: Shop,
    same_name_accounts: DataFrame,
    num_products: int,
    max_collision_prob: float,
) -> DataFrame:
    """Return the `num_products` rarest products that each account bought in more than one order.

    A product qualifies only if, given the share of all buyers who repurchase it, the probability that
    another account with the same name also does is at most `max_collision_prob`. This excludes
    best-sellers and requires rarer products for more common names.
    """
    orders = facts.completed_orders(shop).filter(facts.is_set("customer_id"))
    buyer_count = orders.select("customer_id").distinct().count()
    repeat_purchases = materialize(
        orders.join(shop.order_items.filter(col("quantity") > 0), "order_id")
        .groupBy(col("customer_id").alias("id"), "product_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("bought_again"))
        .filter("bought_again")
    )
    popularity = repeat_purchases.groupBy("product_id").agg(
        count("*").alias("rebuyers")
    )
    distinctive_purchases = lookup_join(
        repeat_purchases.join(same_name_accounts.select("id", "others"), "id"),
        popularity,
        "product_id",
    ).filter(col("others") * col("rebuyers") <= max_collision_prob * buyer_count)
    return (
        get_top_n_per_group(
            distinctive_purchases.filter(col("rebuyers") > 1),
            ["id"],
            ["rebuyers", "product_id"],
            num_products,
        )
        .groupBy("id")
        .agg(sort_array(collect_list("product_id")).alias("habits"))
        .filter(size("habits") == num_products)
    )


def _build_match_keys(
    accounts: DataFrame, evidence: str, *key_columns: str
) -> DataFrame:
    strength = lit(EVIDENCE_BY_STRENGTH.index(evidence)).alias("strength")
    key = concat_ws(
        "\n", strength, *(col(column).cast("string") for column in key_columns)
    )
    return accounts.filter(facts.is_set(*key_columns)).select(
        "id", key.alias("key"), strength
    )


def match_identities(
    shop: Shop,
    *,
    min_extra_chars: int = 4,
    max_word_frequency: int = 2,
    min_fuzzy_length: int = 8,
    num_repeat_products: int = 2,
    max_collision_prob: float = 0.05,
) -> DataFrame:
    """Return each account with its likely `person_id`, that person's `account_count`, and the match `evidence`.

    Accounts with the same email always match. Accounts with the same name, ignoring case, accents and
    word order, also need one of the following:

    - The same email local part and domain.
    - The same local part, or one a typo away, on any domain, if it is distinctive: it has at least
      `min_extra_chars` characters not in the name, or the accounts share a country and a word of the name
      appears in at most `max_word_frequency` accounts.
    - The same `num_repeat_products` repurchased products, each rare enough that the probability of another
      account with that name repurchasing it is at most `max_collision_prob`.

    If the local parts are equal, the names may differ by one typo instead. Names and local parts shorter than
    `min_fuzzy_length` must match exactly. `person_id` is the person's lowest account id, and `evidence` is the
    strongest type that links this account to another, or null if it is unmatched.
    """
    normalized = shop.customers.select(
        "id",
        normalize_email("email").alias("email"),
        normalize_name("name").alias("name"),
        normalize_email_local_part("email").alias("mailbox"),
        extract_email_domain("email").alias("host"),
        lower(trim("country")).alias("country"),
    )
    accounts = materialize(
        _with_match_scopes(materialize(normalized), min_extra_chars, max_word_frequency)
    )
    same_name_accounts = _filter_shared_values(accounts, "name")
    scopes_with_domain = array_append("scopes", concat(lit("at "), "host"))
    mailbox_candidates = _filter_shared_values(accounts, "mailbox").withColumn(
        "scope", explode(scopes_with_domain)
    )
    name_candidates = same_name_accounts.withColumn("scope", explode("scopes"))
    distinctive_products = _get_distinctive_products(
        shop, same_name_accounts, num_repeat_products, max_collision_prob
    )

    def with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
        variants = explode(generate_deletion_variants(col(column)))
        return df.filter(length(column) >= min_fuzzy_length).withColumn(
            "variant", variants
        )

    match_keys = [
        _build_match_keys(accounts, SAME_EMAIL, "email"),
        _build_match_keys(mailbox_candidates, SAME_MAILBOX, "name", "mailbox", "scope"),
        _build_match_keys(
            with_deletion_variants(mailbox_candidates, "name"),
            SIMILAR_NAME,
            "variant",
            "mailbox",
            "scope",
        ),
        _build_match_keys(
            with_deletion_variants(name_candidates, "mailbox"),
            SIMILAR_MAILBOX,
            "name",
            "variant",
            "scope",
        ),
        _build_match_keys(
            same_name_accounts.join(distinctive_products, "id"),
            SAME_HABITS,
            "name",
            "habits",
        ),
    ]
    edges = materialize(
        link_ids_by_key(materialize(union_all(match_keys))).select(
            "id", "anchor", "strength"
        )
    )
    evidence = edges.groupBy("id").agg(
        get(lit(EVIDENCE_BY_STRENGTH), F.min("strength")).alias("evidence")
    )
    components = find_connected_components(
        accounts.select("id"), edges.select("id", "anchor").distinct()
    )
    return components.join(evidence, "id", "left").toDF(
        "customer_id", "person_id", "account_count", "evidence"
    )
