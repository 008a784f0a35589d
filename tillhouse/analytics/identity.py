"""Identity resolution for customer accounts and web visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
)

from tillhouse.entities import CLICKSTREAM, CUSTOMERS
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup, tiled_join
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.operators.spelling import find_pairs_one_edit_apart
from tillhouse.runtime import checkpoint, union_by_name
from tillhouse.sources.shop import ShopData


def _normalise_text(column: str) -> Column:
    """Trim and lowercase a column, converting empty strings to null so they never match."""
    return nullif(lower(trim(column)), lit(""))


def _with_blocking_key(
    accounts: DataFrame, text_column: str, country: Column
) -> DataFrame:
    """Return customer ids with a blocking key, `heading`: (country, name) or (null, email)."""
    blocking_key = struct(
        country.cast("string").alias("country"), col(text_column).alias("text")
    )
    return accounts.select("customer_id", blocking_key.alias("heading"))


def find_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Return account pairs with the `same_email`, a `similar_name` in the same country, or both.

    Accounts are indexed by email and name, then probed by email, name and names at edit distance 1.
    Joining on these blocking keys yields only matches, so no similarity filter is needed afterwards.
    """
    accounts = customers.select(
        "customer_id",
        _normalise_text("email").alias("email"),
        _normalise_text("country").alias("country"),
        _normalise_text("customer_name").alias("name"),
    )
    named_accounts = drop_rows_with_nulls(accounts, "country", "name")
    name_variants = lookup(
        named_accounts,
        find_pairs_one_edit_apart(named_accounts, "country", "name"),
        ["country", "name"],
        "inner",
    )

    by_email = _with_blocking_key(
        drop_rows_with_nulls(accounts, "email"), "email", lit(None)
    )
    by_name = _with_blocking_key(named_accounts, "name", col("country"))
    by_name_variant = _with_blocking_key(name_variants, "other_name", col("country"))
    probe_keys = union_by_name([by_email, by_name, by_name_variant]).toDF(
        "customer_a", "heading"
    )
    index_keys = union_by_name([by_email, by_name]).toDF("customer_b", "heading")
    is_name_match = isnotnull("heading.country")
    return (
        tiled_join(probe_keys, index_keys, "heading")
        .filter(col("customer_a") < col("customer_b"))
        .groupBy("customer_a", "customer_b")
        .agg(
            bool_or(~is_name_match).alias("same_email"),
            bool_or(is_name_match).alias("similar_name"),
        )
    )


def resolve_identities(clicks: DataFrame) -> DataFrame:
    """Map each signed-in visitor and customer to an identity, with that identity's member counts.

    Each visitor is first mapped to its lowest customer id, so only visitors shared by multiple
    accounts contribute edges to the connected components search.
    """
    id_columns = ["visitor_id", "customer_id"]
    sign_ins = checkpoint(
        drop_rows_with_nulls(clicks, *id_columns).select(*id_columns).distinct()
    )
    visitor_nodes = sign_ins.groupBy("visitor_id").agg(
        F.min("customer_id").alias("node")
    )
    edges = lookup(sign_ins, visitor_nodes, "visitor_id", "inner").select(
        "customer_id", "node"
    )
    customer_nodes = sign_ins.select(
        "customer_id", col("customer_id").alias("node")
    ).distinct()

    members = union_by_name(
        nodes.select(
            lit(kind).alias("id_kind"), col(f"{kind}_id").alias("member_id"), "node"
        )
        for kind, nodes in (("visitor", visitor_nodes), ("customer", customer_nodes))
    )
    resolved_members = checkpoint(
        lookup(members, connected_components(edges), "node").select(
            "id_kind", "member_id", coalesce("component", "node").alias("identity_id")
        )
    )
    member_counts = resolved_members.groupBy("identity_id").agg(
        count_if(col("id_kind") == "customer").alias("customer_count"),
        count_if(col("id_kind") == "visitor").alias("visitor_count"),
    )
    return lookup(resolved_members, member_counts, "identity_id", "inner")


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that probably belong to the same person.

    Accounts match if they share an email, or share a country and have names within edit distance 1.
    Matching ignores case and surrounding spaces, and is not transitive.
    """
    return find_duplicate_accounts(ShopData(spark, data_dir).silver(CUSTOMERS))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitors and customers that are transitively linked by sign-ins into identities.

    This lets anonymous clicks be attributed to a customer across devices. The identity id is the
    group's lowest customer id. Ids that were never linked are excluded.
    """
    return resolve_identities(ShopData(spark, data_dir).bronze(CLICKSTREAM))
