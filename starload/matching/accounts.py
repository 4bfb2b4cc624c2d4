"""Match duplicate customer accounts by shared contact details or similar names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    when,
    xxhash64,
)

from starload.functions.text import normalize_text
from starload.operators.components import connected_components
from starload.operators.edit_distance import find_similar_texts
from starload.operators.joins import join_lookup, spread
from starload.scratch import materialize

MIN_PHONE_DIGITS = 9
MIN_NAME_LENGTH = 6
SAME_NAME_CHUNK_SIZE = 1_000


def group_by_contact(customers: DataFrame) -> DataFrame:
    """Group accounts transitively linked by email or phone number, returning each customer's group id and size.

    Each account is linked to the lowest id with the same contact, so a contact shared by n accounts yields n edges.
    """
    email = normalize_text(col("email"))
    phone_digits = regexp_replace("telephone", "[^0-9]+", "")
    valid_contacts = array(
        when(email.contains("@"), email),
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    contacts = customers.select(
        "client_id", explode(valid_contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("client_id").alias("first_account"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = join_lookup(
        contacts, shared_contacts, ["contact"], "inner", spread_by="client_id"
    )

    child_accounts = connected_components(
        edges.select("client_id", "first_account")
    ).toDF("client_id", "group_id")
    group_sizes = child_accounts.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    root_accounts = group_sizes.withColumn("client_id", col("group_id"))
    linked_accounts = join_lookup(
        child_accounts, group_sizes, ["group_id"], spread_by="client_id"
    ).unionByName(root_accounts)
    return customers.join(linked_accounts, "client_id", "left").select(
        "client_id",
        coalesce("group_id", "client_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def match_names(
    customers: DataFrame, max_edits: int = 2, chunk_size: int = SAME_NAME_CHUNK_SIZE
) -> DataFrame:
    """Return customer pairs in the same postcode whose names are within ``max_edits`` edits, ignoring case.

    Distinct names are matched first, then joined back to customers. Customers with a very common name are split
    into chunks to distribute pair generation across tasks.
    """
    name_keys = ["code_postal", "name"]
    customer_names = customers.select(
        "client_id", "code_postal", normalize_text(col("nom")).alias("name")
    ).filter((length("name") >= MIN_NAME_LENGTH) & (col("code_postal") != ""))
    name_counts = materialize(
        customer_names.groupBy(*name_keys).agg(count("*").alias("bearers"))
    )
    fuzzy_matches = find_similar_texts(
        name_counts.select(*name_keys).toDF("block", "text"), max_edits
    )
    exact_matches = name_counts.filter(col("bearers") > 1).select(
        *name_keys, "name", lit(0)
    )
    name_pairs = fuzzy_matches.union(exact_matches).toDF(
        *name_keys, "other_name", "distance"
    )

    chunk_counts = name_counts.select(
        *name_keys, ceil(col("bearers") / chunk_size).alias("chunks")
    )
    pairs_with_chunks = name_pairs.join(
        chunk_counts.withColumnRenamed("name", "other_name"),
        ["code_postal", "other_name"],
    )
    replicated_customers = join_lookup(
        customer_names, pairs_with_chunks, name_keys, "inner", spread_by="client_id"
    ).select(
        "client_id",
        "code_postal",
        col("other_name").alias("name"),
        "distance",
        explode(sequence(lit(0), col("chunks") - 1)).alias("chunk"),
    )
    salted_customers = join_lookup(
        customer_names, chunk_counts, name_keys, "inner", spread_by="client_id"
    ).select(
        *name_keys,
        pmod(xxhash64("client_id"), "chunks").alias("chunk"),
        col("client_id").alias("other_id"),
    )
    return (
        spread(replicated_customers, *name_keys, "chunk")
        .join(salted_customers, [*name_keys, "chunk"])
        .filter((col("distance") > 0) | (col("client_id") < col("other_id")))
        .select(
            least("client_id", "other_id").alias("client_a"),
            greatest("client_id", "other_id").alias("client_b"),
            "code_postal",
            "distance",
        )
    )
