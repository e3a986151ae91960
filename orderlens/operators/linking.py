"""Different texts that stand for one thing: ids of one person, misspelt product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import email_is_valid, strip_outer
from orderlens.functions.money import money_sum
from orderlens.operators.components import connected_components
from orderlens.operators.enrich import spread_left_join
from orderlens.plans.store import Scratch, staged

NAMES_TOGETHER = 1_000  # catalogue names that a product is compared with at once


def linked_customers(typed_customers: DataFrame) -> DataFrame:
    """Groups of customer ids that share an email address, directly or through other ids.

    ``typed_customers`` are customer rows before deduplication, so old
    addresses link too.  Addresses that aren't valid or end in '@' link nothing.
    Returns customer_id, person_id (the smallest id of its group) and num_ids,
    one row per id; rows without an id are left out.

    An address links each of its ids to the smallest one, not all to each other,
    so one that very many ids share adds one link per id.
    """
    scratch = Scratch("linked-customers")
    known = scratch.staged(typed_customers.where("customer_id is not null").select("customer_id", "email").distinct())
    usable = known.where(email_is_valid("email") & ~F.col("email").endswith("@"))
    first = usable.groupBy(F.col("email").alias("_email")).agg(F.min("customer_id").alias("v"))
    groups = connected_components(spread_left_join(usable, first, "email", "_email").select(F.col("customer_id").alias("u"), "v"))
    ids = known.select("customer_id").distinct()
    persons = staged(ids.join(groups, ids["customer_id"] == groups["node"], "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id")), "linked-customers")
    scratch.drop_all()
    sizes = persons.groupBy(F.col("person_id").alias("_person")).agg(F.count(F.lit(1)).alias("num_ids"))
    return spread_left_join(persons, sizes, "person_id", "_person").select("customer_id", "person_id", "num_ids")


def product_name_repairs(orders: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogue product that each product text without a match most likely means.

    ``orders`` are cleaned orders.  Returns per text: product, num_rows,
    lost_revenue (of its completed orders, which no category report has),
    suggested_name and edits, the characters to insert, delete or replace once
    both are stripped and in lower case.  Of equally near names the smallest
    counts; an empty catalogue suggests nothing.

    Orders are added up per text first.  Each text then meets the whole
    catalogue, in blocks of about ``NAMES_TOGETHER`` names.
    """
    plain = lambda name: F.lower(strip_outer(name))
    names = products.where("product_name is not null").select(F.col("product_name").alias("name")).distinct()
    texts = orders.where("product is not null").groupBy("product").agg(
        F.count(F.lit(1)).alias("num_rows"), money_sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("lost_revenue"))
    unmatched = texts.join(names, texts["product"] == names["name"], "left_anti")
    blocks = names.count() // NAMES_TOGETHER + 1
    listed = names.groupBy(F.pmod(F.xxhash64("name"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("name", plain("name").alias("plain"))).alias("names"))
    distance = lambda name: F.struct(F.levenshtein(name["plain"], plain("product")).alias("edits"), name["name"].alias("name"))
    compared = unmatched.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).join(listed, "block", "left")
    nearest = compared.withColumn("nearest", F.array_min(F.transform("names", distance)))
    return nearest.groupBy("product", "num_rows", "lost_revenue").agg(F.min("nearest").alias("nearest")).select(
        "product", "num_rows", "lost_revenue", F.col("nearest.name").alias("suggested_name"), F.col("nearest.edits").alias("edits"))
