"""Customer accounts that belong together through shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.refunds import folded


def contact_links(customers: DataFrame) -> DataFrame:
    """Link each customer id (``high``) to the smallest id (``low``) with the same e-mail address or phone number.

    Addresses are compared without outer blanks and in lower case, phone numbers
    by their digits. Nulls and what is then empty link nobody.
    """
    ways = F.array(F.concat(F.lit("mail "), F.nullif(folded("email"), F.lit(""))),
                   F.concat(F.lit("phone "), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))))
    contacts = customers.filter("customer_id IS NOT NULL").select("customer_id", F.explode(ways).alias("contact"))
    contacts = contacts.filter("contact IS NOT NULL").distinct()
    smallest = contacts.groupBy("contact").agg(F.min("customer_id").alias("low"))
    return contacts.join(smallest, "contact").filter("customer_id > low").select(F.col("customer_id").alias("high"), "low").distinct()


def chained(links: DataFrame) -> DataFrame:
    """Link every id to the smallest one that it reaches over any number of ``links``.

    Each round first moves links from a node to the smallest one below that node,
    then ties all nodes below one node together. Chains halve from round to round.
    A round is checkpointed, so that lost executors don't repeat earlier ones. Nodes
    with very many links stay spread over rows.
    """
    def checksum(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())

    def lowest(links: DataFrame) -> DataFrame:
        return links.groupBy("high").agg(F.min("low").alias("lowest"))

    links = links.checkpoint()
    before, after = None, checksum(links)
    while after != before:
        below = lowest(links).withColumnRenamed("high", "low")
        links = links.join(below, "low", "left").select("high", F.coalesce("lowest", "low").alias("low")).distinct().checkpoint()
        tied = links.join(lowest(links), "high")
        ends = F.explode(F.array("high", "low")).alias("high")
        links = tied.select(ends, F.col("lowest").alias("low")).filter("high > low").distinct().checkpoint()
        before, after = after, checksum(links)
    return links


def customer_groups(customers: DataFrame) -> DataFrame:
    """Per customer id: its group, named by the smallest id in it, and the group's number of ids.

    Needs a checkpoint folder. All rows of an id count, and ids linked with nobody are groups of one.
    """
    groups = chained(contact_links(customers)).select(F.col("high").alias("customer_id"), F.col("low").alias("group_id"))
    ids = customers.select("customer_id").filter("customer_id IS NOT NULL").distinct()
    members = ids.join(groups, "customer_id", "left").select("customer_id", F.coalesce("group_id", "customer_id").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("customers"))
    return members.join(sizes, "group_id").select("customer_id", "group_id", "customers")


# DuckDB statement stating what the report returns (view refund_customers).
CUSTOMER_GROUPS_SQL = r"""
WITH RECURSIVE c AS (
  SELECT DISTINCT customer_id AS id, unnest([
    'm' || nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), ''),
    'p' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
  FROM refund_customers WHERE customer_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM c a JOIN c b USING (contact)),
reach AS (
  SELECT DISTINCT id AS a, id AS b FROM c
  UNION
  SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a)
SELECT a, min(b), count(*) FROM reach GROUP BY a
"""
