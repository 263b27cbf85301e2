"""Customers behind ERP numbers with a typing error, and customers recorded under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.near_keys import one_error_pairs
from strata.sources.workspace import stored


def customer_key_typos(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers one typing error away from the ERP numbers that match no customer.

    ``customers`` has ``cst_key``; ``demographics`` is the silver table, with
    ``cid``.  Returns one row per unmatched ERP number: ``erp_number``;
    ``candidates``, the customers without an exact match that are one error
    away; and ``customer_number``, that customer if there is exactly one.
    """
    numbers = demographics.select(F.col("cid").alias("key")).where("key IS NOT NULL").distinct()
    keys = customers.select(F.col("cst_key").alias("key")).where("key IS NOT NULL").distinct()
    open_numbers, open_keys = numbers.join(keys, "key", "left_anti"), keys.join(numbers, "key", "left_anti")
    found = one_error_pairs(open_numbers, open_keys).groupBy(F.col("left_key").alias("key")).agg(
        F.count("*").alias("candidates"), F.min("right_key").alias("customer_number"))
    return open_numbers.join(found, "key", "left").select(
        F.col("key").alias("erp_number"), F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("customer_number")).alias("customer_number"))


def with_repaired_numbers(demographics: DataFrame, customers: DataFrame) -> DataFrame:
    """``demographics`` with the customer's own number in place of one that holds a typing error.

    A record is repaired only where one customer fits and that customer has no
    record and no other repaired number, so no exact match changes and no
    customer gets two records from different numbers.
    """
    typos = customer_key_typos(customers, demographics).where("customer_number IS NOT NULL")
    single = typos.groupBy("customer_number").agg(F.min("erp_number").alias("cid"), F.count("*").alias("numbers")).where(
        "numbers = 1").select("cid", "customer_number")
    return demographics.join(single, "cid", "left").withColumn("cid", F.coalesce("customer_number", "cid")).select(
        *demographics.columns)


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """Customer ids that belong to one person, from the rows of a customer dimension.

    Records with one birth date and names that are equal or one typing error apart
    belong together, also through other records; case and white space do not
    count.  Records without a birth date or name are left out.  Returns
    ``customer_id``, ``person_id`` (the person's highest id) and ``ids`` (how many
    the person has) for every id of a person with two or more.
    """
    name = F.regexp_replace(F.lower(F.concat(F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit("")))), r"(?U)\s", "")
    # Records with equal names are linked to one of them, which then stands for all.
    records = stored(customers.select("customer_id", "birth_date", name.alias("key")).where(
        "birth_date IS NOT NULL AND key != '' AND customer_id IS NOT NULL").distinct(), "person-records")
    people = stored(records.groupBy("birth_date", "key").agg(F.min("customer_id").alias("id")), "person-names")
    names = people.select("birth_date", "key")
    near = one_error_pairs(names, names, within=["birth_date"]).where("left_key < right_key")
    side = lambda column, id_name: people.select("birth_date", F.col("key").alias(column), F.col("id").alias(id_name))
    links = (records.join(people, ["birth_date", "key"]).select(F.col("customer_id").alias("a"), F.col("id").alias("b"))
             .unionByName(near.join(side("left_key", "a"), ["birth_date", "left_key"])
                          .join(side("right_key", "b"), ["birth_date", "right_key"]).select("a", "b")))
    members = connected_components(links)
    persons = members.groupBy("root").agg(F.max("node").alias("person_id"), F.count("*").alias("ids"))
    return members.join(persons, "root").select(F.col("node").alias("customer_id"), "person_id", "ids")
