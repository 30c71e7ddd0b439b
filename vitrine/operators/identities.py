"""Recognising customer records and orders that belong to one person, by tax id and e-mail address.

A record with both keys links them, and everything that any chain of links connects is one person.
Only distinct links are followed; the records themselves are joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws
from vitrine.schema import SOURCE_POSITION
from vitrine.session import materialize
from vitrine.sources.exports import distinct_rows

#: Digits of a complete tax id; exports sometimes lose its leading zeros.
TAX_ID_DIGITS = 11


def tax_key(text: Column) -> Column:
    """``cpf:`` and the tax id's digits with lost zeros restored; null unless that is a possible tax id."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    possible = digits.rlike("[1-9]") & (F.length(digits) <= TAX_ID_DIGITS)
    return F.when(possible, F.concat(F.lit("cpf:"), F.lpad(digits, TAX_ID_DIGITS, "0")))


def email_key(text: Column) -> Column:
    """``email:`` and the address in lower case without white space around it; null unless it has an ``@``."""
    address = strip_ws(F.lower(text))
    return F.when(address.contains("@"), F.concat(F.lit("email:"), address))


def identity_records(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """(kind, src_file, src_row, tax_key, email_key): one row per source row of both exports."""
    def keyed(kind: str, rows: DataFrame, tax_id: str, email: str) -> DataFrame:
        narrow = rows.select(*SOURCE_POSITION, tax_key(F.col(tax_id)).alias("tax_key"), email_key(F.col(email)).alias("email_key"))
        return distinct_rows(narrow).select(F.lit(kind).alias("kind"), "*")

    return keyed("customer", raw_customers, "cpf", "email").unionByName(
        keyed("order", raw_orders, "endereco_entrega_cpf", "cliente_email"))


def smallest_connected_key(links: DataFrame, out: str) -> DataFrame:
    """(key, smallest) for every key in ``links`` (a, b): the smallest key that links lead to, itself included.

    Each round points keys at the smallest key near them, first from larger neighbours, then from
    smaller ones, until nothing changes. Rounds grow with the logarithm of the longest chain. Their
    links are saved under ``out``, and a key with very many links is never gathered in one row.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{out}/links-0")
    n_round, seen = 0, None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, n_round = state, n_round + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("nearest"))
        raised = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("nearest").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("lowest"))
        lowered = raised.join(lowest, "a").where("b > lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        links = materialize(lowered.unionByName(lowest.toDF("a", "b")).distinct(), f"{out}/links-{n_round}")
    return links.toDF("key", "smallest").unionByName(links.select(F.col("b").alias("key"), F.col("b").alias("smallest")).distinct())


def customer_identities(raw_customers: DataFrame, raw_orders: DataFrame, out: str) -> DataFrame:
    """(kind, src_file, src_row, person_id) for every source row of the customer and order exports.

    ``person_id`` is the smallest key of all the person's records; a record with neither a usable tax id
    nor an e-mail address has none. Names, phones and addresses join nobody. Intermediate tables go to ``out``.
    """
    records = materialize(identity_records(raw_customers, raw_orders), f"{out}/records")
    links = records.where("tax_key is not null and email_key is not null").select(F.col("tax_key").alias("a"), F.col("email_key").alias("b"))
    people = smallest_connected_key(links, out)
    own = F.coalesce("tax_key", "email_key")
    found = records.where(own.isNotNull()).join(people, own == F.col("key"), "left").withColumn("person_id", F.coalesce("smallest", own))
    unknown = records.where(own.isNull()).withColumn("person_id", F.lit(None).cast("string"))
    columns = ["kind", *SOURCE_POSITION, "person_id"]
    return found.select(*columns).unionByName(unknown.select(*columns))
