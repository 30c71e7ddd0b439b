"""Customer dimension: one row per tax id (CPF) text, with birth and sign-up dates parsed day first."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.functions.dates import with_customer_date, with_customer_timestamp
from vitrine.operators.dedup import first_in_source_order, latest_by
from vitrine.schema import CUSTOMER_HEADERS
from vitrine.sources.exports import distinct_rows, select_mapped

DIM_CUSTOMER_COLUMNS = [
    "tax_id", "email", "name", "birth_date", "phone", "street", "district", "city", "state",
    "postal_code", "created_at", "src_file", "src_row",
]


def customer_columns(raw_customers: DataFrame) -> DataFrame:
    """The eleven customer columns under their dimension names, values unparsed, one row per source row."""
    return distinct_rows(select_mapped(raw_customers, CUSTOMER_HEADERS))


def parse_customer_dates(customers: DataFrame) -> DataFrame:
    """Add birth_date (date) and created_at (UTC timestamp); each value is parsed on its own."""
    return with_customer_timestamp(with_customer_date(customers, "birth_text", "birth_date"), "created_text",
                                   "created_at")


def dedup_customers_first(customers: DataFrame) -> DataFrame:
    """The first record per tax id text in source order; null tax ids form one group."""
    return first_in_source_order(customers, ["tax_id"])


def dedup_customers_latest(customers: DataFrame) -> DataFrame:
    """The most recent record per tax id: latest sign-up date (nulls last), then the later source row.

    Expects ``created_at`` to be parsed already.
    """
    return latest_by(customers, ["tax_id"], "created_at")


def build_dim_customer(raw_customers: DataFrame, keep: str = "first", keep_source_text: bool = False) -> DataFrame:
    """The customer dimension.

    ``keep="first"`` keeps the first record per tax id in export order (what the store's cleaning
    job does); ``keep="latest"`` keeps the most recent record (what its documentation asks for).
    Dates are parsed after deduplication when the rule allows it, so each row is parsed once.
    ``keep_source_text`` also keeps ``birth_text`` and ``created_text`` for type checks.
    """
    customers = customer_columns(raw_customers)
    if keep == "first":
        dim = parse_customer_dates(dedup_customers_first(customers))
    elif keep == "latest":
        dim = dedup_customers_latest(parse_customer_dates(customers))
    else:
        raise ValueError(f"keep must be 'first' or 'latest', not {keep!r}")
    extra = ["birth_text", "created_text"] if keep_source_text else []
    return dim.select(*DIM_CUSTOMER_COLUMNS, *extra)
