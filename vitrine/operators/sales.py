"""Sales fact: one row per item of each loadable order export row whose product is known.

An order row *loads* when its ``items_json`` is a JSON array and its creation date is blank or
parses. Its items are the array's elements before the first element that is not an object; each
becomes a line with ``item_pos`` its zero-based index. Order header values repeat on every line.
Rows that cannot be fully loaded are listed in a reject table with the first reason that applies.

Everything here is built-in Spark SQL: the JSON is parsed once per order into a VARIANT and the
item fields are read from it, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import with_order_timestamp
from vitrine.functions.items import count_leading_objects, item_map, items_array, leading_objects, map_text, parse_wrapped
from vitrine.functions.numbers import MONEY, parse_decimal_comma, parse_whole_text
from vitrine.functions.text import is_blank
from vitrine.schema import FACT_SALES_SCHEMA, ITEM_KEYS, ITEM_PRICES, ORDER_AMOUNTS, ORDER_HEADERS, SOURCE_POSITION
from vitrine.sources.exports import distinct_rows, select_mapped

HEADER_TEXT_COLUMNS = [
    "customer_tax_id", "customer_email", "status", "payment_method", "shipping_method", "ship_name",
    "ship_phone", "ship_street", "ship_number", "ship_district", "ship_city", "ship_postal_code",
]
FACT_COLUMNS = [f.name for f in FACT_SALES_SCHEMA.fields]
LINE_KEY = ["src_file", "src_row", "item_pos"]

REJECT_INVALID_JSON = "invalid_json"
REJECT_INVALID_DATE = "invalid_date"
REJECT_NON_OBJECT_ITEM = "non_object_item"


def order_header_columns(raw_orders: DataFrame, repeats: bool = False) -> DataFrame:
    """The nineteen header fields and the item array under the fact's names, values unparsed.

    ``repeats`` leaves source rows that were delivered again, for reports that drop them later on narrower rows.
    """
    headers = select_mapped(raw_orders, ORDER_HEADERS)
    return headers if repeats else distinct_rows(headers)


def parse_items(orders: DataFrame) -> DataFrame:
    """Add ``items`` (array<variant> or null), ``is_array``, ``n_elements`` and ``n_objects``."""
    parsed = orders.withColumn("items", items_array(parse_wrapped(F.col("items_json"))))
    return (
        parsed.withColumn("is_array", F.col("items").isNotNull())
        .withColumn("n_elements", F.size("items").cast("int"))
        .withColumn("n_elements", F.when(F.col("is_array"), F.col("n_elements")))
        .withColumn("n_objects", count_leading_objects(F.col("items")))
    )


def type_order_header(orders: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse amounts (decimal comma rule) and the creation time; keep the raw date text's verdict.
    With ``keep_raw`` the amounts' source text is kept as ``raw_<column>``."""
    typed = orders
    if keep_raw:
        typed = typed.select("*", *[F.col(c).alias(f"raw_{c}") for c in ORDER_AMOUNTS])
    for c in ORDER_AMOUNTS:
        typed = typed.withColumn(c, parse_decimal_comma(F.col(c)))
    typed = with_order_timestamp(typed, "created_at", "__created", ok_col="date_ok")
    return typed.withColumn("created_at", F.col("__created")).drop("__created")


def reject_reason() -> F.Column:
    """The first reason that applies, or null for a row that loads all its items."""
    return (
        F.when(~F.col("is_array"), F.lit(REJECT_INVALID_JSON))
        .when(~F.col("date_ok"), F.lit(REJECT_INVALID_DATE))
        .when(F.col("n_objects") < F.col("n_elements"), F.lit(REJECT_NON_OBJECT_ITEM))
    )


def prepared_orders(raw_orders: DataFrame, keep_raw: bool = False, repeats: bool = False) -> DataFrame:
    """Distinct order rows with parsed items, typed header and a reject reason. Parsing happens
    once per order row, before the items are exploded."""
    orders = parse_items(type_order_header(order_header_columns(raw_orders, repeats), keep_raw))
    return orders.withColumn("reason", reject_reason())


def is_loadable() -> F.Column:
    return F.col("is_array") & F.col("date_ok")


def explode_items(orders: DataFrame, any_date: bool = False) -> DataFrame:
    """One row per leading object element of each loadable order row, with ``item_pos`` and ``item``.

    With ``any_date``, also of rows that don't load because of their date alone.

    Rows that do not load get a null array, which explodes to nothing. This keeps the test out of a
    ``Filter``: the optimizer would move a filter on ``is_array``/``date_ok`` below the projection
    that computes them and parse every order twice.
    """
    items = F.when(F.col("is_array") if any_date else is_loadable(), leading_objects(F.col("items"), F.col("n_objects")))
    return orders.select(
        *[c for c in orders.columns if c not in ("items",)],
        F.posexplode(items).alias("item_pos", "item"),
    ).withColumn("item_pos", F.col("item_pos").cast("int"))


def item_fields(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Extract the seven item fields; absent quantity is 1, absent prices are 0, explicit nulls stay.

    The item object is read once into a ``map<string,variant>``; each field's value is then taken
    as text (a JSON string as is, a number as its exact text) and parsed by the same rules -- a
    number and its text give the same value, so no per-field type test is needed. Key presence
    alone decides the defaults. With ``keep_raw`` the source text of quantity and prices is kept
    as ``raw_<column>`` (null when absent, JSON null or blank text).
    """
    staged = lines.select(*[c for c in lines.columns if c != "item"], item_map(F.col("item")).alias("__m"))
    m = F.col("__m")
    staged = staged.select(
        "*", *[map_text(m, key).alias(f"__t_{c}") for c, key in ITEM_KEYS.items()],
        *[F.map_contains_key(m, ITEM_KEYS[c]).alias(f"__p_{c}") for c in ("quantity", *ITEM_PRICES)],
    )

    def t(c: str) -> F.Column:
        return F.col(f"__t_{c}")

    def present(c: str) -> F.Column:
        return F.col(f"__p_{c}")

    out = staged.select(
        *[c for c in lines.columns if c != "item"],
        parse_whole_text(t("product_id")).alias("product_id"),
        t("product_name").alias("product_name"),
        t("product_sku").alias("product_sku"),
        F.when(~present("quantity"), F.lit(1)).otherwise(parse_whole_text(t("quantity"), "int")).alias("quantity"),
        *[F.when(~present(c), F.lit(0).cast(MONEY)).otherwise(parse_decimal_comma(t(c))).alias(c) for c in ITEM_PRICES],
        *([F.when(~is_blank(t(c)), t(c)).alias(f"raw_{c}") for c in ("quantity", *ITEM_PRICES)] if keep_raw else []),
    )
    return out


def item_lines(raw_orders: DataFrame) -> DataFrame:
    """All item lines of loadable rows, typed, before the known-product filter (fact columns)."""
    return item_lines_from(prepared_orders(raw_orders))


def item_lines_from(prepared: DataFrame, any_date: bool = False) -> DataFrame:
    return item_fields(explode_items(prepared, any_date)).select(*FACT_COLUMNS)


def known_product_filter(lines: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Lines whose product id is in ``product_ids``; a semi join never multiplies lines, and a null
    id never matches.

    Spark infers ``product_id IS NOT NULL`` for the join key and evaluates it below the projection,
    which re-derives the id from the item; passing the lines through a generator would avoid that
    but also stop column pruning, which costs more for the many reports that read few columns."""
    return lines.join(product_ids.select("product_id"), "product_id", "left_semi").select(*lines.columns)


def orphan_lines(lines: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Lines dropped by ``known_product_filter``: product id null or not in the dimension."""
    return lines.join(product_ids.select("product_id"), "product_id", "left_anti").select(*lines.columns)


def missing_product_ids(lines: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Distinct non-null product ids sold but absent from the dimension (before lines are filtered)."""
    sold = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return sold.join(product_ids.select("product_id"), "product_id", "left_anti")


def order_rejects(prepared: DataFrame) -> DataFrame:
    """Order rows that cannot be fully loaded: src_file, src_row, order_id, reason, payload."""
    row = F.struct("src_file", "src_row", "order_id", "reason", F.col("items_json").alias("payload"))
    return where_computed(prepared, F.col("reason").isNotNull(), row)


def where_computed(df: DataFrame, condition: F.Column, row: F.Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, shaped as the struct ``row``.

    For conditions on columns computed by costly expressions (JSON and date parsing): a plain
    filter would be moved below the projection that computes them and evaluate them twice, while
    exploding a one-element array (or null) reads the computed columns once.
    """
    kept = df.select(F.explode(F.when(condition, F.array(row))).alias("__row"))
    return kept.select("__row.*")


# Parsed numbers whose source text is kept for type checks.
RAW_CHECKED = [*ORDER_AMOUNTS, "quantity", *ITEM_PRICES]


def lines_with_source_text(raw_orders: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Fact lines (known products) with ``raw_<column>`` source text for every parsed number."""
    prepared = prepared_orders(raw_orders, keep_raw=True)
    lines = item_fields(explode_items(prepared), keep_raw=True)
    lines = lines.select(*FACT_COLUMNS, *[f"raw_{c}" for c in RAW_CHECKED])
    return known_product_filter(lines, product_ids)


def lines_and_rejects(raw_orders: DataFrame) -> DataFrame:
    """All item lines as in ``lines_with_source_text``, and every row that can't be fully loaded, from one parse of the export.

    Save it before use. Lines have an ``item_pos``. Each rejected row is where ``rejected`` holds, with ``reason``
    and ``payload``; that may be its first line.
    """
    prepared = prepared_orders(raw_orders, keep_raw=True)
    items = F.when(is_loadable(), leading_objects(F.col("items"), F.col("n_objects")))
    rows = prepared.select(*(c for c in prepared.columns if c != "items"), F.posexplode_outer(items).alias("item_pos", "item"))
    rejected = F.col("reason").isNotNull() & (F.coalesce("item_pos", F.lit(0)) == 0)
    typed = item_fields(rows.withColumn("item_pos", F.col("item_pos").cast("int")), keep_raw=True).withColumn("rejected", rejected)
    return typed.select(*FACT_COLUMNS, *(f"raw_{c}" for c in RAW_CHECKED), "rejected", "reason", F.when(F.col("rejected"), F.col("items_json")).alias("payload"))


def build_fact_sales(raw_orders: DataFrame, product_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sales fact and its reject table. ``product_ids`` holds the dimension's product ids."""
    prepared = prepared_orders(raw_orders)
    fact = known_product_filter(item_lines_from(prepared), product_ids)
    return fact, order_rejects(prepared)


def lines_with_repeats(raw_orders: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Fact lines in which a source row that was delivered again counts again.

    Enough for reports on distinct or first lines, and spares shuffling the item arrays.
    """
    return known_product_filter(item_lines_from(prepared_orders(raw_orders, repeats=True)), product_ids)


# --- orders exported again --------------------------------------------------------------------


def order_candidates(prepared: DataFrame, product_ids: DataFrame) -> DataFrame:
    """The sales lines of every loadable row, and for each such row one more that only says where it stands."""
    lines = known_product_filter(item_lines_from(prepared), product_ids)
    places = where_computed(prepared, is_loadable(), F.struct("order_id", *SOURCE_POSITION))
    return lines.unionByName(places, allowMissingColumns=True)


def last_order_rows(candidates: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Per order, the candidates of its last loadable export row in source order, each once.

    One sort by order and position brings copies of a line together, so lines are never collected into arrays.
    """
    place = F.struct(*SOURCE_POSITION)
    line = F.struct(*SOURCE_POSITION, "item_pos")
    newest_first = Window.partitionBy(*keys).orderBy(*(F.desc(c) for c in SOURCE_POSITION), "item_pos")
    marked = candidates.select("*", F.first(place).over(newest_first).eqNullSafe(place).alias("__last"),
                               F.lag(line).over(newest_first).eqNullSafe(line).alias("__copy"))
    return marked.where(F.col("__last") & ~F.col("__copy")).drop("__last", "__copy")


def lines_of_orders(orders: DataFrame) -> DataFrame:
    """The fact lines among order rows."""
    return orders.where(F.col("item_pos").isNotNull()).select(*FACT_COLUMNS)
