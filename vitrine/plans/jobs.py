"""One job per report or cleaning step, each reading the raw exports from a folder.

Every function takes ``(spark, folder)`` where ``folder`` holds ``raw_products.parquet``,
``raw_customers.parquet`` and ``raw_orders.parquet``, and returns a DataFrame. Reports are for the
date ``as_of`` (by default 15 November 2024, 12:00 UTC) and read the sales from ``fact``, such as
the loaded warehouse table, where it is given instead of parsing the order export. Jobs that
write tables write under the session's shared work folder (``vitrine.work.dir``, else the
checkpoint folder), in a sub-folder per job and input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import day_label as day_label_of
from vitrine.functions.dates import month_label as month_label_of
from vitrine.functions.dates import with_customer_date, with_customer_timestamp, with_order_timestamp
from vitrine.functions.formatting import format_percent_fixed, format_percent_short
from vitrine.functions.numbers import net_revenue as net_revenue_of
from vitrine.functions.numbers import parse_decimal_comma as parse_decimal_comma_of
from vitrine.functions.text import blank_to_null as blank_to_null_of
from vitrine.operators import analysis as A
from vitrine.operators import customers as C
from vitrine.operators import forecast as FC
from vitrine.operators import history as H
from vitrine.operators import identities as I
from vitrine.operators import products as P
from vitrine.operators import quality as Q
from vitrine.operators import reports as R
from vitrine.operators import sales as S
from vitrine.operators.dedup import first_in_source_order, last_in_source_order, latest_by, number_rows
from vitrine.plans import dashboard as D
from vitrine.plans import enforce as E
from vitrine.plans import load as L
from vitrine.plans import transform as T
from vitrine.schema import (
    ORDER_AMOUNTS, RAW_COLUMNS, RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, SOURCE_POSITION, raw_schema, raw_text_schema,
)
from vitrine.session import materialize, set_conventions, work_path
from vitrine.sources import processed as PW
from vitrine.sources import staging as ST
from vitrine.sources.exports import distinct_rows, read_export
from vitrine.sources.warehouse import LOAD_ORDER, WarehouseTarget, replace_tables
from vitrine.sources.xlsx import read_workbooks

AS_OF = R.DEFAULT_AS_OF


# --- shared inputs ----------------------------------------------------------------------------


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    set_conventions(spark)
    return read_export(spark, folder, table)


def _dim_product(spark, folder, **kw) -> DataFrame:
    return P.build_dim_product(_raw(spark, folder, RAW_PRODUCTS), **kw)


def _dim_customer(spark, folder, **kw) -> DataFrame:
    return C.build_dim_customer(_raw(spark, folder, RAW_CUSTOMERS), **kw)


def _product_ids(spark, folder) -> DataFrame:
    return P.product_ids(_raw(spark, folder, RAW_PRODUCTS))


def _fact(spark, folder, saved: DataFrame | None = None) -> DataFrame:
    """The sales fact: ``saved`` if given, else parsed from the exports."""
    if saved is not None:
        return saved
    return S.build_fact_sales(_raw(spark, folder, RAW_ORDERS), _product_ids(spark, folder))[0]


def _all_lines(spark, folder) -> DataFrame:
    return S.item_lines(_raw(spark, folder, RAW_ORDERS))


def _lines(spark, folder, saved: DataFrame | None = None) -> DataFrame:
    """The sales fact for reports on first or distinct lines, to which repeated source rows add nothing.

    They stay in, which spares shuffling the item arrays, unless the export has too few files to parse it on all
    cores: dropping them deals the rows out as well.
    """
    if saved is not None:
        return saved
    raw = _raw(spark, folder, RAW_ORDERS)
    if raw.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return _fact(spark, folder)
    return S.lines_with_repeats(raw, _product_ids(spark, folder))


def _latest_lines(spark, folder) -> DataFrame:
    """The sales lines of every order's last loadable export row."""
    prepared = S.prepared_orders(_raw(spark, folder, RAW_ORDERS))
    return S.lines_of_orders(S.last_order_rows(S.order_candidates(prepared, _product_ids(spark, folder))))


def _orders(spark, folder, as_of=AS_OF, fact: DataFrame | None = None) -> DataFrame:
    return R.reporting_orders(_lines(spark, folder, fact), as_of)


def _product_columns(spark, folder) -> DataFrame:
    return P.blank_names_to_null(P.product_columns(_raw(spark, folder, RAW_PRODUCTS)))


# --- sources and whole-step jobs ---------------------------------------------------------------


def stage_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Save each export's distinct source rows as a staging copy; one row per export with its row count."""
    out = work_path(spark, "staging", folder)
    counts = []
    for table in (RAW_PRODUCTS, RAW_CUSTOMERS, RAW_ORDERS):
        cols = [f.name for f in raw_schema(table).fields]
        ST.stage_export(_raw(spark, folder, table), f"{out}/{table}", cols)
        counts.append((table, spark.read.parquet(f"{out}/{table}").count()))
    return spark.createDataFrame(counts, "table string, n_rows long")


def staging_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Save each export as staging CSV and check that reading it back as text gives the same values."""
    out = work_path(spark, "staging_csv", folder)
    counts = {}
    for table in (RAW_PRODUCTS, RAW_CUSTOMERS, RAW_ORDERS):
        cols = [*RAW_COLUMNS[table], *SOURCE_POSITION, "exported_at"]
        source = _raw(spark, folder, table).select(*cols)
        ST.write_csv(distinct_rows(source), f"{out}/{table}")
        back = ST.read_csv(spark, f"{out}/{table}", raw_text_schema(table).add("exported_at", "string")).select(
            *[F.col(c).cast("string") for c in cols])
        n = back.count()
        bad = ST.mismatched_rows(ST.as_text(source), back).count()
        counts[table] = (n, bad)
    return ST.staged_counts(counts, spark)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged customer CSV by header name with the all-text schema (codes stay text)."""
    out = work_path(spark, "csv_scan", folder)
    cols = [*RAW_COLUMNS[RAW_CUSTOMERS], *SOURCE_POSITION]
    ST.write_csv(distinct_rows(_raw(spark, folder, RAW_CUSTOMERS).select(*cols)), f"{out}/{RAW_CUSTOMERS}")
    return ST.read_csv(spark, f"{out}/{RAW_CUSTOMERS}", raw_text_schema(RAW_CUSTOMERS))


def transform_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four processed tables; one row per table with its row count."""
    counts = T.transform_exports(spark, folder, work_path(spark, "processed", folder))
    return spark.createDataFrame(list(counts.items()), "table string, n_rows long")


def processed_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed dimensions and the month-split fact, and compare each read-back with its input."""
    out = work_path(spark, "processed_write", folder)
    tables = {"dim_product": _dim_product(spark, folder), "dim_customer": _dim_customer(spark, folder),
              "fact_sales": _fact(spark, folder)}
    rows = []
    for name, df in tables.items():
        # Saved for the comparison after the write, so the export is not parsed a second time.
        df = materialize(df, f"{out}/_expected/{name}")
        path = f"{out}/{name}"
        if name == "fact_sales":
            PW.write_fact(df, path)
            back = PW.read_fact(spark, path)
        else:
            PW.write_table(df, path)
            back = spark.read.parquet(path)
        rows.append((name, back.count(), PW.count_differences(df, back)))
    return spark.createDataFrame(rows, "table string, n_rows long, n_mismatched long")


def _processed(spark, folder) -> dict[str, DataFrame]:
    out = work_path(spark, "processed", folder)
    T.transform_exports(spark, folder, out)
    return {t: T.read_processed(spark, out, t) for t in ("dim_customer", "dim_product", "fact_sales")}


def _warehouse(spark, folder) -> WarehouseTarget:
    return WarehouseTarget(format="parquet", root=work_path(spark, "warehouse", folder))


def warehouse_replace_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse tables with the processed ones and compare what the target holds."""
    processed = _processed(spark, folder)
    target = _warehouse(spark, folder)
    replace_tables(processed, target)
    rows = []
    for name in LOAD_ORDER:
        back = target.read(spark, name)
        rows.append((name, back.count(), PW.count_differences(processed[name], back)))
    return spark.createDataFrame(rows, "table string, n_rows long, n_mismatched long")


def warehouse_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales fact and the customer table back from the warehouse and compare them."""
    processed = _processed(spark, folder)
    target = _warehouse(spark, folder)
    replace_tables(processed, target)
    rows = []
    for name in ("fact_sales", "dim_customer"):
        back = target.read(spark, name)
        rows.append((name, back.count(), PW.count_differences(processed[name], back)))
    return spark.createDataFrame(rows, "table string, n_rows long, n_mismatched long")


def _checked_inputs(spark, folder):
    ro, ids = _raw(spark, folder, RAW_ORDERS), _product_ids(spark, folder)
    return {
        "dim_customer_raw": _dim_customer(spark, folder, keep_source_text=True),
        "dim_product_raw": _dim_product(spark, folder, keep_source_text=True),
        "fact_raw": S.lines_with_source_text(ro, ids),
    }


def load_warehouse(spark: SparkSession, folder: str, strict: bool = False, target: WarehouseTarget | None = None) -> DataFrame:
    """Write the processed tables, number the sales, run the declared checks (reports saved) and
    replace the warehouse tables of ``target`` (by default Parquet in the work folder). The order export is
    parsed once for all of it. With ``strict`` any violation raises an error and the target keeps its old tables."""
    out = work_path(spark, "load_warehouse", folder)
    t = _parsed_once(spark, folder, out)
    processed = work_path(spark, "processed", folder)
    PW.write_table(t["dim_product"], f"{processed}/dim_product")
    PW.write_table(t["dim_customer"], f"{processed}/dim_customer")
    PW.write_fact(t["fact"], f"{processed}/fact_sales")
    PW.write_table(t["rejects"], f"{processed}/order_rejects")
    tables = {name: T.read_processed(spark, processed, name) for name in ("dim_customer", "dim_product", "fact_sales")}
    numbered = materialize(L.number_sales(tables["fact_sales"].select(*L.SALE_KEYS)), f"{out}/numbered_sales")
    counts = L.run_checks(tables["dim_customer"], tables["dim_product"], numbered,
                          t["dim_customer_raw"], t["dim_product_raw"], t["fact_raw"],
                          report_folder=f"{out}/checks")
    target = target or _warehouse(spark, folder)
    sales = L.with_sale_ids(tables["fact_sales"], numbered)
    L.load_warehouse(tables["dim_customer"], tables["dim_product"], sales, target, counts, strict)
    rows = [(name, target.read(spark, name).count()) for name in LOAD_ORDER]
    return spark.createDataFrame(rows, "table string, n_rows long")


def enforced_warehouse_load(spark: SparkSession, folder: str, target: WarehouseTarget | None = None) -> DataFrame:
    """Load only rows that keep every declared constraint into ``target``; return the quarantine of all others."""
    return E.enforced_load(_dim_customer(spark, folder), _dim_product(spark, folder), _fact(spark, folder),
                           target or _warehouse(spark, folder), work_path(spark, "enforced_load", folder))


def fact_from_workbooks(spark: SparkSession, workbooks: str, folder: str) -> DataFrame:
    """The sales fact from a folder of order workbooks, whose dates and amounts may be date and number cells.

    Products come from the export in ``folder``. The fact and the rejected order rows are saved side by side.
    """
    set_conventions(spark)
    out = work_path(spark, "workbooks", workbooks)
    cells = read_workbooks(spark, workbooks, RAW_COLUMNS[RAW_ORDERS])
    orders = cells.withColumn("pedido_numero", F.col("pedido_numero").try_cast("long"))
    prepared = materialize(S.prepared_orders(orders), f"{out}/_prepared")
    PW.write_table(S.order_rejects(prepared), f"{out}/order_rejects")
    return materialize(S.known_product_filter(S.item_lines_from(prepared), _product_ids(spark, folder)), f"{out}/fact_sales")


# --- dimensions --------------------------------------------------------------------------------


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension: one row per export row, variants filled from their parent, placeholders for what stays missing."""
    return _dim_product(spark, folder)


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension: the first record per tax id in export order, dates parsed day first."""
    return _dim_customer(spark, folder)


def build_dim_customer_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension keeping each tax id's most recent record (the documented rule)."""
    return _dim_customer(spark, folder, keep="latest")


def product_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The six product columns the dimension needs, under their dimension names, values unchanged."""
    return P.product_columns(_raw(spark, folder, RAW_PRODUCTS))


def customer_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven customer columns the dimension needs, under their dimension names, values unparsed."""
    return C.customer_columns(_raw(spark, folder, RAW_CUSTOMERS))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Product names and categories with exactly-empty text turned into null (white space kept)."""
    raw = distinct_rows(_raw(spark, folder, RAW_PRODUCTS))
    return raw.select("src_file", "src_row", blank_to_null_of(F.col("nome")).alias("name"),
                      blank_to_null_of(F.col("categoria_nome_nivel_1")).alias("category"))


def parent_product_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The parent products: rows whose parent SKU is null or exactly empty."""
    return P.parent_products(P.product_columns(_raw(spark, folder, RAW_PRODUCTS))).select(
        "product_id", "sku", "name", "category", "src_file", "src_row")


def parent_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per parent SKU, the name and category of its last parent row in export order (even if null)."""
    return P.parent_lookup(_product_columns(spark, folder))


def inherit_parent_name(spark: SparkSession, folder: str) -> DataFrame:
    """Product names filled from the parent's lookup entry, one level deep, no placeholder."""
    filled = P.inherit_from_parent(_product_columns(spark, folder), ("name",))
    return filled.select("product_id", "sku", "parent_sku", "name", "src_file", "src_row")


def inherit_parent_category(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories filled from the parent's lookup entry, independently of the name."""
    filled = P.inherit_from_parent(_product_columns(spark, folder), ("category",))
    return filled.select("product_id", "sku", "parent_sku", "category", "src_file", "src_row")


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Names and categories after inheritance, with placeholders where still missing."""
    filled = P.fill_product_defaults(P.inherit_from_parent(_product_columns(spark, folder)))
    return filled.select("src_file", "src_row", "name", "category")


def parse_customer_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and sign-up dates of every customer row, each parsed on its own (day first)."""
    rows = distinct_rows(_raw(spark, folder, RAW_CUSTOMERS).select("data_nascimento", "data_criacao",
                                                                     *SOURCE_POSITION))
    rows = with_customer_timestamp(with_customer_date(rows, "data_nascimento", "birth_date"), "data_criacao",
                                   "created_at")
    return rows.select("src_file", "src_row", "birth_date", "created_at")


def dedup_customers_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first customer record per tax id text in export order."""
    cust = C.customer_columns(_raw(spark, folder, RAW_CUSTOMERS)).select("tax_id", "name", *SOURCE_POSITION)
    return first_in_source_order(cust, ["tax_id"])


def dedup_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest customer record per tax id (by parsed sign-up date) and last product row per SKU."""
    cust = C.customer_columns(_raw(spark, folder, RAW_CUSTOMERS)).select("tax_id", "created_text", *SOURCE_POSITION)
    cust = with_customer_timestamp(cust, "created_text", "created_at").drop("created_text")
    kept_c = latest_by(cust, ["tax_id"], "created_at").select(
        F.lit("customer").alias("kind"), F.col("tax_id").alias("key_value"), *SOURCE_POSITION)
    prod = P.product_columns(_raw(spark, folder, RAW_PRODUCTS)).select("sku", *SOURCE_POSITION)
    kept_p = last_in_source_order(prod, ["sku"]).select(
        F.lit("product").alias("kind"), F.col("sku").alias("key_value"), *SOURCE_POSITION)
    return kept_c.unionByName(kept_p)


def age_years(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each customer's age in completed years at the report date."""
    return R.customer_ages(_dim_customer(spark, folder), as_of).select("src_file", "src_row", "birth_date", "age")


def age_band(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each customer's age band (unknown for missing, negative or over-35 ages)."""
    return R.customer_ages(_dim_customer(spark, folder), as_of).select("src_file", "src_row", "age", "age_band")


def age_band_counts(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Customers per age band over the whole customer dimension."""
    return R.age_band_counts(_dim_customer(spark, folder), as_of)


def age_band_share(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each age band's share of all customers, in percent rounded half to even."""
    return R.age_band_share(R.age_band_counts(_dim_customer(spark, folder), as_of))


# --- sales fact --------------------------------------------------------------------------------


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact: one typed row per item of each loadable order row whose product is known."""
    return _fact(spark, folder)


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that cannot be fully loaded, with the first reason that applies and the raw payload."""
    return S.order_rejects(S.prepared_orders(_raw(spark, folder, RAW_ORDERS)))


def order_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The order header fields and item array under the fact's names, values unparsed."""
    return S.order_header_columns(_raw(spark, folder, RAW_ORDERS))


def parse_items_json(spark: SparkSession, folder: str) -> DataFrame:
    """Per order row: whether its items are a JSON array, its length, and how many leading elements are objects."""
    orders = S.parse_items(S.order_header_columns(_raw(spark, folder, RAW_ORDERS)))
    return orders.select("order_id", "src_file", "src_row", "is_array", "n_elements", "n_objects")


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every row whose payload is a JSON array (the date is not considered here): one row
    per leading object element, with its zero-based position."""
    orders = S.parse_items(S.order_header_columns(_raw(spark, folder, RAW_ORDERS)))
    items = F.when(F.col("is_array"), F.slice("items", 1, F.col("n_objects")))
    return orders.select("order_id", "src_file", "src_row", F.posexplode(items).alias("item_pos", "item")).select(
        "order_id", "src_file", "src_row", F.col("item_pos").cast("int"))


def item_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The seven typed item fields of every item, whatever its order's date; defaults applied to absent keys."""
    return S.item_lines_from(S.prepared_orders(_raw(spark, folder, RAW_ORDERS)), any_date=True).select(
        "src_file", "src_row", "item_pos", "product_id", "product_name", "product_sku", "quantity",
        "sale_price", "promo_price", "cost_price")


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Order amounts and weight parsed from decimal-comma text into exact decimals."""
    rows = S.order_header_columns(_raw(spark, folder, RAW_ORDERS))
    return rows.select("src_file", "src_row", *[parse_decimal_comma_of(F.col(c)).alias(c) for c in ORDER_AMOUNTS])


def parse_order_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Order creation times parsed day first into UTC, with a flag for unparsable text."""
    rows = distinct_rows(_raw(spark, folder, RAW_ORDERS).select("pedido_data_criacao", *SOURCE_POSITION))
    rows = with_order_timestamp(rows, "pedido_data_criacao", "created_at", ok_col="parse_ok")
    return rows.select("src_file", "src_row", "created_at", "parse_ok")


def known_product_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines whose product id is in the product dimension."""
    return S.known_product_filter(_all_lines(spark, folder), _product_ids(spark, folder)).select(
        "order_id", "product_id", "src_file", "src_row", "item_pos")


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines dropped because their product id is null or not in the product dimension."""
    return S.orphan_lines(_all_lines(spark, folder), _product_ids(spark, folder)).select(
        "order_id", "product_id", "src_file", "src_row", "item_pos")


def missing_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product ids sold but absent from the product dimension."""
    return S.missing_product_ids(_all_lines(spark, folder), _product_ids(spark, folder))


def coerce_stored_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Stored order times re-read as UTC timestamps: a pass-through on the typed fact."""
    fact = _fact(spark, folder)
    return fact.select("src_file", "src_row", "item_pos", F.col("created_at").cast("timestamp").alias("created_at"))


def net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact line: total minus shipping fee, exact in decimals."""
    fact = _fact(spark, folder)
    return fact.select("order_id", "total", "shipping_fee", net_revenue_of(F.col("total"), F.col("shipping_fee"))
                       .alias("net_revenue"), "src_file", "src_row", "item_pos")


def exclude_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines without the cancelled and refunded statuses (null status kept)."""
    return R.exclude_statuses(_fact(spark, folder)).select(
        "order_id", "status", "product_id", "quantity", "created_at", "src_file", "src_row", "item_pos")


def orders_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order number: its first remaining line in source order."""
    lines = R.exclude_statuses(_fact(spark, folder)).select(
        "order_id", "product_id", "created_at", "src_file", "src_row", "item_pos")
    return R.orders_from_lines(lines)


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse's generated sale id: 1-based position of each line in source order.

    The line keys are saved first, so that counting and ranking them do not parse the export twice.
    """
    keys = materialize(_fact(spark, folder).select(*S.LINE_KEY), work_path(spark, "surrogate_key", folder, "keys"))
    return number_rows(keys, S.LINE_KEY, "sale_id")


# --- checks ------------------------------------------------------------------------------------


def _fact_with_ids(spark, folder) -> DataFrame:
    fact = materialize(_fact(spark, folder), work_path(spark, "numbered_fact", folder, "fact"))
    return L.number_sales(fact)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key violations: null or repeated tax id, product id or sale id."""
    return Q.check_primary_key(_dim_customer(spark, folder), _dim_product(spark, folder),
                               _fact_with_ids(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Unique-key violations: repeated SKU, repeated (order number, product id)."""
    return Q.check_unique(_dim_product(spark, folder), _fact(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the six required columns."""
    return Q.check_not_null(_dim_customer(spark, folder), _dim_product(spark, folder), _fact(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose customer tax id or product id has no dimension row."""
    customers = _raw(spark, folder, RAW_CUSTOMERS).select(F.col("cpf").alias("tax_id"))
    return Q.check_foreign_keys(_fact(spark, folder), customers, _product_ids(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Values that do not fit the declared types: over-long codes and unparsable present values."""
    return Q.check_types(**_checked_inputs(spark, folder))


def _parsed_once(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """The export parsed once and saved under ``out``: all typed item lines with the source text of every
    parsed number, and the rejected order rows. Everything else derives from this table."""
    ro, ids = _raw(spark, folder, RAW_ORDERS), _product_ids(spark, folder)
    parsed = materialize(S.lines_and_rejects(ro), f"{out}/_lines")
    rejects = parsed.where("rejected").select("src_file", "src_row", "order_id", "reason", "payload")
    lines = parsed.where(F.col("item_pos").isNotNull()).drop("rejected", "reason", "payload")
    fact_raw = S.known_product_filter(lines, ids)
    dim_customer = _dim_customer(spark, folder, keep_source_text=True)
    dim_product = _dim_product(spark, folder, keep_source_text=True)
    return {
        "ids": ids, "rejects": rejects, "lines": lines, "fact_raw": fact_raw,
        "fact": fact_raw.select(*S.FACT_COLUMNS),
        "dim_customer_raw": dim_customer, "dim_product_raw": dim_product,
        "dim_customer": dim_customer.drop("birth_text", "created_text"),
        "dim_product": dim_product.drop("stock_text"),
    }


def _save_counts(spark: SparkSession, details: dict, out: str) -> list[tuple[str, int]]:
    rows = []
    for name, (df, measure) in details.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        saved = spark.read.parquet(f"{out}/{name}")
        n = saved.agg(F.coalesce(F.sum(measure), F.lit(0))).first()[0] if measure else saved.count()
        rows.append((name, int(n)))
    return rows


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per check with its violation count; each check's rows are saved beside the summary.

    The order export is parsed once (``_parsed_once``) and every check reads the saved tables.
    """
    out = work_path(spark, "data_quality", folder)
    t = _parsed_once(spark, folder, out)
    details = {
        "order_rejects": (t["rejects"], None),
        "orphan_lines": (S.orphan_lines(t["lines"].select(*S.FACT_COLUMNS), t["ids"]), None),
        "missing_product_ids": (S.missing_product_ids(t["lines"], t["ids"]), None),
        "primary_key": (Q.check_primary_key(t["dim_customer"], t["dim_product"], L.number_sales(t["fact"])),
                        "n_rows"),
        "unique": (Q.check_unique(t["dim_product"], t["fact"]), "n_rows"),
        "not_null": (Q.check_not_null(t["dim_customer"], t["dim_product"], t["fact"]), "n_null"),
        "foreign_keys": (Q.check_foreign_keys(t["fact"], t["dim_customer"], t["dim_product"]), None),
        "types": (Q.check_types(t["dim_customer_raw"], t["dim_product_raw"], t["fact_raw"]), None),
    }
    summary = spark.createDataFrame(_save_counts(spark, details, out), "check string, n_violations long")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


# --- reports -----------------------------------------------------------------------------------


def reporting_orders(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                     fact: DataFrame | None = None) -> DataFrame:
    """The order-level base of the reports: first non-cancelled line per order, trailing twelve months."""
    return _orders(spark, folder, as_of, fact)


def trailing_months(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                    fact: DataFrame | None = None) -> DataFrame:
    """Orders created at or after the report date minus twelve calendar months."""
    lines = R.exclude_statuses(_fact(spark, folder, fact)).select("order_id", "created_at", *S.LINE_KEY)
    return R.trailing_months(R.orders_from_lines(lines), as_of).select("order_id", "created_at")


def calendar_month_filter(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                          fact: DataFrame | None = None) -> DataFrame:
    """Reporting orders created in the report date's calendar month."""
    return R.calendar_month_filter(_orders(spark, folder, as_of, fact), as_of.year, as_of.month).select("order_id", "created_at")


def month_label(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """Each reporting order's creation month as yyyy/MM."""
    return _orders(spark, folder, as_of, fact).select("order_id", month_label_of(F.col("created_at")).alias("month"))


def day_label(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """Each reporting order's creation day as dd/MM/yyyy."""
    return _orders(spark, folder, as_of, fact).select("order_id", day_label_of(F.col("created_at")).alias("day"))


def normalize_payment(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                      fact: DataFrame | None = None) -> DataFrame:
    """Each reporting order's payment method with the legacy name merged into its current name."""
    return R.normalize_payment(_orders(spark, folder, as_of, fact)).select("order_id", "payment_method")


def kpi_cards(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """This month's revenue, orders, average ticket and units against last month's, with changes."""
    return R.kpi_cards_from_fact(_fact(spark, folder, fact), as_of)


def kpi_history(spark: SparkSession, folder: str, fact: DataFrame | None = None) -> DataFrame:
    """Revenue, orders, average ticket and units for every month, with changes against the month before."""
    return R.kpi_history(_fact(spark, folder, fact))


def month_revenue(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                  fact: DataFrame | None = None) -> DataFrame:
    """Net revenue of this month and last month."""
    return R.month_revenue(_orders(spark, folder, as_of, fact), as_of)


def month_order_count(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                      fact: DataFrame | None = None) -> DataFrame:
    """Orders of this month and last month."""
    return R.month_order_count(_orders(spark, folder, as_of, fact), as_of)


def month_avg_ticket(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                     fact: DataFrame | None = None) -> DataFrame:
    """Revenue per order of this month and last month."""
    return R.month_avg_ticket(_orders(spark, folder, as_of, fact), as_of)


def month_units(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """Units sold this month and last month over every non-cancelled line."""
    return R.month_units(_fact(spark, folder, fact), as_of)


def revenue_by_month(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                     fact: DataFrame | None = None) -> DataFrame:
    """Net revenue per month over the trailing twelve months."""
    return R.revenue_by_month(_orders(spark, folder, as_of, fact))


def pct_change(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """Monthly revenue with the preceding calendar month's revenue and the percentage change."""
    return R.monthly_revenue_change(_orders(spark, folder, as_of, fact))


def revenue_by_payment(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                       fact: DataFrame | None = None) -> DataFrame:
    """This month's net revenue per payment method."""
    return R.revenue_by_payment(_orders(spark, folder, as_of, fact), as_of)


def product_frequency(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                      fact: DataFrame | None = None) -> DataFrame:
    """This month's orders per product name of each order's first line."""
    return R.product_frequency(_orders(spark, folder, as_of, fact), as_of)


def shipping_mix(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """This month's orders per shipping method."""
    return R.shipping_mix(_orders(spark, folder, as_of, fact), as_of)


def customer_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                     fact: DataFrame | None = None) -> DataFrame:
    """Per customer over twelve months: name, phone, total spent, orders, average ticket, shown last purchase."""
    return R.customer_summary(_orders(spark, folder, as_of, fact))


def customer_last_purchase_latest(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                                  fact: DataFrame | None = None) -> DataFrame:
    """The customer summary with the latest order day as last purchase."""
    return R.customer_summary(_orders(spark, folder, as_of, fact), last_purchase="latest")


def format_brl(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """Customers' total spent and average ticket as Brazilian reais text."""
    return R.format_customer_money(R.customer_summary(_orders(spark, folder, as_of, fact)))


def customer_report_columns(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                            fact: DataFrame | None = None) -> DataFrame:
    """The displayed customer table: formatted money, no tax id or phone."""
    return R.customer_report_columns(R.customer_summary(_orders(spark, folder, as_of, fact)))


def sales_goal(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """This month's revenue as a percentage of the monthly goal, the gap and the gauge band."""
    return R.sales_goal(_orders(spark, folder, as_of, fact), as_of)


def category_share(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                   fact: DataFrame | None = None) -> DataFrame:
    """Payment revenue shares and shipping order shares of this month, in percent."""
    return R.category_share_from_orders(_orders(spark, folder, as_of, fact), as_of)


def top_products(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """The five product names with the most orders this month."""
    return R.top_products(R.product_frequency(_orders(spark, folder, as_of, fact), as_of))


def top_products_by_units(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                          fact: DataFrame | None = None) -> DataFrame:
    """The five product names with the most units sold this month."""
    return R.top_products_by_units(_fact(spark, folder, fact), as_of)


def top_customers(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                  fact: DataFrame | None = None) -> DataFrame:
    """The ten customers who spent the most over twelve months, money formatted."""
    return R.top_customers(R.customer_summary(_orders(spark, folder, as_of, fact)))


def sort_by_count(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                  fact: DataFrame | None = None) -> DataFrame:
    """Age bands and shipping methods ranked by their counts, largest first."""
    return R.sort_by_count(R.age_band_counts(_dim_customer(spark, folder), as_of),
                           R.shipping_mix(_orders(spark, folder, as_of, fact), as_of))


def format_percent(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                   fact: DataFrame | None = None) -> DataFrame:
    """KPI changes with two fixed decimals and age-band shares in shortest form."""
    cards = kpi_cards(spark, folder, as_of, fact)
    kpi = cards.select(F.explode(F.array(*[
        F.struct(F.lit("kpi").alias("kind"), F.lit(m).alias("label"),
                 format_percent_fixed(F.col(f"{m}_change_pct")).alias("text"))
        for m in ("revenue", "orders", "ticket", "units")])).alias("r")).select("r.*")
    ages = age_band_share(spark, folder, as_of).select(
        F.lit("age_band").alias("kind"), F.col("age_band").alias("label"), format_percent_short(F.col("pct")).alias("text"))
    return kpi.unionByName(ages)


def sales_dashboard(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                    fact: DataFrame | None = None) -> DataFrame:
    """Every panel of the dashboard for the default report date, as one long table."""
    return D.sales_dashboard(spark, _fact(spark, folder, fact), _dim_customer(spark, folder),
                             work_path(spark, "dashboard", folder), as_of)


# --- across months, customers and products -------------------------------------------------------


def monthly_report_archive(spark: SparkSession, folder: str, target: WarehouseTarget | None = None) -> DataFrame:
    """Every month's payment, shipping, product and customer panels, from the sales in the warehouse ``target``.

    Without a target, a warehouse is loaded first. The archive is saved by month.
    """
    if target is None:
        target = _warehouse(spark, folder)
        load_warehouse(spark, folder, target=target)
    out = work_path(spark, "report_archive", folder)
    orders = materialize(A.dated_orders(target.read(spark, "fact_sales")), f"{out}/_orders")
    archive = A.monthly_archive(orders)
    (archive.withColumn("report_month", F.translate("month", "/", "-")).hint("rebalance", "report_month")
     .write.partitionBy("report_month").parquet(f"{out}/archive"))
    return spark.read.parquet(f"{out}/archive").select(*archive.columns)


def monthly_revenue_by_category(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                                fact: DataFrame | None = None) -> DataFrame:
    """Net revenue per month and product category over the trailing twelve months."""
    return A.revenue_by_category(_lines(spark, folder, fact), _dim_product(spark, folder), as_of)


def cohort_retention(spark: SparkSession, folder: str, fact: DataFrame | None = None) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they spend."""
    return A.cohort_retention(A.dated_orders(_lines(spark, folder, fact)))


def products_bought_together(spark: SparkSession, folder: str, fact: DataFrame | None = None) -> DataFrame:
    """All pairs of products bought in the same order, and how much more often than chance."""
    return A.bought_together(materialize(A.baskets(_lines(spark, folder, fact)), work_path(spark, "baskets", folder)))


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earns per month after discounts and cost, from every order's latest lines."""
    return A.product_profit(_latest_lines(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """Units each product should sell this month, and how such forecasts did in the twelve months before.

    ``fact`` should hold an order's latest lines only, as the merged sales table does.
    """
    lines = _latest_lines(spark, folder) if fact is None else fact
    return FC.demand_forecast(lines, work_path(spark, "demand_forecast", folder), as_of)


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer records and orders belong to the same person, by tax id and e-mail address."""
    return I.customer_identities(_raw(spark, folder, RAW_CUSTOMERS), _raw(spark, folder, RAW_ORDERS),
                                 work_path(spark, "customer_identities", folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's details with the time it was valid."""
    return H.customer_history(_raw(spark, folder, RAW_CUSTOMERS))


def customer_scores(spark: SparkSession, folder: str, as_of: datetime = AS_OF, fact: DataFrame | None = None) -> DataFrame:
    """Each customer scored by how recently, how often and for how much they bought in twelve months."""
    return H.customer_scores(_orders(spark, folder, as_of, fact), work_path(spark, "customer_scores", folder))


def order_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exported orders whose amounts are unreadable or don't add up."""
    prepared = materialize(S.prepared_orders(_raw(spark, folder, RAW_ORDERS)), work_path(spark, "amount_audit", folder, "_prepared"))
    return Q.order_amount_audit(prepared, S.item_lines_from(prepared, any_date=True))
