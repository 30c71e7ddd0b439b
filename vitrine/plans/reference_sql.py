"""DuckDB SQL that states what the jobs in ``vitrine.plans.jobs`` return, over the raw export tables
(registered as views ``raw_products``, ``raw_customers`` and ``raw_orders``).

The statements are written independently of the Spark code -- window functions instead of
aggregations, DuckDB's JSON functions instead of VARIANT -- so that agreement between the two is
evidence that both follow the cleaning rules. Shared steps are CTE fragments; each ``*_SQL``
constant is one complete statement named for what it computes.
"""

from __future__ import annotations

from vitrine.functions.dates import DASH_FOUR_DIGIT_YEAR, ISO_DATE, SLASH_FOUR_DIGIT_YEAR, SLASH_TWO_DIGIT_YEAR
from vitrine.functions.numbers import DECIMAL_TEXT_PATTERN
from vitrine.functions.text import WHITESPACE_CLASS

# Report date and the bounds derived from it (15 Nov 2024 12:00 UTC).
AS_OF = "TIMESTAMP '2024-11-15 12:00:00'"
THIS_MONTH = "TIMESTAMP '2024-11-01 00:00:00'"
NEXT_MONTH = "TIMESTAMP '2024-12-01 00:00:00'"
LAST_MONTH = "TIMESTAMP '2024-10-01 00:00:00'"
CUTOFF = "TIMESTAMP '2023-11-15 12:00:00'"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, {_q(f'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$')}, '', 'g')"


def decimal_sql(x: str, to_type: str = "DECIMAL(18,4)") -> str:
    t = f"replace({strip_sql(x)}, ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, {_q(DECIMAL_TEXT_PATTERN)}) THEN TRY_CAST({t} AS {to_type}) END)"


def whole_decimal_sql(d: str, to_type: str = "BIGINT") -> str:
    return f"(CASE WHEN ({d}) = floor({d}) THEN TRY_CAST({d} AS {to_type}) END)"


def whole_text_sql(t: str, to_type: str = "BIGINT") -> str:
    d = f"(CASE WHEN regexp_full_match({t}, {_q(DECIMAL_TEXT_PATTERN)}) THEN TRY_CAST({t} AS DECIMAL(38,10)) END)"
    return whole_decimal_sql(d, to_type)


_OFF = "(Z|[+-][0-9]{2}:[0-9]{2})$"


def timestamp_sql(x: str, short_year: bool = False) -> str:
    """Day-first parse of text ``x`` to a UTC timestamp, as ``vitrine.functions.dates`` defines it."""
    s = strip_sql(x)
    off = f"regexp_extract({s}, {_q(_OFF)}, 1)"
    runs = f"regexp_extract_all(regexp_replace({s}, {_q(_OFF)}, ''), '[0-9]+')"

    def r(i: int) -> str:
        return f"coalesce(TRY_CAST(({runs})[{i + 1}] AS INTEGER), 0)"

    layout = (f"(CASE WHEN regexp_full_match({s}, {_q(SLASH_FOUR_DIGIT_YEAR)}) THEN 1 "
              f"WHEN regexp_full_match({s}, {_q(DASH_FOUR_DIGIT_YEAR)}) THEN 2 "
              f"WHEN regexp_full_match({s}, {_q(ISO_DATE)}) THEN 3 ")
    if short_year:
        layout += f"WHEN regexp_full_match({s}, {_q(SLASH_TWO_DIGIT_YEAR)}) THEN 4 "
    layout += "END)"
    year = f"(CASE WHEN {layout} = 3 THEN {r(0)} WHEN {layout} = 4 THEN (CASE WHEN {r(2)} >= 69 THEN {r(2)} + 1900 ELSE {r(2)} + 2000 END) ELSE {r(2)} END)"
    day = f"(CASE WHEN {layout} = 3 THEN {r(2)} ELSE {r(0)} END)"
    frac = f"({runs})[7]"
    sec = f"({r(5)} + coalesce(TRY_CAST('0.' || {frac} AS DOUBLE), 0))"
    minutes = (f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)")
    first = f"try(make_timestamp({year}, {r(1)}, {day}, {r(3)}, {r(4)}, {sec}))"
    swapped = f"try(make_timestamp({year}, {r(0)}, {r(1)}, {r(3)}, {r(4)}, {sec}))"
    local = f"coalesce({first}, CASE WHEN {layout} = 1 THEN {swapped} END)"
    return (f"(CASE WHEN {layout} IS NOT NULL AND {r(5)} < 60 THEN "
            f"({local}) - to_minutes(CAST({minutes} AS BIGINT)) END)")


def _json_kind(v: str) -> str:
    return f"json_type({v})"


_NUMERIC_KINDS = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')"


def json_whole_sql(v: str, to_type: str = "BIGINT") -> str:
    return (f"(CASE WHEN {_json_kind(v)} = 'VARCHAR' THEN {whole_text_sql(f'({v} ->> ' + chr(39) + '$' + chr(39) + ')', to_type)} "
            f"WHEN {_json_kind(v)} IN {_NUMERIC_KINDS} THEN "
            f"{whole_decimal_sql(f'TRY_CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,10))', to_type)} END)")


def json_text_sql(v: str) -> str:
    return f"(CASE WHEN {_json_kind(v)} = 'NULL' THEN NULL ELSE {v} ->> '$' END)"


def json_price_sql(v: str) -> str:
    return (f"(CASE WHEN {v} IS NULL THEN CAST(0 AS DECIMAL(18,4)) "
            f"WHEN {_json_kind(v)} = 'VARCHAR' THEN {decimal_sql(f'({v} ->> ' + chr(39) + '$' + chr(39) + ')')} "
            f"WHEN {_json_kind(v)} IN {_NUMERIC_KINDS} THEN TRY_CAST(CAST({v} AS VARCHAR) AS DECIMAL(18,4)) END)")


# --- shared CTE fragments ---------------------------------------------------------------------

PRODUCTS_CTE = f"""
raw_p AS (SELECT DISTINCT ON (src_file, src_row) * FROM raw_products),
pc AS (
  SELECT id AS product_id, sku_pai AS parent_sku, sku, NULLIF(nome, '') AS name,
         NULLIF(categoria_nome_nivel_1, '') AS category, estoque_quantidade AS stock_text, src_file, src_row
  FROM raw_p),
lk AS (
  SELECT sku, name, category, src_file, src_row FROM pc WHERE parent_sku IS NULL OR parent_sku = ''
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY src_file DESC, src_row DESC) = 1),
dim_product AS (
  SELECT p.product_id, p.parent_sku, p.sku,
         COALESCE(p.name, lk.name, 'NOME NÃO ENCONTRADO') AS name,
         COALESCE(p.category, lk.category, 'CATEGORIA NÃO ENCONTRADA') AS category,
         {whole_text_sql(f"replace({strip_sql('p.stock_text')}, ',', '.')", 'INTEGER')} AS stock_qty,
         p.src_file, p.src_row
  FROM pc p LEFT JOIN lk ON p.parent_sku = lk.sku)"""

CUSTOMERS_CTE = f"""
raw_c AS (SELECT DISTINCT ON (src_file, src_row) * FROM raw_customers),
c_first AS (
  SELECT * FROM raw_c QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY src_file, src_row) = 1),
dim_customer AS (
  SELECT cpf AS tax_id, email, nome AS name, CAST({timestamp_sql('data_nascimento', True)} AS DATE) AS birth_date,
         telefone_celular AS phone, endereco AS street, bairro AS district, cidade AS city, estado AS state,
         cep AS postal_code, {timestamp_sql('data_criacao', True)} AS created_at, src_file, src_row
  FROM c_first)"""

_AMOUNTS = {
    "subtotal": "pedido_valor_subtotal", "shipping_fee": "pedido_valor_envio", "discount": "pedido_valor_desconto",
    "total": "pedido_valor_total", "weight": "pedido_peso_real",
}

ORDERS_CTE = f"""
raw_o AS (SELECT DISTINCT ON (src_file, src_row) * FROM raw_orders),
o_parsed AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(items_json) THEN json_type(items_json) = 'ARRAY' END, false) AS is_array,
         {timestamp_sql('pedido_data_criacao')} AS created_ts
  FROM raw_o),
o_items AS (
  SELECT *,
         CASE WHEN is_array THEN CAST(json_array_length(items_json) AS INTEGER) END AS n_elements,
         CASE WHEN is_array THEN [json_type(e) = 'OBJECT' for e in json_extract(items_json, '$[*]')] END AS obj_flags,
         (pedido_data_criacao IS NULL OR {strip_sql('pedido_data_criacao')} = '' OR created_ts IS NOT NULL) AS date_ok
  FROM o_parsed),
o_typed AS (
  SELECT *,
         CASE WHEN NOT is_array THEN NULL
              WHEN coalesce(list_position(obj_flags, false), 0) = 0 THEN n_elements
              ELSE CAST(list_position(obj_flags, false) - 1 AS INTEGER) END AS n_objects
  FROM o_items),
o_rows AS (
  SELECT *,
         CASE WHEN NOT is_array THEN 'invalid_json' WHEN NOT date_ok THEN 'invalid_date'
              WHEN n_objects < n_elements THEN 'non_object_item' END AS reason
  FROM o_typed),
o_exploded AS (
  SELECT *, CAST(unnest(range(n_objects)) AS INTEGER) AS item_pos FROM o_rows WHERE is_array AND date_ok),
o_items_json AS (
  SELECT *, json_extract(items_json, '$[' || item_pos || ']') AS item FROM o_exploded),
all_lines AS (
  SELECT pedido_numero AS order_id, endereco_entrega_cpf AS customer_tax_id, cliente_email AS customer_email,
         pedido_situacao AS status, pagamento_nome AS payment_method, envio_nome AS shipping_method,
         {', '.join(f'{decimal_sql(src)} AS {name}' for name, src in _AMOUNTS.items())},
         created_ts AS created_at, endereco_entrega_nome AS ship_name, cliente_telefone_celular AS ship_phone,
         endereco_entrega_endereco AS ship_street, endereco_entrega_numero AS ship_number,
         endereco_entrega_bairro AS ship_district, endereco_entrega_cidade AS ship_city,
         endereco_entrega_cep AS ship_postal_code,
         {json_whole_sql("(item -> '$.produto_id')")} AS product_id,
         {json_text_sql("(item -> '$.nome')")} AS product_name,
         {json_text_sql("(item -> '$.sku')")} AS product_sku,
         (CASE WHEN (item -> '$.quantidade') IS NULL THEN 1 ELSE {json_whole_sql("(item -> '$.quantidade')", 'INTEGER')} END) AS quantity,
         {json_price_sql("(item -> '$.preco_venda')")} AS sale_price,
         {json_price_sql("(item -> '$.preco_promocional')")} AS promo_price,
         {json_price_sql("(item -> '$.preco_custo')")} AS cost_price,
         src_file, src_row, item_pos
  FROM o_items_json),
fact AS (SELECT * FROM all_lines WHERE product_id IN (SELECT id FROM raw_products WHERE id IS NOT NULL))"""

REPORTING_CTE = f"""
kept_lines AS (
  SELECT * FROM fact WHERE status IS NULL OR status NOT IN ('Pedido Cancelado', 'Pagamento devolvido')),
order_base AS (
  SELECT *, total - shipping_fee AS net_revenue FROM kept_lines
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_file, src_row, item_pos) = 1),
rep AS (
  SELECT order_id, customer_tax_id, status, payment_method, shipping_method, product_name, ship_name, ship_phone,
         total, shipping_fee, net_revenue, created_at, strftime(created_at, '%Y/%m') AS month,
         src_file, src_row, item_pos
  FROM order_base WHERE created_at >= {CUTOFF})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CUR = f"created_at >= {THIS_MONTH} AND created_at < {NEXT_MONTH}"
PREV = f"created_at >= {LAST_MONTH} AND created_at < {THIS_MONTH}"

# --- statements -------------------------------------------------------------------------------

BUILD_DIM_PRODUCT_SQL = _with(PRODUCTS_CTE) + "SELECT * FROM dim_product"
BUILD_DIM_CUSTOMER_SQL = _with(CUSTOMERS_CTE) + "SELECT * FROM dim_customer"
BUILD_FACT_SALES_SQL = _with(ORDERS_CTE) + "SELECT * FROM fact"
ORDER_REJECTS_SQL = _with(ORDERS_CTE) + (
    "SELECT src_file, src_row, pedido_numero AS order_id, reason, items_json AS payload FROM o_rows "
    "WHERE reason IS NOT NULL")
PARSE_ITEMS_JSON_SQL = _with(ORDERS_CTE) + (
    "SELECT pedido_numero AS order_id, src_file, src_row, is_array, n_elements, n_objects FROM o_rows")
PARSE_DECIMAL_COMMA_SQL = (
    "SELECT src_file, src_row, "
    + ", ".join(f"{decimal_sql(src)} AS {name}" for name, src in _AMOUNTS.items())
    + " FROM (SELECT DISTINCT ON (src_file, src_row) * FROM raw_orders)")
PARSE_ORDER_TIMESTAMP_SQL = (
    f"SELECT src_file, src_row, {timestamp_sql('pedido_data_criacao')} AS created_at, "
    f"(pedido_data_criacao IS NULL OR {strip_sql('pedido_data_criacao')} = '' OR "
    f"{timestamp_sql('pedido_data_criacao')} IS NOT NULL) AS parse_ok "
    "FROM (SELECT DISTINCT ON (src_file, src_row) * FROM raw_orders)")
PARSE_CUSTOMER_DATES_SQL = (
    f"SELECT src_file, src_row, CAST({timestamp_sql('data_nascimento', True)} AS DATE) AS birth_date, "
    f"{timestamp_sql('data_criacao', True)} AS created_at "
    "FROM (SELECT DISTINCT ON (src_file, src_row) * FROM raw_customers)")
ORPHAN_LINES_SQL = _with(ORDERS_CTE) + (
    "SELECT order_id, product_id, src_file, src_row, item_pos FROM all_lines "
    "WHERE product_id IS NULL OR product_id NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL)")
MISSING_PRODUCT_IDS_SQL = _with(ORDERS_CTE) + (
    "SELECT DISTINCT product_id FROM all_lines WHERE product_id IS NOT NULL "
    "AND product_id NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL)")
REPORTING_ORDERS_SQL = _with(ORDERS_CTE, REPORTING_CTE) + "SELECT * FROM rep"
KPI_CARDS_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
, m AS (
  SELECT
    (SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) FROM rep WHERE {CUR}) AS rc,
    (SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) FROM rep WHERE {PREV}) AS rp,
    (SELECT count(DISTINCT order_id) FROM rep WHERE {CUR}) AS oc,
    (SELECT count(DISTINCT order_id) FROM rep WHERE {PREV}) AS op,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM kept_lines WHERE {CUR}) AS uc,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM kept_lines WHERE {PREV}) AS up),
t AS (
  SELECT *, CASE WHEN oc = 0 THEN 0.0 ELSE CAST(rc AS DOUBLE) / oc END AS tc,
            CASE WHEN op = 0 THEN 0.0 ELSE CAST(rp AS DOUBLE) / op END AS tp FROM m)
SELECT rc AS revenue_current, rp AS revenue_previous,
       CASE WHEN rp = 0 THEN 0.0 ELSE (CAST(rc AS DOUBLE) - CAST(rp AS DOUBLE)) / CAST(rp AS DOUBLE) * 100 END AS revenue_change_pct,
       oc AS orders_current, op AS orders_previous,
       CASE WHEN op = 0 THEN 0.0 ELSE (CAST(oc AS DOUBLE) - op) / op * 100 END AS orders_change_pct,
       tc AS ticket_current, tp AS ticket_previous,
       CASE WHEN tp = 0 THEN 0.0 ELSE (tc - tp) / tp * 100 END AS ticket_change_pct,
       uc AS units_current, up AS units_previous,
       CASE WHEN up = 0 THEN 0.0 ELSE (CAST(uc AS DOUBLE) - up) / up * 100 END AS units_change_pct
FROM t"""
REVENUE_BY_MONTH_SQL = _with(ORDERS_CTE, REPORTING_CTE) + (
    "SELECT month, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS revenue FROM rep GROUP BY month")
REVENUE_BY_PAYMENT_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
SELECT CASE WHEN payment_method = 'MercadoPago V1' THEN 'Mercado Pago' ELSE payment_method END AS payment_method,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM rep WHERE {CUR} AND payment_method IS NOT NULL GROUP BY 1"""
PRODUCT_FREQUENCY_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
SELECT product_name, count(*) AS n_orders FROM rep WHERE {CUR} AND product_name IS NOT NULL GROUP BY 1"""
SHIPPING_MIX_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
SELECT shipping_method, count(*) AS n_orders FROM rep WHERE {CUR} AND shipping_method IS NOT NULL GROUP BY 1"""
CUSTOMER_SUMMARY_SQL = _with(ORDERS_CTE, REPORTING_CTE) + """
SELECT customer_tax_id,
       arg_min(ship_name, (src_file, src_row, item_pos)) FILTER (WHERE ship_name IS NOT NULL) AS name,
       arg_min(ship_phone, (src_file, src_row, item_pos)) FILTER (WHERE ship_phone IS NOT NULL) AS phone,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS total_spent,
       count(net_revenue) AS n_orders,
       CASE WHEN count(net_revenue) > 0 THEN CAST(sum(net_revenue) AS DOUBLE) / count(net_revenue) END AS avg_ticket,
       strftime(arg_min(created_at, (src_file, src_row, item_pos)), '%d/%m/%Y') AS last_purchase
FROM rep WHERE customer_tax_id IS NOT NULL GROUP BY customer_tax_id"""
TOP_PRODUCTS_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
, f AS (SELECT product_name, count(*) AS n_orders FROM rep WHERE {CUR} AND product_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_orders DESC, product_name) AS INTEGER) AS rank, product_name, n_orders
FROM f QUALIFY rank <= 5"""
SALES_GOAL_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
, r AS (SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS revenue FROM rep WHERE {CUR})
SELECT revenue, CAST(10000 AS DECIMAL(18,2)) AS goal, CAST(revenue AS DOUBLE) / 10000 * 100 AS pct_of_goal,
       CAST(revenue AS DOUBLE) / 10000 * 100 - 100 AS gap_pct,
       CAST(CASE WHEN CAST(revenue AS DOUBLE) / 10000 * 100 < 50 THEN 0
                 WHEN CAST(revenue AS DOUBLE) / 10000 * 100 < 75 THEN 50 ELSE 75 END AS INTEGER) AS band_floor
FROM r"""
AGE_BAND_COUNTS_SQL = _with(CUSTOMERS_CTE) + """
, a AS (
  SELECT CAST(2024 - year(birth_date) - CASE WHEN month(birth_date) > 11 OR (month(birth_date) = 11 AND day(birth_date) > 15)
                                            THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM dim_customer)
SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0 a 17 anos' WHEN age BETWEEN 18 AND 23 THEN '18 a 23 anos'
            WHEN age BETWEEN 24 AND 29 THEN '24 a 29 anos' WHEN age BETWEEN 30 AND 35 THEN '30 a 35 anos'
            ELSE 'Desconhecido' END AS age_band,
       count(*) AS n_customers
FROM a GROUP BY 1"""

ORACLE_SQL: dict[str, str] = {
    "build_dim_product": BUILD_DIM_PRODUCT_SQL,
    "build_dim_customer": BUILD_DIM_CUSTOMER_SQL,
    "build_fact_sales": BUILD_FACT_SALES_SQL,
    "order_rejects": ORDER_REJECTS_SQL,
    "parse_items_json": PARSE_ITEMS_JSON_SQL,
    "parse_decimal_comma": PARSE_DECIMAL_COMMA_SQL,
    "parse_order_timestamp": PARSE_ORDER_TIMESTAMP_SQL,
    "parse_customer_dates": PARSE_CUSTOMER_DATES_SQL,
    "orphan_lines": ORPHAN_LINES_SQL,
    "missing_product_ids": MISSING_PRODUCT_IDS_SQL,
    "reporting_orders": REPORTING_ORDERS_SQL,
    "kpi_cards": KPI_CARDS_SQL,
    "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "revenue_by_payment": REVENUE_BY_PAYMENT_SQL,
    "product_frequency": PRODUCT_FREQUENCY_SQL,
    "shipping_mix": SHIPPING_MIX_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "sales_goal": SALES_GOAL_SQL,
    "age_band_counts": AGE_BAND_COUNTS_SQL,
}


# --- more statements --------------------------------------------------------------------------

_LATEST_CUSTOMERS = f"""
c_latest AS (
  SELECT *, {timestamp_sql('data_criacao', True)} AS created_ts FROM raw_c
  QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY created_ts DESC NULLS LAST, src_file DESC, src_row DESC) = 1)"""

BUILD_DIM_CUSTOMER_LATEST_SQL = _with(CUSTOMERS_CTE, _LATEST_CUSTOMERS) + f"""
SELECT cpf AS tax_id, email, nome AS name, CAST({timestamp_sql('data_nascimento', True)} AS DATE) AS birth_date,
       telefone_celular AS phone, endereco AS street, bairro AS district, cidade AS city, estado AS state,
       cep AS postal_code, created_ts AS created_at, src_file, src_row
FROM c_latest"""
PRODUCT_COLUMNS_SQL = _with(PRODUCTS_CTE) + (
    "SELECT id AS product_id, sku_pai AS parent_sku, sku, nome AS name, categoria_nome_nivel_1 AS category, "
    "estoque_quantidade AS stock_text, src_file, src_row FROM raw_p")
CUSTOMER_COLUMNS_SQL = _with(CUSTOMERS_CTE) + (
    "SELECT cpf AS tax_id, email, nome AS name, data_nascimento AS birth_text, telefone_celular AS phone, "
    "endereco AS street, bairro AS district, cidade AS city, estado AS state, cep AS postal_code, "
    "data_criacao AS created_text, src_file, src_row FROM raw_c")
ORDER_HEADER_COLUMNS_SQL = _with(ORDERS_CTE) + """
SELECT pedido_numero AS order_id, endereco_entrega_cpf AS customer_tax_id, cliente_email AS customer_email,
       pedido_situacao AS status, pagamento_nome AS payment_method, envio_nome AS shipping_method,
       pedido_valor_subtotal AS subtotal, pedido_valor_envio AS shipping_fee, pedido_valor_desconto AS discount,
       pedido_valor_total AS total, pedido_peso_real AS weight, pedido_data_criacao AS created_at,
       endereco_entrega_nome AS ship_name, cliente_telefone_celular AS ship_phone,
       endereco_entrega_endereco AS ship_street, endereco_entrega_numero AS ship_number,
       endereco_entrega_bairro AS ship_district, endereco_entrega_cidade AS ship_city,
       endereco_entrega_cep AS ship_postal_code, items_json, src_file, src_row
FROM raw_o"""
BLANK_TO_NULL_SQL = _with(PRODUCTS_CTE) + "SELECT src_file, src_row, name, category FROM pc"
PARENT_PRODUCT_FILTER_SQL = _with(PRODUCTS_CTE) + (
    "SELECT id AS product_id, sku, nome AS name, categoria_nome_nivel_1 AS category, src_file, src_row "
    "FROM raw_p WHERE sku_pai IS NULL OR sku_pai = ''")
PARENT_LOOKUP_SQL = _with(PRODUCTS_CTE) + "SELECT sku, name, category, src_file, src_row FROM lk"
INHERIT_PARENT_NAME_SQL = _with(PRODUCTS_CTE) + (
    "SELECT p.product_id, p.sku, p.parent_sku, COALESCE(p.name, lk.name) AS name, p.src_file, p.src_row "
    "FROM pc p LEFT JOIN lk ON p.parent_sku = lk.sku")
INHERIT_PARENT_CATEGORY_SQL = _with(PRODUCTS_CTE) + (
    "SELECT p.product_id, p.sku, p.parent_sku, COALESCE(p.category, lk.category) AS category, p.src_file, "
    "p.src_row FROM pc p LEFT JOIN lk ON p.parent_sku = lk.sku")
FILL_DEFAULTS_SQL = _with(PRODUCTS_CTE) + "SELECT src_file, src_row, name, category FROM dim_product"
DEDUP_CUSTOMERS_FIRST_SQL = _with(CUSTOMERS_CTE) + "SELECT cpf AS tax_id, nome AS name, src_file, src_row FROM c_first"
DEDUP_KEEP_LATEST_SQL = _with(CUSTOMERS_CTE, _LATEST_CUSTOMERS, PRODUCTS_CTE) + """
SELECT 'customer' AS kind, cpf AS key_value, src_file, src_row FROM c_latest
UNION ALL
SELECT 'product', sku, src_file, src_row FROM raw_p
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY src_file DESC, src_row DESC) = 1"""

_AGE = ("CAST(2024 - year(birth_date) - CASE WHEN month(birth_date) > 11 OR (month(birth_date) = 11 AND "
        "day(birth_date) > 15) THEN 1 ELSE 0 END AS INTEGER)")
_BAND = ("CASE WHEN age BETWEEN 0 AND 17 THEN '0 a 17 anos' WHEN age BETWEEN 18 AND 23 THEN '18 a 23 anos' "
         "WHEN age BETWEEN 24 AND 29 THEN '24 a 29 anos' WHEN age BETWEEN 30 AND 35 THEN '30 a 35 anos' "
         "ELSE 'Desconhecido' END")
AGE_YEARS_SQL = _with(CUSTOMERS_CTE) + f"SELECT src_file, src_row, birth_date, {_AGE} AS age FROM dim_customer"
AGE_BAND_SQL = _with(CUSTOMERS_CTE) + (
    f"SELECT src_file, src_row, age, {_BAND} AS age_band FROM (SELECT *, {_AGE} AS age FROM dim_customer)")
AGE_BAND_SHARE_SQL = _with(CUSTOMERS_CTE) + f"""
, b AS (SELECT {_BAND} AS age_band, count(*) AS n FROM (SELECT {_AGE} AS age FROM dim_customer) GROUP BY 1)
SELECT age_band, n AS n_customers,
       CAST(round_even(CAST(n AS DECIMAL(38,10)) * 100 / (SELECT sum(n) FROM b), 2) AS DOUBLE) AS pct FROM b"""
EXPLODE_ITEMS_SQL = _with(ORDERS_CTE) + """
SELECT pedido_numero AS order_id, src_file, src_row, CAST(unnest(range(n_objects)) AS INTEGER) AS item_pos
FROM o_rows WHERE is_array"""
# Items count whatever their order's date.
_ANY_DATE_CTE = ORDERS_CTE.replace("WHERE is_array AND date_ok)", "WHERE is_array)")
ITEM_FIELDS_SQL = _with(_ANY_DATE_CTE) + (
    "SELECT src_file, src_row, item_pos, product_id, product_name, product_sku, quantity, sale_price, "
    "promo_price, cost_price FROM all_lines")
KNOWN_PRODUCT_FILTER_SQL = _with(ORDERS_CTE) + "SELECT order_id, product_id, src_file, src_row, item_pos FROM fact"
COERCE_STORED_TIMESTAMPS_SQL = _with(ORDERS_CTE) + "SELECT src_file, src_row, item_pos, created_at FROM fact"
NET_REVENUE_SQL = _with(ORDERS_CTE) + (
    "SELECT order_id, total, shipping_fee, total - shipping_fee AS net_revenue, src_file, src_row, item_pos FROM fact")
EXCLUDE_STATUSES_SQL = _with(ORDERS_CTE, REPORTING_CTE) + (
    "SELECT order_id, status, product_id, quantity, created_at, src_file, src_row, item_pos FROM kept_lines")
ORDERS_FROM_LINES_SQL = _with(ORDERS_CTE, REPORTING_CTE) + (
    "SELECT order_id, product_id, created_at, src_file, src_row, item_pos FROM order_base")
SURROGATE_KEY_SQL = _with(ORDERS_CTE) + (
    "SELECT src_file, src_row, item_pos, row_number() OVER (ORDER BY src_file, src_row, item_pos) AS sale_id FROM fact")
TRAILING_MONTHS_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"SELECT order_id, created_at FROM order_base WHERE created_at >= {CUTOFF}"
CALENDAR_MONTH_FILTER_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"SELECT order_id, created_at FROM rep WHERE {CUR}"
MONTH_LABEL_SQL = _with(ORDERS_CTE, REPORTING_CTE) + "SELECT order_id, month FROM rep"
DAY_LABEL_SQL = _with(ORDERS_CTE, REPORTING_CTE) + "SELECT order_id, strftime(created_at, '%d/%m/%Y') AS day FROM rep"
NORMALIZE_PAYMENT_SQL = _with(ORDERS_CTE, REPORTING_CTE) + (
    "SELECT order_id, CASE WHEN payment_method = 'MercadoPago V1' THEN 'Mercado Pago' ELSE payment_method END "
    "AS payment_method FROM rep")
MONTH_REVENUE_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
SELECT CAST(coalesce(sum(net_revenue) FILTER (WHERE {CUR}), 0) AS DECIMAL(38,4)) AS revenue_current,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE {PREV}), 0) AS DECIMAL(38,4)) AS revenue_previous FROM rep"""
MONTH_ORDER_COUNT_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
SELECT count(DISTINCT order_id) FILTER (WHERE {CUR}) AS orders_current,
       count(DISTINCT order_id) FILTER (WHERE {PREV}) AS orders_previous FROM rep"""
MONTH_AVG_TICKET_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
, m AS (SELECT coalesce(sum(net_revenue) FILTER (WHERE {CUR}), 0) AS rc, count(*) FILTER (WHERE {CUR}) AS oc,
               coalesce(sum(net_revenue) FILTER (WHERE {PREV}), 0) AS rp, count(*) FILTER (WHERE {PREV}) AS op FROM rep)
SELECT CASE WHEN oc = 0 THEN 0.0 ELSE CAST(rc AS DOUBLE) / oc END AS ticket_current,
       CASE WHEN op = 0 THEN 0.0 ELSE CAST(rp AS DOUBLE) / op END AS ticket_previous FROM m"""
MONTH_UNITS_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
SELECT CAST(coalesce(sum(quantity) FILTER (WHERE {CUR}), 0) AS BIGINT) AS units_current,
       CAST(coalesce(sum(quantity) FILTER (WHERE {PREV}), 0) AS BIGINT) AS units_previous FROM kept_lines"""
PCT_CHANGE_SQL = _with(ORDERS_CTE, REPORTING_CTE) + """
, m AS (SELECT month, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS revenue FROM rep GROUP BY month)
SELECT a.month, a.revenue, CAST(coalesce(b.revenue, 0) AS DECIMAL(38,4)) AS previous_revenue,
       CASE WHEN coalesce(b.revenue, 0) = 0 THEN 0.0
            ELSE (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) * 100 END AS change_pct
FROM m a LEFT JOIN m b ON b.month = strftime(strptime(a.month || '/01', '%Y/%m/%d') - INTERVAL 1 MONTH, '%Y/%m')"""
KPI_HISTORY_SQL = _with(ORDERS_CTE, REPORTING_CTE) + """
, o AS (SELECT strftime(created_at, '%Y/%m') AS month, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS revenue,
               count(*) AS orders FROM order_base WHERE created_at IS NOT NULL GROUP BY 1),
u AS (SELECT strftime(created_at, '%Y/%m') AS month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM kept_lines WHERE created_at IS NOT NULL GROUP BY 1),
m AS (SELECT coalesce(o.month, u.month) AS month, coalesce(o.revenue, 0) AS revenue, coalesce(o.orders, 0) AS orders,
             coalesce(u.units, 0) AS units FROM o FULL OUTER JOIN u ON o.month = u.month),
t AS (SELECT *, CASE WHEN orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / orders END AS ticket FROM m),
j AS (SELECT a.*, coalesce(b.revenue, 0) AS p_revenue, coalesce(b.orders, 0) AS p_orders,
             coalesce(b.ticket, 0) AS p_ticket, coalesce(b.units, 0) AS p_units
      FROM t a LEFT JOIN t b ON b.month = strftime(strptime(a.month || '/01', '%Y/%m/%d') - INTERVAL 1 MONTH, '%Y/%m'))
SELECT month, CAST(revenue AS DECIMAL(38,4)) AS revenue, orders, ticket, units,
  CASE WHEN p_revenue = 0 THEN 0.0 ELSE (CAST(revenue AS DOUBLE) - CAST(p_revenue AS DOUBLE)) / CAST(p_revenue AS DOUBLE) * 100 END AS revenue_change_pct,
  CASE WHEN p_orders = 0 THEN 0.0 ELSE (CAST(orders AS DOUBLE) - p_orders) / p_orders * 100 END AS orders_change_pct,
  CASE WHEN p_ticket = 0 THEN 0.0 ELSE (ticket - p_ticket) / p_ticket * 100 END AS ticket_change_pct,
  CASE WHEN p_units = 0 THEN 0.0 ELSE (CAST(units AS DOUBLE) - p_units) / p_units * 100 END AS units_change_pct
FROM j"""
CUSTOMER_LAST_PURCHASE_LATEST_SQL = CUSTOMER_SUMMARY_SQL.replace(
    "strftime(arg_min(created_at, (src_file, src_row, item_pos)), '%d/%m/%Y')", "strftime(max(created_at), '%d/%m/%Y')")
TOP_PRODUCTS_BY_UNITS_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
, u AS (SELECT product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM kept_lines
        WHERE {CUR} AND product_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_name) AS INTEGER) AS rank, product_name, units
FROM u QUALIFY rank <= 5"""
SORT_BY_COUNT_SQL = _with(CUSTOMERS_CTE, ORDERS_CTE, REPORTING_CTE) + f"""
, rows AS (
  SELECT 'age_band' AS kind, {_BAND} AS value, count(*) AS n FROM (SELECT {_AGE} AS age FROM dim_customer) GROUP BY 2
  UNION ALL
  SELECT 'shipping', shipping_method, count(*) FROM rep WHERE {CUR} AND shipping_method IS NOT NULL GROUP BY 2)
SELECT kind, value, n, CAST(row_number() OVER (PARTITION BY kind ORDER BY n DESC, value) AS INTEGER) AS rank FROM rows"""
CATEGORY_SHARE_SQL = _with(ORDERS_CTE, REPORTING_CTE) + f"""
, rows AS (
  SELECT 'payment' AS kind,
         CASE WHEN payment_method = 'MercadoPago V1' THEN 'Mercado Pago' ELSE payment_method END AS value,
         CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS amount
  FROM rep WHERE {CUR} AND payment_method IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'shipping', shipping_method, CAST(count(*) AS DECIMAL(38,4)) FROM rep
  WHERE {CUR} AND shipping_method IS NOT NULL GROUP BY 2)
SELECT kind, value, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY kind) <> 0
            THEN CAST(amount AS DOUBLE) * 100 / CAST(sum(amount) OVER (PARTITION BY kind) AS DOUBLE) END AS pct
FROM rows"""
CHECK_PRIMARY_KEY_SQL = _with(CUSTOMERS_CTE, PRODUCTS_CTE, ORDERS_CTE) + """
SELECT 'dim_customer' AS "table", tax_id AS key_value, count(*) AS n_rows FROM dim_customer GROUP BY tax_id
HAVING tax_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_product', CAST(product_id AS VARCHAR), count(*) FROM dim_product GROUP BY product_id
HAVING product_id IS NULL OR count(*) > 1"""
CHECK_UNIQUE_SQL = _with(PRODUCTS_CTE, ORDERS_CTE) + """
SELECT 'dim_product' AS "table", sku AS key_value, count(*) AS n_rows FROM dim_product WHERE sku IS NOT NULL
GROUP BY sku HAVING count(*) > 1
UNION ALL
SELECT 'fact_sales', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR), count(*) FROM fact
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) > 1"""
CHECK_NOT_NULL_SQL = _with(CUSTOMERS_CTE, PRODUCTS_CTE, ORDERS_CTE) + """
SELECT 'dim_customer' AS "table", 'name' AS "column", count(*) FILTER (WHERE name IS NULL) AS n_null FROM dim_customer
UNION ALL SELECT 'dim_product', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM dim_product
UNION ALL SELECT 'dim_product', 'name', count(*) FILTER (WHERE name IS NULL) FROM dim_product
UNION ALL SELECT 'fact_sales', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact
UNION ALL SELECT 'fact_sales', 'customer_tax_id', count(*) FILTER (WHERE customer_tax_id IS NULL) FROM fact
UNION ALL SELECT 'fact_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact"""
CHECK_FOREIGN_KEYS_SQL = _with(CUSTOMERS_CTE, PRODUCTS_CTE, ORDERS_CTE) + """
SELECT src_file, src_row, item_pos, 'customer' AS fk, customer_tax_id AS value FROM fact
WHERE customer_tax_id IS NOT NULL AND customer_tax_id NOT IN (SELECT tax_id FROM dim_customer WHERE tax_id IS NOT NULL)
UNION ALL
SELECT src_file, src_row, item_pos, 'product', CAST(product_id AS VARCHAR) FROM fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)"""

ORACLE_SQL.update({
    "build_dim_customer_latest": BUILD_DIM_CUSTOMER_LATEST_SQL,
    "product_columns": PRODUCT_COLUMNS_SQL,
    "customer_columns": CUSTOMER_COLUMNS_SQL,
    "order_header_columns": ORDER_HEADER_COLUMNS_SQL,
    "blank_to_null": BLANK_TO_NULL_SQL,
    "parent_product_filter": PARENT_PRODUCT_FILTER_SQL,
    "parent_lookup": PARENT_LOOKUP_SQL,
    "inherit_parent_name": INHERIT_PARENT_NAME_SQL,
    "inherit_parent_category": INHERIT_PARENT_CATEGORY_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "dedup_customers_first": DEDUP_CUSTOMERS_FIRST_SQL,
    "dedup_keep_latest": DEDUP_KEEP_LATEST_SQL,
    "age_years": AGE_YEARS_SQL,
    "age_band": AGE_BAND_SQL,
    "age_band_share": AGE_BAND_SHARE_SQL,
    "explode_items": EXPLODE_ITEMS_SQL,
    "item_fields": ITEM_FIELDS_SQL,
    "known_product_filter": KNOWN_PRODUCT_FILTER_SQL,
    "coerce_stored_timestamps": COERCE_STORED_TIMESTAMPS_SQL,
    "net_revenue": NET_REVENUE_SQL,
    "exclude_statuses": EXCLUDE_STATUSES_SQL,
    "orders_from_lines": ORDERS_FROM_LINES_SQL,
    "surrogate_key": SURROGATE_KEY_SQL,
    "trailing_months": TRAILING_MONTHS_SQL,
    "calendar_month_filter": CALENDAR_MONTH_FILTER_SQL,
    "month_label": MONTH_LABEL_SQL,
    "day_label": DAY_LABEL_SQL,
    "normalize_payment": NORMALIZE_PAYMENT_SQL,
    "month_revenue": MONTH_REVENUE_SQL,
    "month_order_count": MONTH_ORDER_COUNT_SQL,
    "month_avg_ticket": MONTH_AVG_TICKET_SQL,
    "month_units": MONTH_UNITS_SQL,
    "pct_change": PCT_CHANGE_SQL,
    "kpi_history": KPI_HISTORY_SQL,
    "customer_last_purchase_latest": CUSTOMER_LAST_PURCHASE_LATEST_SQL,
    "top_products_by_units": TOP_PRODUCTS_BY_UNITS_SQL,
    "sort_by_count": SORT_BY_COUNT_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
})


# --- formatted reports, writes and checks ------------------------------------------------------


def brl_sql(x: str, exact: bool = True) -> str:
    v = f"round_even({x}, 2)" if exact else x
    return f"(CASE WHEN {x} IS NOT NULL THEN 'R$ ' || translate(format('{{:,.2f}}', {v}), ',.', '.,') END)"


FORMAT_BRL_SQL = f"SELECT customer_tax_id, {brl_sql('total_spent')} AS total_spent_brl, " \
                 f"{brl_sql('avg_ticket', False)} AS avg_ticket_brl FROM ({CUSTOMER_SUMMARY_SQL})"
CUSTOMER_REPORT_COLUMNS_SQL = (
    f"SELECT name, {brl_sql('total_spent')} AS total_spent_brl, n_orders, {brl_sql('avg_ticket', False)} "
    f"AS avg_ticket_brl, last_purchase FROM ({CUSTOMER_SUMMARY_SQL})")
TOP_CUSTOMERS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_tax_id) AS INTEGER) AS rank, name, "
    f"{brl_sql('total_spent')} AS total_spent_brl, n_orders, {brl_sql('avg_ticket', False)} AS avg_ticket_brl, "
    f"last_purchase FROM ({CUSTOMER_SUMMARY_SQL}) QUALIFY rank <= 10")
FORMAT_PERCENT_SQL = f"""
WITH k AS ({KPI_CARDS_SQL}), s AS ({AGE_BAND_SHARE_SQL})
SELECT 'kpi' AS kind, 'revenue' AS label, format('{{:.2f}}', revenue_change_pct) || '%' AS text FROM k
UNION ALL SELECT 'kpi', 'orders', format('{{:.2f}}', orders_change_pct) || '%' FROM k
UNION ALL SELECT 'kpi', 'ticket', format('{{:.2f}}', ticket_change_pct) || '%' FROM k
UNION ALL SELECT 'kpi', 'units', format('{{:.2f}}', units_change_pct) || '%' FROM k
UNION ALL SELECT 'age_band', age_band, CAST(pct AS VARCHAR) || '%' FROM s"""

_DISTINCT_COUNTS = """
SELECT 'raw_products' AS "table", count(*) AS n_rows FROM (SELECT DISTINCT src_file, src_row FROM raw_products)
UNION ALL SELECT 'raw_customers', count(*) FROM (SELECT DISTINCT src_file, src_row FROM raw_customers)
UNION ALL SELECT 'raw_orders', count(*) FROM (SELECT DISTINCT src_file, src_row FROM raw_orders)"""
STAGE_EXPORTS_SQL = _DISTINCT_COUNTS
STAGING_CSV_WRITE_SQL = f'SELECT "table", n_rows, CAST(0 AS BIGINT) AS n_mismatched FROM ({_DISTINCT_COUNTS})'
CSV_SCAN_SQL = """
SELECT cpf, email, nome, data_nascimento, telefone_celular, endereco, bairro, cidade, estado, cep, data_criacao,
       newsletter, src_file, src_row
FROM (SELECT DISTINCT ON (src_file, src_row) * FROM raw_customers)"""
TRANSFORM_EXPORTS_SQL = _with(PRODUCTS_CTE, CUSTOMERS_CTE, ORDERS_CTE) + """
SELECT 'dim_product' AS "table", count(*) AS n_rows FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', count(*) FROM fact
UNION ALL SELECT 'order_rejects', count(*) FROM o_rows WHERE reason IS NOT NULL"""
_WAREHOUSE_COUNTS = _with(PRODUCTS_CTE, CUSTOMERS_CTE, ORDERS_CTE) + """
SELECT 'dim_customer' AS "table", count(*) AS n_rows FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_sales', count(*) FROM fact"""
LOAD_WAREHOUSE_SQL = _WAREHOUSE_COUNTS
PROCESSED_WRITE_SQL = f'SELECT "table", n_rows, CAST(0 AS BIGINT) AS n_mismatched FROM ({_WAREHOUSE_COUNTS})'
WAREHOUSE_REPLACE_LOAD_SQL = PROCESSED_WRITE_SQL
WAREHOUSE_SCAN_SQL = (f'SELECT "table", n_rows, CAST(0 AS BIGINT) AS n_mismatched FROM ({_WAREHOUSE_COUNTS}) '
                      "WHERE \"table\" IN ('fact_sales', 'dim_customer')")


def _present_sql(raw: str) -> str:
    return f"({raw} IS NOT NULL AND {strip_sql(raw)} <> '')"


def _json_raw_sql(key: str) -> str:
    v = f"(item -> '$.{key}')"
    txt = f"(CASE WHEN {_json_kind(v)} = 'VARCHAR' THEN {v} ->> '$' ELSE CAST({v} AS VARCHAR) END)"
    return f"(CASE WHEN {v} IS NULL OR {_json_kind(v)} = 'NULL' THEN NULL ELSE {txt} END)"


_RAW_ITEM_KEYS = {"quantity": "quantidade", "sale_price": "preco_venda", "promo_price": "preco_promocional",
                  "cost_price": "preco_custo"}
CHECK_TYPES_SQL = _with(PRODUCTS_CTE, CUSTOMERS_CTE, ORDERS_CTE) + """
, fact_raw AS (
  SELECT f.*, """ + ", ".join(
    [f"o.{src} AS raw_{name}" for name, src in _AMOUNTS.items()]
    + [f"{_json_raw_sql(key)} AS raw_{name}" for name, key in _RAW_ITEM_KEYS.items()]) + """
  FROM fact f JOIN o_items_json o USING (src_file, src_row, item_pos)),
cust_raw AS (SELECT d.*, c.data_nascimento AS birth_text, c.data_criacao AS created_text
             FROM dim_customer d JOIN c_first c USING (src_file, src_row)),
v AS (
  SELECT 'dim_customer' AS "table", 'tax_id' AS "column", src_file, src_row, CAST(NULL AS INTEGER) AS item_pos,
         tax_id AS raw_value FROM cust_raw WHERE length(tax_id) > 11
  UNION ALL SELECT 'dim_customer', 'state', src_file, src_row, NULL, state FROM cust_raw WHERE length(state) > 2
  UNION ALL SELECT 'dim_customer', 'postal_code', src_file, src_row, NULL, postal_code FROM cust_raw
            WHERE length(postal_code) > 8
  UNION ALL SELECT 'fact_sales', 'customer_tax_id', src_file, src_row, item_pos, customer_tax_id FROM fact_raw
            WHERE length(customer_tax_id) > 11
  UNION ALL SELECT 'fact_sales', 'ship_postal_code', src_file, src_row, item_pos, ship_postal_code FROM fact_raw
            WHERE length(ship_postal_code) > 8
""" + "".join(
    f"  UNION ALL SELECT 'fact_sales', '{c}', src_file, src_row, item_pos, raw_{c} FROM fact_raw "
    f"WHERE {_present_sql(f'raw_{c}')} AND {c} IS NULL\n"
    for c in [*_AMOUNTS, *_RAW_ITEM_KEYS]) + f"""
  UNION ALL SELECT 'dim_product', 'stock_qty', src_file, src_row, NULL, stock_text FROM dim_product
            JOIN pc USING (src_file, src_row) WHERE {_present_sql('stock_text')} AND stock_qty IS NULL
  UNION ALL SELECT 'dim_customer', 'birth_date', src_file, src_row, NULL, birth_text FROM cust_raw
            WHERE {_present_sql('birth_text')} AND birth_date IS NULL
  UNION ALL SELECT 'dim_customer', 'created_at', src_file, src_row, NULL, created_text FROM cust_raw
            WHERE {_present_sql('created_text')} AND created_at IS NULL)
SELECT * FROM v"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT 'order_rejects' AS "check", (SELECT count(*) FROM ({ORDER_REJECTS_SQL})) AS n_violations
UNION ALL SELECT 'orphan_lines', (SELECT count(*) FROM ({ORPHAN_LINES_SQL}))
UNION ALL SELECT 'missing_product_ids', (SELECT count(*) FROM ({MISSING_PRODUCT_IDS_SQL}))
UNION ALL SELECT 'primary_key', (SELECT CAST(coalesce(sum(n_rows), 0) AS BIGINT) FROM ({CHECK_PRIMARY_KEY_SQL}))
UNION ALL SELECT 'unique', (SELECT CAST(coalesce(sum(n_rows), 0) AS BIGINT) FROM ({CHECK_UNIQUE_SQL}))
UNION ALL SELECT 'not_null', (SELECT CAST(coalesce(sum(n_null), 0) AS BIGINT) FROM ({CHECK_NOT_NULL_SQL}))
UNION ALL SELECT 'foreign_keys', (SELECT count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}))
UNION ALL SELECT 'types', (SELECT count(*) FROM ({CHECK_TYPES_SQL}))"""

ORACLE_SQL.update({
    "format_brl": FORMAT_BRL_SQL,
    "customer_report_columns": CUSTOMER_REPORT_COLUMNS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "format_percent": FORMAT_PERCENT_SQL,
    "stage_exports": STAGE_EXPORTS_SQL,
    "staging_csv_write": STAGING_CSV_WRITE_SQL,
    "csv_scan": CSV_SCAN_SQL,
    "transform_exports": TRANSFORM_EXPORTS_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
    "processed_write": PROCESSED_WRITE_SQL,
    "warehouse_replace_load": WAREHOUSE_REPLACE_LOAD_SQL,
    "warehouse_scan": WAREHOUSE_SCAN_SQL,
    "check_types": CHECK_TYPES_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
})

# --- across months, customers and products -------------------------------------------------------

_LATEST_ROWS = """
latest_rows AS (
  SELECT src_file, src_row FROM o_rows WHERE reason IS NULL OR reason = 'non_object_item'
  QUALIFY row_number() OVER (PARTITION BY pedido_numero ORDER BY src_file DESC, src_row DESC) = 1),
latest_fact AS (SELECT * FROM fact SEMI JOIN latest_rows USING (src_file, src_row))"""
LATEST_FACT_SALES_SQL = _with(ORDERS_CTE, _LATEST_ROWS) + "SELECT * FROM latest_fact"

_DATED_ORDERS = """
dated AS (SELECT *, strftime(created_at, '%Y/%m') AS month, CAST(year(created_at) * 12 + month(created_at) AS INTEGER) AS m
          FROM order_base WHERE created_at IS NOT NULL)"""
MONTHLY_REPORT_ARCHIVE_SQL = _with(ORDERS_CTE, REPORTING_CTE, _DATED_ORDERS) + """,
amounts AS (
  SELECT month, 'payment' AS panel, CASE WHEN payment_method = 'MercadoPago V1' THEN 'Mercado Pago' ELSE payment_method END AS label,
         label AS tie, coalesce(sum(net_revenue), 0) AS amount FROM dated WHERE payment_method IS NOT NULL GROUP BY ALL
  UNION ALL SELECT month, 'shipping', shipping_method, shipping_method, count(*) FROM dated WHERE shipping_method IS NOT NULL GROUP BY ALL
  UNION ALL SELECT month, 'product', product_name, product_name, count(*) FROM dated WHERE product_name IS NOT NULL GROUP BY ALL
  UNION ALL SELECT t.month, 'customer', arg_min(d.ship_name, (d.src_file, d.src_row, d.item_pos)) FILTER (d.ship_name IS NOT NULL),
         d.customer_tax_id, coalesce(sum(d.net_revenue), 0)
  FROM (SELECT DISTINCT month, m FROM dated) t JOIN dated d ON d.m BETWEEN t.m - 11 AND t.m
  WHERE d.customer_tax_id IS NOT NULL GROUP BY t.month, d.customer_tax_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month, panel ORDER BY amount DESC, tie) AS INTEGER) AS rank FROM amounts)
SELECT month, panel, rank, label, CAST(amount AS DECIMAL(38,4)) AS amount FROM ranked
WHERE rank <= CASE panel WHEN 'product' THEN 5 WHEN 'customer' THEN 10 ELSE rank END"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = _with(ORDERS_CTE, REPORTING_CTE, PRODUCTS_CTE) + f"""
SELECT strftime(created_at, '%Y/%m') AS month, category, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM order_base JOIN (SELECT product_id, category FROM dim_product
                      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_file DESC, src_row DESC) = 1) USING (product_id)
WHERE created_at >= {CUTOFF} GROUP BY 1, 2"""

COHORT_RETENTION_SQL = _with(ORDERS_CTE, REPORTING_CTE, _DATED_ORDERS) + """,
joined AS (SELECT *, min(m) OVER (PARTITION BY customer_tax_id) AS first_m, min(month) OVER (PARTITION BY customer_tax_id) AS cohort
           FROM dated WHERE customer_tax_id <> ''),
sizes AS (SELECT cohort, count(DISTINCT customer_tax_id) AS cohort_size FROM joined GROUP BY 1)
SELECT cohort, m - first_m AS months_since, any_value(cohort_size) AS cohort_size, count(DISTINCT customer_tax_id) AS n_customers,
       count(DISTINCT customer_tax_id) * 100.0 / any_value(cohort_size) AS retention_pct,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM joined JOIN sizes USING (cohort) GROUP BY 1, 2"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(ORDERS_CTE, REPORTING_CTE) + """,
b AS (SELECT DISTINCT order_id, product_id FROM kept_lines),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(sx.n)::DOUBLE * any_value(sy.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s sx ON sx.product_id = x.product_id JOIN s sy ON sy.product_id = y.product_id GROUP BY 1, 2"""

PRODUCT_PROFIT_SQL = _with(ORDERS_CTE, _LATEST_ROWS) + """,
l AS (SELECT *, coalesce(quantity IS NOT NULL AND sale_price > 0 AND cost_price > 0, false) AS costed,
             CASE WHEN subtotal <> 0 THEN coalesce((total - shipping_fee)::DOUBLE / subtotal::DOUBLE, 1) ELSE 1 END AS share
      FROM latest_fact WHERE created_at IS NOT NULL AND (status IS NULL OR status NOT IN ('Pedido Cancelado', 'Pagamento devolvido')))
SELECT strftime(created_at, '%Y/%m') AS month, product_id, CAST(coalesce(sum(quantity) FILTER (costed), 0) AS BIGINT) AS units,
       coalesce(sum(quantity * sale_price::DOUBLE * share) FILTER (costed), 0) AS revenue,
       CAST(coalesce(sum(quantity * cost_price) FILTER (costed), 0) AS DECIMAL(38,4)) AS cost,
       coalesce(sum(quantity * sale_price::DOUBLE * share) FILTER (costed), 0) - cost::DOUBLE AS profit,
       count(*) FILTER (NOT costed) AS n_uncosted
FROM l GROUP BY 1, 2"""

# Blocked rows by the first reason that applies; products and customers are settled before sales.
ENFORCED_WAREHOUSE_LOAD_SQL = _with(ORDERS_CTE, PRODUCTS_CTE, CUSTOMERS_CTE) + """,
jc AS (SELECT *, tax_id IS NULL OR name IS NULL AS missing FROM dim_customer),
p1 AS (SELECT * FROM dim_product WHERE sku IS NOT NULL AND name IS NOT NULL),
p2 AS (SELECT a.src_file, a.src_row FROM p1 a WHERE EXISTS (
  SELECT 1 FROM p1 b WHERE (b.product_id = a.product_id OR b.sku = a.sku) AND (b.src_file, b.src_row) > (a.src_file, a.src_row))),
good_products AS (SELECT product_id FROM p1 ANTI JOIN p2 USING (src_file, src_row)),
s1 AS (SELECT order_id, product_id, src_file, src_row, item_pos,
              CASE WHEN customer_tax_id IS NULL THEN 'not_null'
                   WHEN customer_tax_id NOT IN (SELECT tax_id FROM jc WHERE NOT missing)
                     OR product_id NOT IN (SELECT product_id FROM good_products) THEN 'foreign_key' END AS reason FROM fact)
SELECT 'dim_customer' AS "table", src_file, src_row, CAST(NULL AS INTEGER) AS item_pos, 'not_null' AS reason FROM jc WHERE missing
UNION ALL SELECT 'dim_product', src_file, src_row, NULL, 'not_null' FROM dim_product WHERE sku IS NULL OR name IS NULL
UNION ALL SELECT 'dim_product', src_file, src_row, NULL, 'unique' FROM p2
UNION ALL SELECT 'fact_sales', src_file, src_row, item_pos, reason FROM s1 WHERE reason IS NOT NULL
UNION ALL SELECT 'fact_sales', src_file, src_row, item_pos, 'unique' FROM (
  SELECT * FROM s1 WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY src_file, src_row, item_pos) > 1)"""

ORACLE_SQL.update({
    "enforced_warehouse_load": ENFORCED_WAREHOUSE_LOAD_SQL,
    "monthly_report_archive": MONTHLY_REPORT_ARCHIVE_SQL,
    "monthly_revenue_by_category": MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "product_profit": PRODUCT_PROFIT_SQL,
})

CUSTOMER_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (src_file, src_row) * FROM raw_customers WHERE cpf <> ''),
x AS (SELECT *, (email, nome, CAST({timestamp_sql("data_nascimento", True)} AS DATE), telefone_celular, endereco, bairro, cidade, estado, cep) AS d
      FROM r QUALIFY row_number() OVER (PARTITION BY cpf, exported_at ORDER BY src_file DESC, src_row DESC) = 1),
v AS (SELECT * FROM x QUALIFY coalesce(lag(CAST(d AS VARCHAR)) OVER (PARTITION BY cpf ORDER BY exported_at) <> CAST(d AS VARCHAR), true))
SELECT cpf AS tax_id, CAST(row_number() OVER w AS INTEGER) AS version, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to,
       email, nome AS name, CAST({timestamp_sql("data_nascimento", True)} AS DATE) AS birth_date, telefone_celular AS phone, endereco AS street,
       bairro AS district, cidade AS city, estado AS state, cep AS postal_code, src_file, src_row
FROM v WINDOW w AS (PARTITION BY cpf ORDER BY exported_at)"""

CUSTOMER_SCORES_SQL = _with(ORDERS_CTE, REPORTING_CTE) + """,
c AS (SELECT customer_tax_id, max(created_at) AS last_order, count(*) AS n_orders, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS total_spent
      FROM rep WHERE customer_tax_id <> '' GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS spending_score
FROM c"""

ORDER_AMOUNT_AUDIT_SQL = _with(_ANY_DATE_CTE) + f""",
a AS (SELECT src_file, src_row, pedido_numero AS order_id, {", ".join(f"{decimal_sql(source)} AS {name}" for name, source in _AMOUNTS.items())}
      FROM (SELECT DISTINCT ON (src_file, src_row) * FROM raw_orders)),
i AS (SELECT src_file, src_row, sum(quantity * sale_price) AS priced, count(*) = count(quantity * sale_price) AS complete FROM all_lines GROUP BY 1, 2)
SELECT src_file, src_row, order_id, 'unreadable' AS "check", CAST(NULL AS DECIMAL(38,4)) AS expected, CAST(NULL AS DECIMAL(38,4)) AS found
FROM a WHERE total IS NULL OR shipping_fee IS NULL
UNION ALL SELECT src_file, src_row, order_id, 'total', subtotal + shipping_fee - discount, total FROM a WHERE abs(subtotal + shipping_fee - discount - total) > 0.01
UNION ALL SELECT src_file, src_row, order_id, 'items', priced, subtotal FROM a JOIN i USING (src_file, src_row) WHERE complete AND abs(priced - subtotal) > 0.01"""

ORACLE_SQL.update({"customer_history": CUSTOMER_HISTORY_SQL, "customer_scores": CUSTOMER_SCORES_SQL, "order_amount_audit": ORDER_AMOUNT_AUDIT_SQL})

CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (src_file, src_row) 'customer' AS kind, src_file, src_row, cpf AS tax_id, email FROM raw_customers
  UNION ALL SELECT DISTINCT ON (src_file, src_row) 'order', src_file, src_row, endereco_entrega_cpf, cliente_email FROM raw_orders),
k AS (SELECT kind, src_file, src_row, CASE WHEN length(d) <= 11 AND ltrim(d, '0') <> '' THEN 'cpf:' || lpad(d, 11, '0') END AS t,
             CASE WHEN contains(e, '@') THEN 'email:' || e END AS m
      FROM (SELECT *, regexp_replace(tax_id, '[^0-9]', '', 'g') AS d, {strip_sql("lower(email)")} AS e FROM r)),
link AS (SELECT DISTINCT t AS a, m AS b FROM k WHERE t IS NOT NULL AND m IS NOT NULL),
near AS (SELECT a, b FROM link UNION SELECT b, a FROM link),
reach AS (SELECT a, a AS b FROM near UNION SELECT reach.a, near.b FROM reach JOIN near ON reach.b = near.a),
person AS (SELECT a, min(b) AS id FROM reach GROUP BY a)
SELECT kind, src_file, src_row, coalesce(id, t, m) AS person_id FROM k LEFT JOIN person ON a = coalesce(t, m)"""

ORACLE_SQL["customer_identities"] = CUSTOMER_IDENTITIES_SQL
