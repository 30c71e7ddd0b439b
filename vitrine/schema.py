"""Export headers, dimension names and typed output schemas of the star schema.

Raw exports keep the store platform's Portuguese headers; the dimension and fact use English
names. The mappings below are ``{our name: export header}`` in the order the columns are output.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

RAW_PRODUCTS = "raw_products"
RAW_CUSTOMERS = "raw_customers"
RAW_ORDERS = "raw_orders"

# Where a row came from: export file name and sheet row. Source order is (src_file, src_row).
SOURCE_POSITION = ("src_file", "src_row")

PRODUCT_HEADERS = {
    "product_id": "id",
    "parent_sku": "sku_pai",
    "sku": "sku",
    "name": "nome",
    "category": "categoria_nome_nivel_1",
    "stock_text": "estoque_quantidade",
}

CUSTOMER_HEADERS = {
    "tax_id": "cpf",
    "email": "email",
    "name": "nome",
    "birth_text": "data_nascimento",
    "phone": "telefone_celular",
    "street": "endereco",
    "district": "bairro",
    "city": "cidade",
    "state": "estado",
    "postal_code": "cep",
    "created_text": "data_criacao",
}

ORDER_HEADERS = {
    "order_id": "pedido_numero",
    "customer_tax_id": "endereco_entrega_cpf",
    "customer_email": "cliente_email",
    "status": "pedido_situacao",
    "payment_method": "pagamento_nome",
    "shipping_method": "envio_nome",
    "subtotal": "pedido_valor_subtotal",
    "shipping_fee": "pedido_valor_envio",
    "discount": "pedido_valor_desconto",
    "total": "pedido_valor_total",
    "weight": "pedido_peso_real",
    "created_at": "pedido_data_criacao",
    "ship_name": "endereco_entrega_nome",
    "ship_phone": "cliente_telefone_celular",
    "ship_street": "endereco_entrega_endereco",
    "ship_number": "endereco_entrega_numero",
    "ship_district": "endereco_entrega_bairro",
    "ship_city": "endereco_entrega_cidade",
    "ship_postal_code": "endereco_entrega_cep",
    "items_json": "items_json",
}

# Order amounts parsed with the decimal-comma rule.
ORDER_AMOUNTS = ("subtotal", "shipping_fee", "discount", "total", "weight")

# Item object keys: {our column: JSON key}.
ITEM_KEYS = {
    "product_id": "produto_id",
    "product_name": "nome",
    "product_sku": "sku",
    "quantity": "quantidade",
    "sale_price": "preco_venda",
    "promo_price": "preco_promocional",
    "cost_price": "preco_custo",
}
ITEM_PRICES = ("sale_price", "promo_price", "cost_price")

# Placeholders for product names and categories that stay missing after parent inheritance.
NAME_NOT_FOUND = "NOME NÃO ENCONTRADO"
CATEGORY_NOT_FOUND = "CATEGORIA NÃO ENCONTRADA"

# Full export column lists (all text apart from the numeric id and order number), used when an
# export is read from CSV or a workbook by header name.
RAW_PRODUCT_COLUMNS = ["id", "sku_pai", "sku", "nome", "categoria_nome_nivel_1", "estoque_quantidade", "preco", "ativo"]
RAW_CUSTOMER_COLUMNS = [
    "cpf", "email", "nome", "data_nascimento", "telefone_celular", "endereco", "bairro", "cidade",
    "estado", "cep", "data_criacao", "newsletter",
]
RAW_ORDER_COLUMNS = [
    "pedido_numero", "pedido_situacao", "pagamento_nome", "envio_nome", "cliente_email",
    "pedido_valor_subtotal", "pedido_valor_envio", "pedido_valor_desconto", "pedido_valor_total",
    "pedido_peso_real", "pedido_data_criacao", "endereco_entrega_cpf", "endereco_entrega_nome",
    "cliente_telefone_celular", "endereco_entrega_endereco", "endereco_entrega_numero",
    "endereco_entrega_bairro", "endereco_entrega_cidade", "endereco_entrega_cep", "items_json",
    "pedido_cupom", "nota_fiscal_chave", "rastreio_codigo", "pedido_observacao",
]
RAW_COLUMNS = {RAW_PRODUCTS: RAW_PRODUCT_COLUMNS, RAW_CUSTOMERS: RAW_CUSTOMER_COLUMNS, RAW_ORDERS: RAW_ORDER_COLUMNS}
RAW_LONG_COLUMNS = {"id", "pedido_numero"}


def raw_schema(table: str) -> StructType:
    """Schema of an export: its columns as text (the id and order number as long) plus the source position."""
    fields = [
        StructField(c, LongType() if c in RAW_LONG_COLUMNS else StringType()) for c in RAW_COLUMNS[table]
    ]
    fields += [
        StructField("src_file", StringType()), StructField("src_row", IntegerType()),
        StructField("exported_at", TimestampType()),
    ]
    return StructType(fields)


def raw_text_schema(table: str) -> StructType:
    """All-text schema of an export as a spreadsheet or CSV holds it, plus the source position."""
    fields = [StructField(c, StringType()) for c in RAW_COLUMNS[table]]
    return StructType(fields + [StructField("src_file", StringType()), StructField("src_row", IntegerType())])


_MONEY = DecimalType(18, 4)

DIM_PRODUCT_SCHEMA = StructType([
    StructField("product_id", LongType()), StructField("parent_sku", StringType()),
    StructField("sku", StringType()), StructField("name", StringType()),
    StructField("category", StringType()), StructField("stock_qty", IntegerType()),
    StructField("src_file", StringType()), StructField("src_row", IntegerType()),
])

DIM_CUSTOMER_SCHEMA = StructType([
    StructField("tax_id", StringType()), StructField("email", StringType()), StructField("name", StringType()),
    StructField("birth_date", DateType()), StructField("phone", StringType()), StructField("street", StringType()),
    StructField("district", StringType()), StructField("city", StringType()), StructField("state", StringType()),
    StructField("postal_code", StringType()), StructField("created_at", TimestampType()),
    StructField("src_file", StringType()), StructField("src_row", IntegerType()),
])

FACT_SALES_SCHEMA = StructType(
    [StructField("order_id", LongType())]
    + [StructField(c, StringType()) for c in
       ("customer_tax_id", "customer_email", "status", "payment_method", "shipping_method")]
    + [StructField(c, _MONEY) for c in ORDER_AMOUNTS]
    + [StructField("created_at", TimestampType())]
    + [StructField(c, StringType()) for c in
       ("ship_name", "ship_phone", "ship_street", "ship_number", "ship_district", "ship_city", "ship_postal_code")]
    + [StructField("product_id", LongType()), StructField("product_name", StringType()),
       StructField("product_sku", StringType()), StructField("quantity", IntegerType())]
    + [StructField(c, _MONEY) for c in ITEM_PRICES]
    + [StructField("src_file", StringType()), StructField("src_row", IntegerType()),
       StructField("item_pos", IntegerType())]
)

ORDER_REJECTS_SCHEMA = StructType([
    StructField("src_file", StringType()), StructField("src_row", IntegerType()),
    StructField("order_id", LongType()), StructField("reason", StringType()), StructField("payload", StringType()),
])

# Declared warehouse constraints.
PRIMARY_KEYS = {"dim_customer": "tax_id", "dim_product": "product_id", "fact_sales": "sale_id"}
UNIQUE_KEYS = {"dim_product": ("sku",), "fact_sales": ("order_id", "product_id")}
REQUIRED_COLUMNS = (
    ("dim_customer", "name"), ("dim_product", "sku"), ("dim_product", "name"),
    ("fact_sales", "order_id"), ("fact_sales", "customer_tax_id"), ("fact_sales", "product_id"),
)
# Fixed-width codes: (table, column, maximum characters).
FIXED_WIDTH = (
    ("dim_customer", "tax_id", 11), ("dim_customer", "state", 2), ("dim_customer", "postal_code", 8),
    ("fact_sales", "customer_tax_id", 11), ("fact_sales", "ship_postal_code", 8),
)
