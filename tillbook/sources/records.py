"""Tables that hold several types of record: one view for each type, with the columns that the type uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.operators.config import resolve_config
from tillbook.sources.tables import Tables

REQUEST_COLUMNS = {
    "ORDER": ("customer_id", "currency_code", "ship_address_id", "bill_address_id"),
    "ORDER_LINE": ("external_order_ref", "product_id", "qty", "override_price"),
    "PURCHASE": ("supplier_id", "warehouse_id", "line_spec"),
    "RECEIPT": ("purchase_order_id", "po_line_id", "qty"),
    "JOURNAL": ("description", "lines"),
    "REVERSAL": ("source", "entry_date", "draft_id"),
}


def requests(tables: Tables, request_type: str) -> DataFrame:
    """Requests of one type with their id and time."""
    wanted = tables.requests.where(F.col("request_type") == request_type)
    return wanted.select("request_id", "requested_at", *REQUEST_COLUMNS[request_type])


def suppliers(tables: Tables) -> DataFrame:
    """Suppliers by the supplier_id that products and purchase orders name."""
    return tables.master_records.where("record_type = 'SUPPLIER'").select(
        F.col("record_id").alias("supplier_id"), "supplier_name", "country_code", "lead_time_days", "is_active"
    )


def addresses(tables: Tables) -> DataFrame:
    """Customers' ship and bill addresses."""
    return tables.master_records.where("record_type = 'ADDRESS'").select(
        F.col("record_id").alias("address_id"), "customer_id", "address_type", "is_default"
    )


def configuration(tables: Tables) -> DataFrame:
    """The settings in one row, one typed column for each."""
    return resolve_config(tables.master_records.where("record_type = 'SETTING'").select("param_key", "param_value"))


def settings(tables: Tables) -> Row:
    """The values of `configuration`, for use in building other jobs."""
    return configuration(tables).first()


def shop_records(tables: Tables, record_type: str, key: str, *columns: str) -> DataFrame:
    """The second shop's records of one type, their id named `key`."""
    wanted = tables.shop_records.where(F.col("record_type") == record_type)
    return wanted.select(F.col("record_id").alias(key), *columns)
