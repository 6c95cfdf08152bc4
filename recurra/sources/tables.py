"""Declared schemas and loaders of the input tables.

Each input is read with its declared schema so that a drifted file fails at the
scan instead of somewhere downstream, and so that Spark never has to infer types.
Staged ledger values arrive as text and are typed later by ``staging``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _TS = T.StringType(), T.DateType(), T.TimestampNTZType()
_L, _I, _M = T.LongType(), T.IntegerType(), T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _text(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, _S) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "ledger_lines": _schema(
        ("ver_date", _TS), ("feed", _S), ("date", _S), ("invoiceno", _S),
        ("documentnumber", _S), ("internalid", _S), ("lineid", _I), ("transaction_id", _L),
        *_text("transexternalid", "type", "name", "customercategory", "globalultimateparent",
               "entitynohierarchy", "item", "new_item_id_name", "product", "product_rollup",
               "itemcategoryhidden", "itemcategory1", "ordertype1", "crm_type", "quantity",
               "amount_usd", "amount", "amountforeigncurrency", "currency", "inline_discount",
               "contractitemstartdate", "contractitemenddate", "contractitemterm",
               "dateoffirstsale", "incomeaccountname", "naics", "ship_country", "ship_region",
               "salesperson", "memo"),
    ),
    "staff": _schema(("employee_id", _L), *_text("first_name", "last_name", "location"),
                     ("ver_date", _TS)),
    "parent_aliases": _schema(*_text("globalultimateparent_orig", "globalultimateparent_mapped")),
    "product_lookup": _schema(*_text(
        "product_rollup_map", "direct_ecomm_map", "lookup_map_upper", "proforma_lookup_upper",
        "crm_lookup_upper", "crm_open_pipe_lookup_upper", "direct_indirect", "core_noncore",
        "pbt_group", "ai", "product_for_reporting", "product_name", "product_parent",
        "product_name_group", "product_hub", "productgroup", "product_for_reporting_ns",
        "product_for_reporting_group_ns", "product_for_reporting_ns_alias",
        "product_for_reporting_ns_alias_combined", "product_group_map")),
    "geo_map": _schema(*_text("original_country", "mapped_subregion", "mapped_region")),
    "industry_codes": _schema(
        ("classification_id", _L),
        *_text("classification_official_name", "classification_code", "classification_title",
               "parent_classification_code")),
    "crm_opportunities": _schema(
        ("opp_id", _L), ("invoice_list", _S), ("closedate", _D),
        *_text("stage", "segment", "account_name", "owner_location")),
    "crm_bookings": _schema(
        ("booking_id", _L), *_text("invoice_list", "owner_location", "segment"),
        ("report_month", _D), ("close_date", _D),
        *_text("product_group", "source", "route", "type", "order_type_final"),
        ("amount_usd", _M), ("acv", _M), ("my_amount", _M), ("pf_hold_flag", _I),
        ("pf_hold_amount", _M)),
    "proforma_lines": _schema(
        ("row_id", _L), *_text("datasource", "invoiceno", "product", "order_type", "stream",
                               "itemcategory"),
        ("amount_usd", _M), ("acv", _M), ("acv_billings", _M), ("date", _D),
        ("contract_start_date", _D), ("contract_end_date", _D), ("contractdays", _I),
        *_text("direct_ecomm_flag", "reporting_status", "salesperson_location",
               "globalultimateparent", "productgroup", "externalid", "region", "naics_sector"),
        ("ver_date", _TS)),
    "marketplace_sales": _schema(
        ("transaction_id", _S), ("sale_date", _D), *_text("product", "hosting"),
        ("maintenance_start_date", _D), ("contract_length", _I), ("license_billings", _M),
        ("renewal_billings", _M), *_text("billing_period", "new_expansion", "customer_name"),
        ("reported_at", _TS)),
    "card_payments": _schema(
        ("balance_transaction_id", _S), ("created", _TS), ("created_utc", _TS), ("product", _S),
        ("gross", _M), ("net", _M), *_text("currency", "reporting_category", "invoice_id",
                                           "charge_id"),
        ("period_start", _D), ("period_end", _D), ("description", _S)),
    "plan_rows": _schema(
        ("plan_kind", _S), ("date", _D),
        *_text("scenario", "product_name", "product_map", "core_ent_flag", "direct_indirect",
               "order_type_final"),
        ("amount_usd", _M), ("acv", _M), ("my", _M), ("renewal_metric", _S)),
    "channel_rules": _schema(
        ("rule_id", _L), ("fact", _S), ("step", _I),
        *_text("product", "datasource", "customercategory", "type", "direct_ecomm_flag", "name_part"),
        ("external_blank", T.BooleanType()), ("last_date", _D), ("channel", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema.

    ``fmt`` may be ``parquet`` or ``csv``; a CSV must carry a header row and may
    quote fields holding commas (the product dimension is often kept that way).
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        path = os.path.join(root, f"{name}.csv")
        return (spark.read.schema(schema).option("header", True).option("quote", '"')
                .option("escape", '"').csv(path))
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).ledger_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return load_table(self.spark, self.root, name)
