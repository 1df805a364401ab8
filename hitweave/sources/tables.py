"""Declared schemas of the raw exports and a reader that uses them.

Reading with a declared schema keeps types stable across files (a day
suffix such as ``shard`` must stay text, SKUs keep their leading zeros) and
skips schema inference over thousands of daily files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_PARAMS = "array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>"

SCHEMAS = {
    "web_events": (
        "event_id bigint, shard string, region string, event_date string, "
        "event_timestamp bigint, event_name string, user_pseudo_id string, "
        f"event_params {EVENT_PARAMS}, "
        "ecommerce struct<transaction_id:string,purchase_revenue_in_usd:double>"
    ),
    "visit_sessions": (
        "session_id bigint, region string, shard string, date string, clientId string, "
        "fullVisitorId string, visitId bigint, visitStartTime bigint, "
        "device struct<deviceCategory:string,browser:string>, "
        "hits array<struct<hitNumber:bigint,time:bigint,hour:bigint,minute:bigint,type:string,"
        "page:struct<pagePath:string,hostname:string>,"
        "transaction:struct<transactionId:string,transactionRevenue:bigint>,"
        "eCommerceAction:struct<action_type:string>,"
        "customDimensions:array<struct<index:bigint,value:string>>,"
        "product:array<struct<productSKU:string,productName:string,productCategory:string,"
        "productPrice:bigint,productQuantity:bigint,isClick:boolean,isImpression:boolean>>,"
        "promotion:array<struct<promoId:string,promoName:string,promoCreative:string,"
        "promoPosition:string>>,"
        "experiment:array<struct<experimentId:string,experimentVariant:string>>>>"
    ),
    "revenue_snapshots": (
        "export_id bigint, days_back int, hour_of_the_day string, minute int, "
        "Country string, transaction_id string, revenue decimal(18,6)"
    ),
    "revenue_ledger": (
        "export_id bigint, hour_of_the_day string, minute int, "
        "Country string, transaction_id string, revenue decimal(18,6)"
    ),
    "cart_exports": (
        "property string, export_id bigint, Product_Category string, Date int, "
        "Device_Category string, Product_Detail_Views bigint, Country string, "
        "ProductSKU string, Product_Name string, Product_Adds_to_Cart bigint, "
        "Quantity_Added_to_Cart bigint, Product_Removes_From_Cart bigint, "
        "Quantity_Removed_From_cart bigint, view_date date"
    ),
    "cart_state": (
        "Product_Category string, Date int, Device_Category string, "
        "Product_Detail_Views bigint, Country string, ProductSKU string, "
        "Product_Name string, Product_Adds_to_Cart bigint, Quantity_Added_to_Cart bigint, "
        "Product_Removes_From_Cart bigint, Quantity_Removed_From_cart bigint, view_date date"
    ),
    "export_audit_log": (
        "timestamp timestamp, resource_type string, dataset_id string, resource_name string"
    ),
    "country_zones": "country string, region string, time_zone string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read export ``name`` from folder ``root`` with its declared schema.

    ``root/name.parquet`` may be one file or a folder of files, for instance
    one sub-folder per daily shard.
    """
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(root, name))
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    # Partition folders (shard=...) come last when read; keep the declared order.
    return df.select(*columns_of(name))


def columns_of(name: str) -> list[str]:
    """Top-level column names of a declared export, in order."""
    names, depth, start = [], 0, 0
    ddl = SCHEMAS[name] + ","
    for i, ch in enumerate(ddl):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names
