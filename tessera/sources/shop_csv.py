"""Shop exports: ``;``-separated CSV files with a header row.

Columns are selected by header name (real exports carry more columns than the
jobs use) and cast to the canonical types with ``try_cast``, so a dirty cell
becomes NULL instead of failing the load.  No type inference pass is run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import TABLE_SCHEMAS

# Export header name -> canonical column, per table.
EXPORT_COLUMNS = {
    "customers": {"Customer_Trx_ID": "customer_id", "Customer_Country": "country"},
    "products": {"Product_ID": "product_id", "Product_Category_Name": "category", "Product_Weight_Gr": "weight_g"},
    "purchases": {
        "Order_ID": "order_id",
        "Customer_Trx_ID": "customer_id",
        "Order_Purchase_Timestamp": "purchase_ts",
        "Order_Delivered_Carrier_Date": "carrier_ts",
        "Order_Status": "order_status",
    },
    "order_lines": {
        "Order_ID": "order_id",
        "Order_Item_ID": "line_no",
        "Product_ID": "product_id",
        "Seller_ID": "seller_id",
        "Price": "price",
        "Freight_Value": "freight",
        "Shipping_Limit_Date": "shipping_limit_ts",
    },
    "reviews": {
        "Review_ID": "review_id",
        "Order_ID": "order_id",
        "Review_Score": "score",
        "Review_Creation_Date": "review_ts",
        "Review_Comment_Message": "comment",
    },
}


def canonical_types(table: str) -> dict[str, str]:
    out = {}
    for part in re.split(r",(?![^()]*\))", TABLE_SCHEMAS[table]):
        name, typ = part.strip().split(" ", 1)
        out[name] = typ
    return out


def read_shop_export(spark: SparkSession, path: str, table: str, sep: str = ";") -> DataFrame:
    """Read one shop export into the canonical schema of ``table``.

    Quoted cells may hold line breaks and doubled quotes.  A missing id column is an
    error; other missing columns are NULL."""
    raw = spark.read.options(header=True, sep=sep, multiLine=True, escape='"').csv(path)
    present = set(raw.columns)
    by_target = {target: source for source, target in EXPORT_COLUMNS[table].items()}
    cols = []
    for name, typ in canonical_types(table).items():
        source = by_target.get(name)
        if source in present:
            cols.append(F.col(f"`{source}`").try_cast(typ).alias(name))
        elif name.endswith("_id"):
            raise ValueError(f"{path} has no column {source} for {table}.{name}")
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return raw.select(*cols)
