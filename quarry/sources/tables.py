"""Loading the raw tables of the analyses with declared schemas.

Each table is one parquet dataset ``<dir>/<name>.parquet``.  Reading with a
declared schema keeps the plan stable when a file carries extra columns and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared layouts of the raw tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"),
    "shop_customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix STRING, "
        "customer_city STRING, customer_state STRING"),
    "order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"),
    "order_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score INT, review_comment_message STRING, "
        "review_creation_date TIMESTAMP_NTZ, review_answer_timestamp TIMESTAMP_NTZ"),
    "products": (
        "product_id STRING, product_category_name STRING, product_name_lenght INT, "
        "product_description_lenght INT, product_photos_qty INT, product_weight_g DOUBLE, "
        "product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE"),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
    "sellers": (
        "seller_id STRING, seller_zip_code_prefix STRING, seller_city STRING, seller_state STRING"),
    "rides": (
        "ride_id STRING, rideable_type STRING, started_at STRING, ended_at STRING, "
        "start_station_name STRING, end_station_name STRING, member_casual STRING"),
    "subscriptions": "customer_id BIGINT, plan_id INT, start_date DATE",
    "health_screenings": (
        "id BIGINT, age INT, height_cm INT, weight_kg INT, waist_cm DOUBLE, eyesight_left DOUBLE, "
        "eyesight_right DOUBLE, hearing_left INT, hearing_right INT, systolic INT, relaxation INT, "
        "fasting_blood_sugar INT, cholesterol INT, triglyceride INT, hdl INT, ldl INT, "
        "hemoglobin DOUBLE, urine_protein INT, serum_creatinine DOUBLE, ast INT, alt INT, gtp INT, "
        "dental_caries INT, smoking INT"),
    "claims": (
        "claim_id BIGINT, Gender INT, Age DOUBLE, Vehicle_Make_Region STRING, "
        "Engine_Capacity DOUBLE, Vehicle_Age DOUBLE, Car_Value DOUBLE, Claim_Amount DOUBLE, "
        "Claim_Amount_Indicator INT"),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"),
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str,
               schema: str | StructType | None = None) -> DataFrame:
    """Lazily scan one table with its declared schema (or ``schema``)."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """A named set of lazy scans from one folder."""
    return {n: load_table(spark, data_dir, n) for n in names}


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Header CSV with quoted fields; types declared, or inferred when no schema is given.

    An empty field and ``""`` both become NULL; the text ``null`` stays text.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_batch(spark: SparkSession, paths: list[str], schema: str | StructType) -> DataFrame:
    """Many same-layout CSV files as one table, in one scan."""
    return (spark.read.option("header", True).option("escape", '"')
            .schema(schema).csv(list(paths)))
