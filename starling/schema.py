"""Table definitions of the churn warehouse.

Everything the jobs need to know about column names, types and keys lives
here, so the plans stay generic ``DataFrame -> DataFrame`` functions driven
by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw extract columns, in the order the extract documents them. The id column
# may also arrive already renamed as ``customer_id``.
RAW_ID = "customerID"
RAW_ID_ALIASES = ("customerID", "customer_id")
RAW_ATTRIBUTES = (
    "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
)
RAW_COLUMNS = (RAW_ID,) + RAW_ATTRIBUTES

# Raw name -> warehouse (snake case) name.
RENAME = {
    "customerID": "customer_id",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "partner",
    "Dependents": "dependents",
    "tenure": "tenure",
    "PhoneService": "phone_service",
    "MultipleLines": "multiple_lines",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "Contract": "contract",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}

# Exact, untrimmed strings that count as missing values (the default
# missing-value list of pandas' read_csv, which the extracts were written for).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Text that reads as a number: optional sign, digits with an optional point
# or a leading point, optional exponent, or an infinity. Hex floats, type
# suffixes such as "12d" and digit separators are not numbers.
NUMBER_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$"
# Leading or trailing white space, Unicode white space included (Java syntax).
STRIP_PATTERN = r"(?U)^\s+|\s+$"

SERVICE_FLAGS = (
    "phone_service", "multiple_lines", "online_security", "online_backup",
    "device_protection", "tech_support", "streaming_tv", "streaming_movies",
)
CUSTOMER_ATTRIBUTES = ("gender", "senior_citizen", "partner", "dependents")

CLEAN_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", T.IntegerType()),
    T.StructField("partner", T.StringType()),
    T.StructField("dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in (
        "phone_service", "multiple_lines", "internet_service",
        "online_security", "online_backup", "device_protection",
        "tech_support", "streaming_tv", "streaming_movies",
        "contract", "paperless_billing", "payment_method")],
    T.StructField("monthly_charges", T.DoubleType()),
    T.StructField("total_charges", T.DoubleType()),
    T.StructField("churn", T.ShortType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
])
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)
ORDER_COLUMNS = ("src_file", "src_line")


@dataclass(frozen=True)
class Dimension:
    """A keyed dimension: a surrogate key over a natural key of text columns."""

    name: str
    key: str
    natural_key: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key,) + self.natural_key


CONTRACT = Dimension("dim_contract", "contract_sk", ("contract", "paperless_billing"))
PAYMENT_METHOD = Dimension("dim_payment_method", "payment_method_sk", ("payment_method",))
INTERNET_SERVICE = Dimension("dim_internet_service", "internet_service_sk", ("internet_service",))
SERVICE_BUNDLE = Dimension("dim_service_bundle", "service_bundle_sk", SERVICE_FLAGS)
KEYED_DIMENSIONS = (CONTRACT, PAYMENT_METHOD, INTERNET_SERVICE, SERVICE_BUNDLE)
# Every column a fact row is looked up by, across the four keyed dimensions.
LOOKUP_COLUMNS = tuple(c for d in KEYED_DIMENSIONS for c in d.natural_key)
SURROGATE_KEYS = tuple(d.key for d in KEYED_DIMENSIONS)

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", T.IntegerType()),
    T.StructField("partner", T.StringType()),
    T.StructField("dependents", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    *[T.StructField(k, T.LongType(), False) for k in SURROGATE_KEYS],
    T.StructField("tenure", T.IntegerType()),
    T.StructField("monthly_charges", T.DoubleType()),
    T.StructField("total_charges", T.DoubleType()),
    T.StructField("churn", T.ShortType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)


def dimension_schema(dim: Dimension) -> T.StructType:
    return T.StructType(
        [T.StructField(dim.key, T.LongType(), False)]
        + [T.StructField(c, T.StringType(), False) for c in dim.natural_key])


WAREHOUSE_TABLES = (
    "dim_customer", "dim_contract", "dim_payment_method",
    "dim_internet_service", "dim_service_bundle", "fact_customer_churn",
)
WAREHOUSE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    **{d.name: dimension_schema(d) for d in KEYED_DIMENSIONS},
    "fact_customer_churn": FACT_SCHEMA,
}

# One wide row per customer: the fact's measures, then the names the keys stand for.
FEATURE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("churn", T.IntegerType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("monthly_charges", T.DoubleType()),
    T.StructField("total_charges", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", T.IntegerType()),
    T.StructField("partner", T.StringType()),
    T.StructField("dependents", T.StringType()),
    T.StructField("contract", T.StringType()),
    T.StructField("paperless_billing", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("internet_service", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in SERVICE_FLAGS],
])
FEATURE_COLUMNS = tuple(f.name for f in FEATURE_SCHEMA.fields)

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("as_of_date", T.DateType(), False)] + list(FEATURE_SCHEMA.fields))
SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT_SCHEMA.fields)
# The 20 columns that describe a customer in a snapshot (all but the key).
SNAPSHOT_FEATURES = SNAPSHOT_COLUMNS[2:]
NUMERIC_FEATURES = ("tenure", "monthly_charges", "total_charges")
CATEGORICAL_FEATURES = (
    "gender", "senior_citizen", "partner", "dependents", "contract",
    "paperless_billing", "payment_method", "internet_service") + SERVICE_FLAGS

# Change feed: message metadata, then the 20 raw attributes of the record.
CHANGE_META = ("change_id", "customerID", "op", "changed_at", "received_at", "source")
CHANGE_COLUMNS = CHANGE_META + RAW_ATTRIBUTES
CHANGE_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType()),
     T.StructField("customerID", T.StringType()),
     T.StructField("op", T.StringType()),
     T.StructField("changed_at", T.TimestampType()),
     T.StructField("received_at", T.TimestampType()),
     T.StructField("source", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RAW_ATTRIBUTES])
