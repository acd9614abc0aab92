"""Column names, types, tokens and domains shared by every layer.

The premium-payment data has ten business columns. They arrive as text in
landed files, are typed by the cleaning job, and keep the same names through
staging, the star schema and the payment mart.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_ID = "transaction_id"
CUSTOMER_ID = "customer_id"
POLICY_ID = "policy_id"
TRANSACTION_DATE = "transaction_date"
PRODUCT_TYPE = "product_type"
POLICY_STATUS = "policy_status"
PREMIUM_AMOUNT = "premium_amount"
PROVINCE = "province"
PAYMENT_FREQUENCY = "payment_frequency"
PAYMENT_STATUS = "payment_status"

# The ten business columns, in table order. All are required in a clean row.
BUSINESS_COLUMNS = [
    TRANSACTION_ID,
    CUSTOMER_ID,
    POLICY_ID,
    TRANSACTION_DATE,
    PRODUCT_TYPE,
    POLICY_STATUS,
    PREMIUM_AMOUNT,
    PROVINCE,
    PAYMENT_FREQUENCY,
    PAYMENT_STATUS,
]

# Categorical columns that cleaning strips and title-cases.
CATEGORY_COLUMNS = [PROVINCE, PRODUCT_TYPE, POLICY_STATUS, PAYMENT_FREQUENCY, PAYMENT_STATUS]

# Landed-file position: a file id and the data line within that file.
BATCH_ID = "batch_id"
LINE_NO = "line_no"
RECEIVED_AT = "received_at"
FILE_ORDER = [BATCH_ID, LINE_NO]

# Texts read as missing, exactly as written (the default NA markers of the
# CSV reader the upstream files were made for), plus the empty string.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Expected values of each categorical column after cleaning.
PROVINCES = ["Ontario", "British Columbia", "Alberta", "Manitoba", "Quebec", "Nova Scotia"]
PRODUCT_TYPES = ["Life", "Annuity"]
POLICY_STATUSES = ["Active", "Lapsed", "Pending"]
PAYMENT_FREQUENCIES = ["Monthly", "Quarterly"]
PAYMENT_STATUSES = ["Paid", "Pending", "Overdue"]

DOMAINS = {
    PROVINCE: PROVINCES,
    PRODUCT_TYPE: PRODUCT_TYPES,
    POLICY_STATUS: POLICY_STATUSES,
    PAYMENT_FREQUENCY: PAYMENT_FREQUENCIES,
    PAYMENT_STATUS: PAYMENT_STATUSES,
}

PAID = "Paid"
PENDING = "Pending"
OVERDUE = "Overdue"
LAPSED = "Lapsed"

HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
PRIORITY_ORDER = [HIGH, MEDIUM, LOW]

# Money is held exactly, in cents; sums widen to 28 digits.
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Typed transactions, as cleaning writes them and staging holds them.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField(TRANSACTION_ID, T.LongType()),
        T.StructField(CUSTOMER_ID, T.StringType()),
        T.StructField(POLICY_ID, T.StringType()),
        T.StructField(TRANSACTION_DATE, T.DateType()),
        T.StructField(PRODUCT_TYPE, T.StringType()),
        T.StructField(POLICY_STATUS, T.StringType()),
        T.StructField(PREMIUM_AMOUNT, MONEY),
        T.StructField(PROVINCE, T.StringType()),
        T.StructField(PAYMENT_FREQUENCY, T.StringType()),
        T.StructField(PAYMENT_STATUS, T.StringType()),
    ]
)

# The same ten columns as text, as they stand in a landed or clean CSV file.
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS])

# Star schema and mart column lists, in published order.
DIM_CUSTOMER_COLUMNS = [CUSTOMER_ID, PROVINCE]
DIM_POLICY_COLUMNS = [POLICY_ID, CUSTOMER_ID, PRODUCT_TYPE, POLICY_STATUS, PAYMENT_FREQUENCY]
DIM_DATE_COLUMNS = ["date_key", "year", "month", "quarter", "day"]
FACT_COLUMNS = [TRANSACTION_ID, CUSTOMER_ID, POLICY_ID, "date_key", PREMIUM_AMOUNT, PAYMENT_STATUS]
MART_COLUMNS = [
    TRANSACTION_ID,
    CUSTOMER_ID,
    PROVINCE,
    POLICY_ID,
    PRODUCT_TYPE,
    POLICY_STATUS,
    PAYMENT_FREQUENCY,
    TRANSACTION_DATE,
    "year",
    "month",
    "quarter",
    PREMIUM_AMOUNT,
    PAYMENT_STATUS,
    "payment_priority",
]

# Published table names, by layer.
STAGING_LAYER = "staging"
WAREHOUSE_LAYER = "dw"
MART_LAYER = "mart"
STAGING_TABLE = "transactions"
MART_TABLE = "operations_payment_mart"
