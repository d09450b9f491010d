"""Declared schemas of the raw exports and of the reports.

Inputs are read with these schemas and checked on entry, so a renamed or ill-typed
column fails the run instead of silently producing nulls.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)
TOTAL = T.DecimalType(30, 2)

POSTINGS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("signed_amount", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("notes", T.StringType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("internal_transfer", T.BooleanType()),
])

LOANS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("loan_category", T.StringType()),
    T.StructField("principal", MONEY),
    T.StructField("tenor_days", T.IntegerType()),
])

SIGNUPS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("opened_at", T.StringType()),
    T.StructField("account_state", T.StringType()),
    T.StructField("account_officer", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("last_modified", T.TimestampNTZType()),
])

PROFILES = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("business_line", T.StringType()),
    T.StructField("identity_id", T.StringType()),
])

WEIGHTS = T.StructType([
    T.StructField("flag_name", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

HOUSE_ACCOUNTS = T.StructType([
    T.StructField("account_no", T.StringType()),
    T.StructField("purpose", T.StringType()),
])

CASE_OUTCOMES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
])

# Columns each input must carry; the rest of a declared schema may be absent.
REQUIRED = {
    "postings": ["txn_id", "account_id", "booked_at", "signed_amount", "balance", "notes",
                 "txn_type", "channel", "product"],
    "loans": ["txn_id", "loan_category"],
    "signups": ["account_id", "opened_at"],
    "profiles": ["account_id", "tier", "business_line", "identity_id"],
    "weights": ["flag_name", "weight"],
    "house_accounts": ["account_no"],
    "case_outcomes": ["case_id", "account_id", "run_date", "outcome"],
}

TABLES = {
    "postings": POSTINGS,
    "loans": LOANS,
    "signups": SIGNUPS,
    "profiles": PROFILES,
    "weights": WEIGHTS,
    "house_accounts": HOUSE_ACCOUNTS,
    "case_outcomes": CASE_OUTCOMES,
}
