"""Fixed vocabularies and default parameters of the payment feed.

The values below define what a clean batch file looks like and how payments
are classified; they are part of the feed's contract, so they are stated
here once, in natural order, and every module imports them.
"""

from __future__ import annotations

import datetime as _dt

# Columns of a batch file, in file order; also the raw table's payment columns.
RAW_COLUMNS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "currency",
    "merchant",
    "merchant_category",
    "card_type",
)

# Columns that the quality gate requires to be filled, in the order it tests them.
MANDATORY_COLUMNS = ("transaction_id", "user_id", "timestamp", "amount", "currency", "merchant")

# Accepted card networks.
CARD_TYPES = ("Visa", "Mastercard", "Amex")

# Accepted merchant categories.
CATEGORIES = ("Groceries", "Entertainment", "Transport", "Shopping", "Dining", "Home")

# Categories counted as essential spend; every other category (and null) is discretionary.
ESSENTIAL_CATEGORIES = ("Groceries", "Home", "Transport")

# Field texts that the pre-load gate reads as missing (the empty field as well):
# the default missing-value markers of the pandas CSV reader, which the gate follows.
GATE_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Field texts that the warehouse loader stores as null (the empty field as well).
LOADER_NULL_TOKENS = ("", "NULL")

# Gate checks, in the order they are evaluated.
GATE_CHECKS = (
    "check_non_empty",
    "check_header",
    "check_mandatory",
    "check_numeric",
    "check_timestamp",
    "check_non_zero",
    "check_card_type",
    "check_category",
)

# Text layout of event times in batch files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Batch file names contain this marker and end in ".csv".
BATCH_NAME_MARKER = "transactions_"
BATCH_FILE_PREFIX = "generated_transactions_"

# Reportability bands (pounds).
REPORTABLE_THRESHOLD = 10000
STRUCTURING_THRESHOLD = 9000
REPORTABLE_LABEL = "Reportable: On or Above Threshold"
STRUCTURING_LABEL = "Potential Structuring"
BELOW_THRESHOLD_LABEL = "Non Reportable: Below Threshold"

# Review threshold for single high-value payments (pounds).
HIGH_VALUE_THRESHOLD = 5000

# Rapid retry window (seconds, inclusive).
RETRY_MIN_GAP = 5
RETRY_MAX_GAP = 30

# Coefficient-of-variation label bounds, as exact fractions: low <= 3/20, high >= 1/2.
CV_LOW = (3, 20)
CV_HIGH = (1, 2)

# Rolling frame of the user-month metrics: this row and two earlier rows.
ROLLING_ROWS = 3

# UK tax year starts on 6 April.
TAX_YEAR_START = (4, 6)

# Calendar range of the date dimension: start inclusive, end exclusive.
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2050, 12, 31)

# Ledger statuses.
STATUS_LOADED = "LOADED"
STATUS_FAILED = "LOAD_FAILED"
