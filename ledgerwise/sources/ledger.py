"""The ledger the reconciliation compares against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ledger columns under the names the reports use.
LEDGER_KEY = "Matchkey"
LEDGER_MEASURES = {"MTDcharges": "Engage_Charges",
                   "MTDpayments": "Engage_Payments",
                   "EngageAdjustments": "Engage_Adjustments"}


def read_ledger(ledger_entries: DataFrame) -> DataFrame:
    """Every ledger line under the report names; keys kept exactly as written."""
    return ledger_entries.select(
        "entry_id",
        F.col("matchkey").alias(LEDGER_KEY),
        F.col("engage_charges").alias("Engage_Charges"),
        F.col("engage_payments").alias("Engage_Payments"),
        F.col("engage_adjustments").alias("Engage_Adjustments"),
    )
