"""The daily run: validate inputs, then write the four report folders for one reporting time.

Each report is written with Spark's overwrite commit into its own folder under the
output root, so running twice, or rerunning after a stop at any point, leaves the
same four folders. The returned frame has the rows written to each folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.config import DEFAULT_CONFIG, ReportConfig
from bankpulse.operators import accounts, campaigns, transactions
from bankpulse.plans.engagement import EngagementPlan
from bankpulse.sources import files
from bankpulse.sources.tables import Tables, validate_inputs

REPORT_FOLDERS = ("customer_engagement", "recent_transactions", "follow_up_conversion", "customer_geography")


def report_frames(plan: EngagementPlan) -> dict[str, DataFrame]:
    """The four reports of one run as lazy frames, keyed by folder name."""
    t, c = plan.t, plan.config
    fees = transactions.fee_postings(t.ledger_postings, c.fee_gl_code, c.fee_serial)
    return {
        "customer_engagement": plan.customer_engagement(),
        "recent_transactions": plan.recent_txns,
        "follow_up_conversion": campaigns.follow_up_conversion(
            t.follow_up_contacts, t.channel_activity, plan.contracts, t.digital_txns, fees, plan.today,
            c.follow_up_days, c.recent_days,
        ),
        "customer_geography": accounts.customer_geography(t.bank_customers, t.branch_dim, t.region_dim),
    }


def daily_report_run(spark: SparkSession, root: str, output_root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the engagement, recent-transaction, conversion and geography folders; return row counts."""
    tables = Tables(spark, root)
    validate_inputs(tables)
    plan = EngagementPlan(tables, config)
    counts = []
    for name, frame in report_frames(plan).items():
        counts.append((name, files.csv_export(frame, os.path.join(output_root, name))))
    return spark.createDataFrame(counts, "report string, row_count bigint").select(
        "report", F.col("row_count").cast("long")
    )
