"""gavel: court-docket analytics on Spark.

Filings arrive as JSON messages, are decoded, validated and landed by arrival day; cases are
scored and packed into courtroom hours; hearing history feeds workload-fairness, timeliness,
delay and adjournment KPIs, dashboards, dockets and serving marts. Every operator is a
DataFrame -> DataFrame function so that Catalyst plans, prunes and distributes the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
