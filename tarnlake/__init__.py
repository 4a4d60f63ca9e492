"""tarnlake: subscription and campaign analytics as Spark DataFrame jobs.

Raw JSON page files are validated and staged as text with lineage, cleaned
into seven typed tables plus a data-quality ledger, and turned into churn,
retention, payment recovery, customer value and campaign lift reports.
Every step is a DataFrame -> DataFrame function so Catalyst plans the whole
chain and the work scales with the cluster.
"""

__all__ = ["session", "tables"]
