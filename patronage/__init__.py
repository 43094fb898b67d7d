"""Customer analytics on Spark DataFrames.

Three business areas, each a set of parameterised DataFrame functions:

* ``patronage.plans.loyalty``: restaurant sales with a loyalty programme.
* ``patronage.plans.delivery``: pizza orders and their deliveries.
* ``patronage.plans.subscriptions``: plan histories of a subscription service.

Every function takes DataFrames and returns a lazy DataFrame; nothing runs
until the caller acts.  ``run_*`` functions load the tables they need from a
folder of Parquet files with declared schemas and call the plan.  Batch jobs
(``patronage.plans.batch``), summaries, a churn model and streaming jobs
(``patronage.streaming``) are built from the same plans.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
