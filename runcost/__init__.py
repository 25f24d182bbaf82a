"""runcost: runtime and cloud-cost analytics for CI infrastructure-test pipelines on Spark.

The library ingests per-build measurement files and build records, cleans and versions them into a
merged measurement log, folds deploy-test-destroy cycles into priced summaries, and reports
averages, distributions and trends per test case and stage. Every operator is a DataFrame
transformation; jobs in :mod:`runcost.plans.jobs` bind them to table folders.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
