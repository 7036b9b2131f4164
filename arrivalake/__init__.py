"""arrivalake: Spark jobs that turn raw border-arrival records and their context data
(airports, city demographics, city temperatures, code lists) into a Parquet star schema,
analytics tables, reports and data-quality checks."""

__all__ = ["__version__"]
__version__ = "0.1.0"
