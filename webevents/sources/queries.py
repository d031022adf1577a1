"""Queries that run the event generator and the CSV import on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from webevents.folders import work_folder
from webevents.sources import csv_exports, generator
from webevents.sources.tables import read_messages, read_table


def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many deterministic synthetic events as there are messages in the recorded topic."""
    return generator.generate_events(spark, read_messages(spark, data_dir).count())


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported CSV lines and return the union of the parsed rows and the quarantined lines."""
    lines_df = read_table(spark, data_dir, "export_lines")
    accepted_df, quarantined_df = csv_exports.import_exports(
        lines_df, work_folder(spark, "imported-exports")
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
