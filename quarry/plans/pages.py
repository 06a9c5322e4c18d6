"""Jobs over fetched web pages: card records of collection pages and every HTML table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import files, html
from quarry.workspace import output_mode, read_table, scratch_dir

PAGES = "web_pages"
CARD_CSV_COLUMNS = ["theme", "url", "img", "lines", "author"]


def web_card_extract(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Card records from collection pages, also written as CSV with a header."""
    pages = read_table(spark, data_dir, PAGES)
    stage = scratch_dir(spark, "web-cards")
    # Parse once: stage the records, then write the CSV and return from the stage.
    html.extract_cards(pages).write.mode("overwrite").parquet(stage)
    records = spark.read.parquet(stage)
    files.write_csv(records.select(*CARD_CSV_COLUMNS), csv_dir or scratch_dir(spark, "web-cards-csv"),
                    mode=output_mode(csv_dir is not None))
    return records


def web_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of every page as long-format cells, the first row giving column names."""
    return html.extract_tables(read_table(spark, data_dir, PAGES))
