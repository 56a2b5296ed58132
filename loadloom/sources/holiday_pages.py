"""Parse stored HTML calendar pages, each containing a holiday table for one area and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.markup import (
    elements,
    first_element,
    first_element_of_class,
    visible_text,
    without_inert_markup,
)
from loadloom.operators.columns import evaluate_once, require_columns
from loadloom.workspace import materialize, repartition_for_parsing

# A holiday row has four cells: name, date, week and note.
CELLS_PER_ROW = 4
TABLE_CLASS = "table"
UNKNOWN_NAME = "Unbekannt"

_PAGE_KEYS = ["page_id", "area", "year"]


def extract_holidays(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw holidays and the rejected pages with their rejection ``reason``.

    Pages are scanned once; only the small table bodies are materialized for the two outputs.
    """
    pages = repartition_for_parsing(
        require_columns(pages, [*_PAGE_KEYS, "html"], "holiday_pages"), "page_id"
    )
    table = first_element_of_class(without_inert_markup("html"), "table", TABLE_CLASS)
    reason = (
        F.when(F.col("html").isNull(), "no_page")
        .when(F.col("table").isNull(), "no_table")
        .when(F.col("body").isNull(), "no_table_body")
    )
    table_bodies = materialize(
        evaluate_once(pages, table=table)
        .withColumn("body", first_element("table", "tbody"))
        .select(*_PAGE_KEYS, "body", reason.alias("reason"))
    )
    return _parse_holiday_rows(table_bodies), table_bodies.filter(
        "reason IS NOT NULL"
    ).drop("body")


def _parse_holiday_rows(table_bodies: DataFrame) -> DataFrame:
    rows = table_bodies.select(
        *_PAGE_KEYS, F.posexplode(elements("body", "tr")).alias("index", "row")
    )
    complete_rows = evaluate_once(rows, cells=elements("row", "td")).filter(
        F.size("cells") == CELLS_PER_ROW
    )
    cell_texts = evaluate_once(
        complete_rows, texts=F.transform(F.slice("cells", 1, 2), visible_text)
    )
    name = F.get("texts", 0)
    date_raw = F.get("texts", 1)
    return cell_texts.filter(date_raw != "").select(
        "page_id",
        (F.col("index") + 1).alias("row_no"),
        "area",
        "year",
        F.when(name == "", UNKNOWN_NAME).otherwise(name).alias("holiday_name"),
        date_raw.alias("date_raw"),
    )
