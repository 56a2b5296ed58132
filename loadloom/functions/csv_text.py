"""Parse and format CSV text whose schema is only known from each file's header.

Spark's CSV reader applies one schema to all files by position, and ``from_csv`` needs the schema
at planning time. Parsing each record into an array lets every file have its own schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column

_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_CELL = rf"{_QUOTED}[^,\r\n]*+"


def csv_records(content: ColumnOrName) -> Column:
    """Split file content into records, dropping the byte order mark, line endings and empty lines."""
    text = F.ltrim(content, F.lit("\ufeff"))
    records = F.when(
        as_column(content).contains('"'),
        F.regexp_extract_all(text, F.lit(rf"{_CELL}(?:,{_CELL})*+"), 0),
    ).otherwise(F.split(text, r"[\r\n]+"))
    return F.array_remove(records, "")


def csv_cells(record: ColumnOrName) -> Column:
    """Split a record into cells, preserving quotes. Commas inside quotes are not delimiters."""
    record = as_column(record)
    return F.when(
        record.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf",({_CELL})")),
    ).otherwise(F.split(record, ","))


def csv_width(record: ColumnOrName) -> Column:
    """Count the cells in a record, without splitting it unless it contains quotes."""
    record = as_column(record)
    n_commas = F.octet_length(record) - F.octet_length(
        F.replace(record, F.lit(","), F.lit(""))
    )
    return F.when(record.contains('"'), F.size(csv_cells(record))).otherwise(
        n_commas + 1
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.regexp_replace(cell, r'^"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)


def csv_header(record: ColumnOrName) -> Column:
    """Parse a header record into an array of column names."""
    return F.transform(csv_cells(record), unquote)


def column_index(header: ColumnOrName, name: Column | str) -> Column:
    """Return the zero-based index of the first column called ``name``; -1 if there is none."""
    return (F.array_position(header, name) - 1).cast("int")


def cell_at(cells: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the unquoted cell at ``index``; null if the index is out of bounds."""
    return unquote(F.get(cells, index))


def csv_record(values: Column) -> Column:
    """Serialize a string array as a CSV record, quoting where needed. Nulls become empty cells."""

    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return F.array_join(F.transform(values, quote_if_needed), ",", "")
