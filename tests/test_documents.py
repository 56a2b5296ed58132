"""Test holiday page and place file ingestion against the standard library HTML and JSON parsers."""

import json
import re
from collections import Counter
from datetime import date, datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from loadloom.operators.cleaning import BadRowsError
from loadloom.plans import ingest
from tests.support import get_dataset_dir, read_csv_files, collect_tuples, write_sources


class HolidayTableParser(HTMLParser):
    """Extract cell text from the first ``tbody`` of the first table with class ``table``."""

    def __init__(self, html: str):
        super().__init__()
        self.state, self.rows, self.text = "page", [], ""
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.end_text()
        classes = dict(attrs).get("class", "").split()
        if (self.state, tag) == ("page", "table") and "table" in classes:
            self.state = "table"
        elif (self.state, tag) == ("table", "tbody"):
            self.state = "body"
        elif (self.state, tag) == ("body", "tr"):
            self.rows.append([])
        elif (self.state, tag) == ("body", "td"):
            self.state = "cell"
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.end_text()
        if (self.state, tag) == ("cell", "td"):
            self.state = "body"
        elif self.state != "page" and tag in ("table", "tbody"):
            self.state = "done"

    def handle_comment(self, data):
        self.end_text()

    def handle_data(self, data):
        self.text += data

    def end_text(self):
        if self.state == "cell":
            self.rows[-1][-1] += self.text.strip()
        self.text = ""


def parse_expected_holidays(source_dir: str) -> list[tuple]:
    return [
        (
            page["page_id"],
            row_number,
            page["area"],
            page["year"],
            cells[0] or "Unbekannt",
            cells[1],
        )
        for page in pq.read_table(f"{source_dir}/holiday_pages.parquet").to_pylist()
        for row_number, cells in enumerate(
            HolidayTableParser(page["html"] or "").rows, start=1
        )
        if len(cells) == 4 and cells[1]
    ]


@pytest.fixture(params=["awkward", "given"])
def source_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_dataset_dir("sf0.1")


def test_holiday_page_rows_match_reference_parser(spark, source_dir):
    actual = collect_tuples(ingest.holiday_page_rows(spark, source_dir))
    assert actual
    assert sorted(actual) == sorted(parse_expected_holidays(source_dir))


def test_holidays_clean_writes_csv_and_quarantines_invalid_dates(
    spark, source_dir, tmp_path
):
    expected, invalid_dates = [], []
    for _, _, area, _, name, date_raw in parse_expected_holidays(source_dir):
        try:
            day = datetime.strptime(
                re.findall(r"\d\d\.\d\d\.\d{4}", date_raw)[0], "%d.%m.%Y"
            ).date()
        except (IndexError, ValueError):
            invalid_dates.append(date_raw)
            continue
        weekday_label = next(iter(re.findall(r"\((.*?)\)", date_raw)), None)
        expected.append((area, day.year, day.month, day.day, day, weekday_label, name))

    assert Counter(
        collect_tuples(ingest.holidays_clean(spark, source_dir, tmp_path))
    ) == Counter(expected)
    csv_rows = [row for rows in read_csv_files(tmp_path).values() for row in rows]
    assert Counter(
        (date.fromisoformat(row["date"]), row["holiday_name"]) for row in csv_rows
    ) == (Counter((row[4], row[6]) for row in expected))
    quarantined = pq.read_table(tmp_path / "holidays_clean/undated_rows")["date_raw"]
    assert sorted(quarantined.to_pylist()) == sorted(invalid_dates)


def test_pages_without_holiday_table_are_quarantined(spark, awkward_dir, tmp_path):
    ingest.holiday_page_rows(spark, awkward_dir, tmp_path)
    rejected = pq.read_table(tmp_path / "holiday_page_rows/rejected_pages").to_pylist()
    reasons = {row["page_id"]: row["reason"] for row in rejected}
    assert reasons == {2: "no_table_body", 4: "no_table", 5: "no_page"}


@pytest.mark.parametrize(
    ("page", "problem"), [(4, "no holiday table"), (1, "no real date")]
)
def test_strict_mode_raises_on_invalid_page_or_date(
    spark, awkward, tmp_path, page, problem
):
    source_dir = write_sources(tmp_path, holiday_pages=[awkward["holiday_pages"][page]])
    with pytest.raises(BadRowsError, match=problem):
        ingest.holidays_clean(spark, source_dir, strict=True)


def parse_expected_places(source_dir: str) -> list[tuple]:
    places = []
    for file in pq.read_table(f"{source_dir}/place_files.parquet").to_pylist():
        try:
            entries = json.loads(file["body"]).items()
        except (AttributeError, TypeError, ValueError):
            continue
        for name, entry in entries:
            try:
                if abs(entry["latitude"]) <= 90 and abs(entry["longitude"]) <= 180:
                    coordinates = round(entry["latitude"], 6), round(
                        entry["longitude"], 6
                    )
                    places.append((file["area"], name, *coordinates))
            except (KeyError, TypeError):
                continue
    return sorted(places)


def test_place_coordinates_round_trip_through_output_files(spark, source_dir, tmp_path):
    actual = sorted(
        collect_tuples(ingest.place_coordinates(spark, source_dir, tmp_path))
    )
    assert actual
    assert actual == parse_expected_places(source_dir)
    assert (
        sorted(
            collect_tuples(
                ingest.place_coordinates(spark, tmp_path / "place_coordinates")
            )
        )
        == actual
    )


def test_rejected_places_have_reasons(spark, awkward_dir, tmp_path):
    ingest.place_coordinates(spark, awkward_dir, tmp_path)
    rejected = pq.read_table(tmp_path / "place_coordinates/rejected_places").to_pylist()
    assert {row["place"] or row["area"]: row["reason"] for row in rejected} == {
        **dict.fromkeys(["aa", "007", "NULL"], "no_json_object"),
        **dict.fromkeys(
            ["Gestrichen", "Text", "Halb", "Zahl", "Zitat"], "missing_coordinate"
        ),
        "Jenseits": "impossible_coordinate",
    }
