"""Tests for suggested repairs to rejected incident reports, using synthetic corrupted fields."""

from starloom.queries.quality import rejected_incident_repairs
from starloom.sources.layouts import INCIDENT_REPORTS
from tests.samples import make_incident, add_row_numbers, write_data_folder
from tests.support import rows_of


def test_only_unambiguous_repairs_are_proposed(spark, tmp_path):
    repairable = {
        "short month": {"occurrence_month": "Sep", "day_of_year": None},
        "ordinal day": {"occurrence_day": "3rd"},
        "only day of year": {"occurrence_month": "NA", "occurrence_day": None},
        "no day of year": {"day_of_year": "12.5"},
        "named area": {"hood_id": None, "neighbourhood_name": "NORTHSIDE "},
    }
    unrepairable = {
        "two dates": {"occurrence_month": "7"},
        "no date": {"occurrence_day": None, "day_of_year": "366"},
        "shared name": {"hood_id": "x", "neighbourhood_name": "Harbour"},
        "unknown name": {"hood_id": "x", "neighbourhood_name": "Nowhere"},
        "NA": {},
    }
    reports = [
        make_incident("sound"),
        *(
            make_incident(
                f"harbour {hood_id}", hood_id=hood_id, neighbourhood_name="Harbour"
            )
            for hood_id in "34"
        ),
        *(
            make_incident(name, "2018-09-03", **fields)
            for name, fields in {**repairable, **unrepairable}.items()
        ),
        make_incident("without area", "2018-09-03", hood_id="nsa"),
    ]
    data_dir = write_data_folder(
        tmp_path, {INCIDENT_REPORTS.name: add_row_numbers("line_no", reports)}
    )
    assert rows_of(
        rejected_incident_repairs(spark, data_dir).drop("line_no", "bad_column")
    ) == [
        *((name, 2018, 9, 3, 246, 7) for name in sorted(repairable)),
        ("without area", 2018, 9, 3, 246, 0),
    ]
