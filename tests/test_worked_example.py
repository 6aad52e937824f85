"""End-to-end tests from CSV downloads to the star schema and charts, using twelve hand-checked synthetic records."""

import csv
import io

import pytest
from bonebed.plans import charts, cleaning, coexistence
from tests.comparing import assert_same_rows
from tests.samples import csv_lines

RECORDS = """\
source,occurrence_no,collection_no,accepted_name,class,taxon_order,genus,early_interval,max_ma,min_ma,lat,lng,cc,formation
dinos,1,10,Alpha,Reptilia,O1,Alpha,I1,72,66,47.5,-106.5,US,F2
dinos,2,10,Alpha,Reptilia,O1,Alpha,I1,72,70,47.5,-106.5,US,F1
dinos,3,11,Beta,,NO_ORDER_SPECIFIED,,I2,145,140,,,CN,
dinos,4,12,Gamma,Aves,O2,Gamma,I1,70,66,40,-100,US,F1
dinos,5,13,Delta,Reptilia,O1,Delta,I0,65.9,60,41,-101,US,F1
dinos,6,14,Eps,Reptilia,O1,Eps,I3,252,251,-30,-68,AR,F3
dinos,7,15,Zeta,Reptilia,O1,Zeta,I2,150,148,-20,16,NA,F5
dinos,8,16,Alpha,Reptilia,O1,Alpha,I1,66,66,50,-111,CA,F4
plants,101,10,Fern,C1,O3,Fern,I1,72,66,47.5,-106.5,US,F9
plants,102,20,Cycad,C1,O3,Cycad,I4,298.9,250,60,60,RU,
plants,103,21,Fern,C1,O3,Fern,I5,201.3,199.3,-31,-68,AR,F3
plants,104,22,Fern,C1,O3,Fern,I1,80,75,10,10,,F6
"""


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    for source, phylum in {"dinos": "Chordata", "plants": "Pteridophyta"}.items():
        rows = [
            row
            for row in csv.DictReader(io.StringIO(RECORDS))
            if row["source"] == source
        ]
        lines = csv_lines(
            [
                row | {"accepted_rank": "genus", "phylum": phylum}
                for row in reversed(rows)
            ]
        )
        (folder / f"{source}.csv").write_text("\n".join(lines))
    return str(folder)


def test_each_filter_drops_one_record(spark, data):
    funnel_df = cleaning.cleaning_funnel(spark, data).select(
        "step_name", "rows_before", "rows_after"
    )
    assert_same_rows(
        funnel_df, [("age", 8, 7), ("aves", 7, 6), ("country", 6, 5), ("country", 4, 3)]
    )


def test_co_presence_and_age_overlaps_by_country(spark, data):
    co_presence_df = coexistence.co_presence_by_place(spark, data).filter(
        "place_kind = 'country'"
    )
    assert_same_rows(
        co_presence_df.select("place", "period_group"),
        [("US", "Cretaceous"), ("AR", "Triassic")],
    )
    pairs_df = coexistence.age_overlap_pairs(spark, data).filter(
        "place_kind = 'country'"
    )
    assert_same_rows(
        pairs_df.select("place", "overlapping_pairs"), [("US", 2), ("AR", 0)]
    )
