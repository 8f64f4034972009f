"""Place-of-occurrence and firearm queries agree with their SQL statements."""

from __future__ import annotations

import pytest

from areapanel.operators.places import parse_place_header
from areapanel.plans import places as q
from tests.oracle import assert_same_rows

CASES = [
    (q.place_2013_long, q.PLACE_2013_LONG_SQL),
    (q.place_2014_long, q.PLACE_2014_LONG_SQL),
    (q.place_total_mismatches, q.PLACE_TOTAL_MISMATCHES_SQL),
    (q.subtotal_reconciliation, q.SUBTOTAL_RECONCILIATION_SQL),
    (q.place_share_by_offence, q.PLACE_SHARE_BY_OFFENCE_SQL),
    (q.value_per_case_2014, q.VALUE_PER_CASE_2014_SQL),
    (q.value_without_cases_2014, q.VALUE_WITHOUT_CASES_2014_SQL),
    (q.firearm_murders_typed, q.FIREARM_MURDERS_TYPED_SQL),
    (q.firearm_yearly_totals, q.FIREARM_YEARLY_TOTALS_SQL),
    (q.firearm_licensed_share, q.FIREARM_LICENSED_SHARE_SQL),
    (q.place_long_both_years, q.PLACE_LONG_BOTH_YEARS_SQL),
    (q.place_share_change, q.PLACE_SHARE_CHANGE_SQL),
    (q.firearm_share_trend, q.FIREARM_SHARE_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_place_queries_match_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def test_header_parsing():
    assert parse_place_header("river_and_sea_theft", False) == ("river_and_sea", "theft", None)
    assert parse_place_header("comm_est_robbery_value_of_property_stolen", True) == (
        "comm_est", "robbery", "value_of_property_stolen")
    assert parse_place_header("total_theft_cases_reported", True) == ("total", "theft", "cases_reported")
    assert parse_place_header("year", True) is None


def test_known_anomalies(spark, small_dir):
    mism = q.place_total_mismatches(spark, small_dir).collect()
    assert any(r.metric == "value" and r.difference > 0 for r in mism)
    assert q.value_without_cases_2014(spark, small_dir).count() >= 1
    recon = q.subtotal_reconciliation(spark, small_dir).where("year = 2013").collect()
    assert recon and all(r.matches for r in recon)


def test_csv_headers_normalise_to_table_headers(spark):
    import os
    import tempfile

    from areapanel.operators.places import places_long, snake_case_header, snake_case_headers
    from areapanel.sources.tables import scan_csv

    assert snake_case_header("RESIDENTIAL PREMISES - Dacoity") == "residential_premises_dacoity"
    assert snake_case_header("RIVER and SEA - Theft") == "river_and_sea_theft"
    assert snake_case_header("RiverOrSea_Robbery_Value of property stolen") == \
        "river_or_sea_robbery_value_of_property_stolen"
    assert snake_case_header("CommEst_Theft_Cases reported") == "comm_est_theft_cases_reported"
    assert snake_case_header("ATM_Burglary_Cases reported") == "atm_burglary_cases_reported"
    assert snake_case_header("States/UTs") == "states_uts"
    assert snake_case_header("STATE/UT") == "state_ut"
    # A made-up two-place CSV in the published header style.
    folder = tempfile.mkdtemp(prefix="areapanel-placecsv-")
    with open(os.path.join(folder, "p.csv"), "w") as f:
        f.write("STATE/UT,YEAR,HIGHWAYS - Theft,BANKS - Theft,TOTAL - Theft\n"
                "Alpha,2013,3,4,7\nTOTAL (ALL AREAS),2013,3,4,7\n")
    long = places_long(snake_case_headers(scan_csv(spark, os.path.join(folder, "p.csv"))), "state_ut", False)
    assert sorted((r.state, r.place, r.cases) for r in long.collect()) == [("Alpha", "banks", 4), ("Alpha", "highways", 3)]
