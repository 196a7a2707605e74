"""Every query with reference SQL returns the same rows (as a multiset) as
that SQL run in DuckDB, on the regular and on the irregular test tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import attribution as A
from ledgerline.plans import holds as H
from ledgerline.plans import models as M
from ledgerline.plans import revenue as V
from ledgerline.plans import roster as R
from ledgerline.plans import spells as P
from ledgerline.plans.oracles import ORACLES
from ledgerline.plans.resume import attribution_etl_resume

from .compare import diff, duck_rows, spark_rows

QUERIES = {
    "position_attribution": A.position_attribution,
    "position_attribution_stripped": A.position_attribution_stripped,
    "round_credit": A.round_credit,
    "sum_channel_credit": A.sum_channel_credit,
    "position_weights": A.position_weights,
    "channel_credit_totals": A.channel_credit_totals,
    "daily_channel_credits": A.daily_channel_credits,
    "first_per_transaction": A.first_per_transaction,
    "duplicate_transactions": A.duplicate_transactions,
    "cross_day_transactions": A.cross_day_transactions,
    "mismatched_path_lengths": A.mismatched_path_lengths,
    "late_pages": A.late_pages,
    "drop_empty_pages": A.drop_empty_pages,
    "read_sites": A.read_sites,
    "site_day_grid": A.site_day_grid,
    "missing_site_days": A.missing_site_days,
    "incomplete_site_days": A.incomplete_site_days,
    "distinct_days": H.distinct_days,
    "release_gaps": H.release_gaps,
    "exclude_gaps": H.exclude_gaps,
    "exclude_gaps_merged": H.exclude_gaps_merged,
    "hold_days": H.hold_days,
    "hold_days_corrected": H.hold_days_corrected,
    "filter_disposition": H.filter_disposition,
    "filter_disposition_guarded": H.filter_disposition_guarded,
    "filter_holds": H.filter_holds,
    "count_holds": H.count_holds,
    "daily_population_by_court": H.daily_population_by_court,
    "mentions_recognizance": H.mentions_recognizance,
    "booking_custody_days": H.booking_custody_days,
    "stay_validation": H.stay_validation,
    "exclusive_roster": R.exclusive_roster,
    "active_sentence_semi": R.active_sentence_semi,
    "split_to_rows": R.split_to_rows,
    "inmate_court_summary": R.inmate_court_summary,
    "court_code_variants": R.court_code_variants,
    "drop_unset_transactions": A.drop_unset_transactions,
    "blank_slashes": A.blank_slashes,
    "zip_paths": A.zip_paths,
    "drop_direct": A.drop_direct_touches,
    "credit_sum_check": A.credit_sum_check,
    "path_length_histogram": A.path_length_histogram,
    "top_channels_per_site": A.top_channels_per_site,
    "page_rows": A.page_rows,
    "flatten_paths": A.flatten_paths,
    "attribution_etl": A.attribution_etl,
    "fill_open_ends": H.fill_open_ends,
    "truncate_to_date": H.truncate_to_date,
    "expand_days": H.expand_days,
    "clean_notes": H.clean_notes,
    "filter_recognizance": H.filter_recognizance,
    "hold_count_report": H.hold_count_report,
    "hold_counts_by_request": H.hold_counts_by_request,
    "average_daily_population": H.average_daily_population,
    "peak_population_day": H.peak_population_day,
    "hold_days_per_inmate": H.hold_days_per_inmate,
    "released_days_per_booking": H.released_days_per_booking,
    "open_custody": H.open_custody,
    "location_filter": R.location_filter,
    "is_active_sentence": R.is_active_sentence,
    "is_pending": R.is_pending,
    "roster_counts_by_location": R.roster_counts_by_location,
    "blocked_inmates": R.blocked_inmates,
    "current_population_by_location": R.current_population_by_location,
    "request_token_validation": R.request_token_validation,
    "roster_by_request": R.roster_by_request,
    "weekly_channel_credits": A.weekly_channel_credits,
    "attribution_etl_resume": attribution_etl_resume,
    "channel_revenue": V.channel_revenue,
    "credit_corrections": V.credit_corrections,
    "attribution_model_comparison": M.attribution_model_comparison,
    "court_bed_days": H.court_bed_days,
    "return_to_custody": P.return_to_custody,
    "stay_length_by_court": P.stay_length_by_court,
    "movable_by_court_set": R.movable_by_court_set,
    "offense_history": R.offense_history,
    "recurring_journeys": M.recurring_journeys,
}


def test_every_reference_sql_has_a_query():
    assert set(ORACLES) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    got = spark_rows(QUERIES[name](spark, data_dir))
    want = duck_rows(data_dir, ORACLES[name])
    assert got == want, diff(got, want)
