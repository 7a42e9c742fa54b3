"""Each report against its reference SQL, run by DuckDB over the same tables.

Both sides read the sf0.01 tables and the small ``odd`` copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cohortkit.plans import behaviour, churn, funnel, model, payments, retention, revenue, staging
from tests.compare import assert_same, duck

CASES = [
    (staging.clean_events, staging.CLEAN_EVENTS_REFERENCE_SQL, False),
    (staging.constraint_report, staging.CONSTRAINT_REPORT_SQL, False),
    (staging.event_profile, staging.EVENT_PROFILE_SQL, False),
    (staging.event_vocabulary, staging.EVENT_VOCABULARY_SQL, True),
    (staging.quarantine_invalid_events, staging.QUARANTINE_INVALID_EVENTS_SQL, False),
    (staging.deduplicate_events, staging.DEDUPLICATE_EVENTS_SQL, False),
    (staging.batch_quality_report, staging.BATCH_QUALITY_REPORT_SQL, False),
    (staging.late_arrival_profile, staging.LATE_ARRIVAL_PROFILE_SQL, False),
    (staging.unknown_event_names, staging.UNKNOWN_EVENT_NAMES_SQL, False),
    (model.dim_users, model.DIM_USERS_REFERENCE_SQL, False),
    (model.fact_events, model.FACT_EVENTS_SQL, False),
    (model.table_row_counts, model.TABLE_ROW_COUNTS_SQL, False),
    (model.table_preview, model.TABLE_PREVIEW_SQL, True),
    (model.plan_state, model.PLAN_STATE_SQL, False),
    (model.current_user_dimension, model.CURRENT_USER_DIMENSION_SQL, False),
    (model.plan_transitions, model.PLAN_TRANSITIONS_SQL, False),
    (model.user_attribute_history, model.USER_ATTRIBUTE_HISTORY_SQL, False),
    (funnel.first_step_times, funnel.FIRST_STEP_TIMES_REFERENCE_SQL, False),
    (funnel.funnel_counts, funnel.FUNNEL_COUNTS_SQL, False),
    (funnel.funnel_conversion, funnel.FUNNEL_CONVERSION_SQL, False),
    (funnel.funnel_dropoff, funnel.FUNNEL_DROPOFF_SQL, False),
    (funnel.funnel_dropoff_pct, funnel.FUNNEL_DROPOFF_PCT_SQL, False),
    (funnel.step_durations, funnel.STEP_DURATIONS_SQL, False),
    (funnel.median_step_hours, funnel.MEDIAN_STEP_HOURS_SQL, False),
    (funnel.conversion_by_country, funnel.CONVERSION_BY_COUNTRY_SQL, True),
    (funnel.conversion_by_device, funnel.CONVERSION_BY_DEVICE_SQL, False),
    (funnel.converted_within_window, funnel.CONVERTED_WITHIN_WINDOW_SQL, False),
    (funnel.cohort_conversion, funnel.COHORT_CONVERSION_SQL, True),
    (funnel.engagement_gap, funnel.ENGAGEMENT_GAP_SQL, False),
    (funnel.kpi_summary, funnel.KPI_SUMMARY_SQL, False),
    (funnel.signup_to_subscribe, funnel.SIGNUP_TO_SUBSCRIBE_SQL, False),
    (retention.daily_activity, retention.DAILY_ACTIVITY_SQL, False),
    (retention.signup_cohort, retention.SIGNUP_COHORT_SQL, False),
    (retention.activity_offsets, retention.ACTIVITY_OFFSETS_SQL, False),
    (retention.retention_matrix, retention.RETENTION_MATRIX_SQL, True),
    (retention.retention_by_device, retention.RETENTION_BY_DEVICE_SQL, False),
    (retention.retention_by_country, retention.RETENTION_BY_COUNTRY_SQL, False),
    (retention.retention_curve, retention.RETENTION_CURVE_SQL, False),
    (retention.weekly_cohort_retention, retention.WEEKLY_COHORT_RETENTION_SQL, False),
    (retention.rolling_retention, retention.ROLLING_RETENTION_SQL, False),
    (retention.active_users_daily, retention.ACTIVE_USERS_DAILY_SQL, False),
    (retention.weekly_active_users_by_segment, retention.WEEKLY_ACTIVE_USERS_BY_SEGMENT_SQL, False),
    (payments.settled_payments, payments.SETTLED_PAYMENTS_SQL, False),
    (churn.user_last_activity, churn.USER_LAST_ACTIVITY_SQL, False),
    (churn.churn_flags, churn.CHURN_FLAGS_SQL, True),
    (churn.churn_by_cohort, churn.CHURN_BY_COHORT_SQL, True),
    (churn.churn_by_device, churn.CHURN_BY_DEVICE_SQL, False),
    (churn.churn_by_country, churn.CHURN_BY_COUNTRY_SQL, False),
    (churn.point_in_time_churn, churn.POINT_IN_TIME_CHURN_SQL, False),
    (churn.reactivated_users, churn.REACTIVATED_USERS_SQL, False),
    (churn.cancellation_by_cohort, churn.CANCELLATION_BY_COHORT_SQL, False),
    (churn.subscription_spans, churn.SUBSCRIPTION_SPANS_SQL, False),
    (churn.lifecycle_stage_snapshot, churn.LIFECYCLE_STAGE_SNAPSHOT_SQL, False),
    (funnel.ordered_funnel, funnel.ORDERED_FUNNEL_SQL, False),
    (funnel.funnel_by_segment_month, funnel.FUNNEL_BY_SEGMENT_MONTH_SQL, False),
    (funnel.step_conversion_windows, funnel.STEP_CONVERSION_WINDOWS_SQL, False),
    (funnel.time_to_convert_histogram, funnel.TIME_TO_CONVERT_HISTOGRAM_SQL, False),
    (funnel.cohort_funnel_matrix, funnel.COHORT_FUNNEL_MATRIX_SQL, False),
    (behaviour.sessionize_events, behaviour.SESSIONIZE_EVENTS_SQL, False),
    (behaviour.session_summary, behaviour.SESSION_SUMMARY_SQL, False),
    (behaviour.journey_transitions, behaviour.JOURNEY_TRANSITIONS_SQL, False),
    (behaviour.heavy_users, behaviour.HEAVY_USERS_SQL, True),
    (behaviour.user_activity_summary, behaviour.USER_ACTIVITY_SUMMARY_SQL, False),
    (behaviour.event_volume_daily, behaviour.EVENT_VOLUME_DAILY_SQL, False),
    (revenue.monthly_recurring_revenue, revenue.MONTHLY_RECURRING_REVENUE_SQL, False),
    (revenue.cohort_lifetime_value, revenue.COHORT_LIFETIME_VALUE_SQL, False),
    (revenue.subscription_payment_audit, revenue.SUBSCRIPTION_PAYMENT_AUDIT_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root, sql), ordered=ordered)
