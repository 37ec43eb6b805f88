"""Registry of jobs by name, used by the CLI and schedulers."""

from shopgrade.models.advertising import (
    budget_reallocation,
    media_mix_model,
    mer_confidence_intervals,
    spend_elasticity,
)
from shopgrade.models.forecast import revenue_forecast
from shopgrade.models.learned_weights import learned_metric_weights
from shopgrade.models.peers import client_peer_groups
from shopgrade.models.repeat_purchase import repeat_purchase_model
from shopgrade.models.score_drop import score_drop_warning
from shopgrade.models.season import market_season_index
from shopgrade.plans.feeds.from_orders import (
    orders_to_cohort_monthly,
    orders_to_revenue_daily,
    shopper_identity_groups,
)
from shopgrade.plans.feeds.merges import current_orders_merge, revenue_daily_merge
from shopgrade.plans.feeds.quality import (
    fact_quality_report,
    fact_reconciliation,
    feed_gaps,
)
from shopgrade.plans.history.as_known import revenue_scores_as_known
from shopgrade.plans.history.backfill import (
    daily_marketing_scores,
    month_end_score_backfill,
)
from shopgrade.plans.history.drilldown import dimension_drilldown_scores
from shopgrade.plans.history.explanations import (
    grade_distribution,
    score_change_attribution,
    score_drivers,
)
from shopgrade.plans.history.refresh import score_refresh_upsert
from shopgrade.plans.history.standings import client_leaderboard, score_decline_streaks
from shopgrade.plans.history.what_if import config_what_if
from shopgrade.plans.reports.cohorts import (
    cohort_payback,
    cohort_triangle_projection,
    cohort_value_curves,
    repeat_order_funnel,
)
from shopgrade.plans.reports.marketing import (
    channel_adstock,
    peer_benchmarks,
    rolling_marketing_kpis,
)
from shopgrade.plans.reports.revenue import (
    contribution_margin,
    daily_to_date_revenue,
    revenue_anomaly_days,
    revenue_change_decomposition,
    revenue_cube,
)
from shopgrade.plans.reports.sketches import (
    approx_band_calibration,
    approx_distinct_purchasers,
    approx_order_value_quantiles,
)
from shopgrade.plans.reports.subscribers import subscriber_churn
from shopgrade.plans.scorecards.answers import request_answers
from shopgrade.plans.scorecards.audits import (
    data_availability,
    missing_weight_audit,
    ungraded_metrics,
    vanished_metrics,
    window_coverage,
)
from shopgrade.plans.scorecards.batch import (
    cohort_scorecard,
    marketing_scorecard,
    recent_cohort_matrix,
    revenue_scorecard,
    scorecard_batch,
)
from shopgrade.plans.scorecards.filtered import (
    filtered_channel_daily,
    filtered_marketing_daily,
    filtered_marketing_scorecard,
    filtered_revenue_daily,
    filtered_revenue_scorecard,
    marketing_no_data,
)
from shopgrade.plans.scorecards.publication import results_publish
from shopgrade.plans.scorecards.stages import (
    channel_spend_mix,
    cohort_period_metrics,
    fit_marketing_metric_weights,
    fit_revenue_metric_weights,
    fit_segment_weights,
    marketing_blended_grades,
    marketing_daily_with_traffic,
    marketing_period_metrics,
    revenue_period_metrics,
)
from shopgrade.plans.sheets.configuration import config_bands_load, config_weights_load
from shopgrade.plans.sheets.requests import (
    comparison_calendar,
    request_routing,
    run_calendar,
)
from shopgrade.plans.sheets.spend import (
    clean_numeric_text,
    parse_sheet_dates,
    spend_sheet_upsert,
)
from shopgrade.streaming.customers import stream_cohort_summary, stream_shopper_state
from shopgrade.streaming.freshness import stream_feed_freshness
from shopgrade.streaming.marketing import (
    stream_channel_mix_alerts,
    stream_marketing_traffic,
)
from shopgrade.streaming.requests import stream_request_scoring
from shopgrade.streaming.revenue import stream_month_grades, stream_revenue_daily

JOBS = {
    job.__name__: job
    for job in (
        scorecard_batch,
        revenue_scorecard,
        marketing_scorecard,
        cohort_scorecard,
        recent_cohort_matrix,
        request_answers,
        results_publish,
        data_availability,
        missing_weight_audit,
        vanished_metrics,
        ungraded_metrics,
        window_coverage,
        filtered_revenue_scorecard,
        filtered_marketing_scorecard,
        filtered_revenue_daily,
        filtered_marketing_daily,
        filtered_channel_daily,
        marketing_no_data,
        marketing_daily_with_traffic,
        revenue_period_metrics,
        marketing_period_metrics,
        marketing_blended_grades,
        channel_spend_mix,
        cohort_period_metrics,
        fit_segment_weights,
        fit_revenue_metric_weights,
        fit_marketing_metric_weights,
        config_weights_load,
        config_bands_load,
        request_routing,
        comparison_calendar,
        run_calendar,
        clean_numeric_text,
        parse_sheet_dates,
        spend_sheet_upsert,
        orders_to_revenue_daily,
        orders_to_cohort_monthly,
        shopper_identity_groups,
        revenue_daily_merge,
        current_orders_merge,
        fact_quality_report,
        fact_reconciliation,
        feed_gaps,
        revenue_scores_as_known,
        month_end_score_backfill,
        daily_marketing_scores,
        dimension_drilldown_scores,
        score_drivers,
        score_change_attribution,
        grade_distribution,
        score_refresh_upsert,
        client_leaderboard,
        score_decline_streaks,
        config_what_if,
        cohort_value_curves,
        cohort_triangle_projection,
        cohort_payback,
        repeat_order_funnel,
        subscriber_churn,
        rolling_marketing_kpis,
        peer_benchmarks,
        channel_adstock,
        daily_to_date_revenue,
        revenue_cube,
        revenue_change_decomposition,
        contribution_margin,
        revenue_anomaly_days,
        approx_distinct_purchasers,
        approx_order_value_quantiles,
        approx_band_calibration,
        stream_cohort_summary,
        stream_shopper_state,
        stream_feed_freshness,
        stream_marketing_traffic,
        stream_channel_mix_alerts,
        stream_request_scoring,
        stream_revenue_daily,
        stream_month_grades,
        mer_confidence_intervals,
        spend_elasticity,
        media_mix_model,
        budget_reallocation,
        revenue_forecast,
        learned_metric_weights,
        client_peer_groups,
        repeat_purchase_model,
        score_drop_warning,
        market_season_index,
    )
}
