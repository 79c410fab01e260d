"""Registry of jobs that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright.plans import (
    checks,
    deduplication,
    filling,
    learned,
    loading,
    maintenance,
    order_book,
    order_cleaning,
    order_quality,
    parsing,
    product_master,
    salary_analytics,
    sales,
    seeding,
    sheets,
    staff_reports,
)
from tablewright.streaming import orders, quality, staff

_JOBS = (
    order_cleaning.order_details,
    order_cleaning.clean_orders_report,
    order_cleaning.clean_orders,
    order_cleaning.incomplete_orders,
    order_cleaning.cleaning_summary,
    order_cleaning.missing_report,
    order_cleaning.fill_log,
    order_cleaning.preview_cleaning_result,
    order_quality.missing_by_month,
    order_quality.describe_clean_orders,
    order_quality.fill_effect_on_revenue,
    order_quality.approx_distinct_profile,
    order_quality.approx_fill_median,
    sheets.clean_sheets,
    sheets.clean_sheets_report,
    sheets.export_clean_sheets_csv,
    sheets.drop_empty_rows_and_columns,
    sheets.column_profile,
    parsing.normalize_text,
    parsing.coerce_ids,
    parsing.parse_mixed_dates,
    parsing.ambiguous_dates,
    parsing.guess_free_form_dates,
    parsing.parse_number_words,
    parsing.clean_numbers,
    parsing.lossy_numbers,
    parsing.cleaning_loss_report,
    filling.fill_dates_latest,
    filling.fill_median,
    filling.fill_text,
    filling.fill_price_by_category,
    filling.fill_dates_forward,
    filling.price_outlier_clipping,
    staff_reports.all_employees,
    staff_reports.company_salary_stats,
    staff_reports.department_headcount,
    staff_reports.department_salary_stats,
    staff_reports.department_payroll,
    staff_reports.tenure_tiers,
    staff_reports.gold_tier_employees,
    staff_reports.tier_mean_salary,
    staff_reports.company_salary_ranking,
    staff_reports.department_salary_ranking,
    staff_reports.department_leaders,
    staff_reports.department_top_three,
    staff_reports.above_company_mean,
    staff_reports.above_department_mean_by_id,
    staff_reports.above_department_mean_by_name,
    staff_reports.gap_to_department_mean,
    staff_reports.sql_report_run,
    salary_analytics.employee_frame,
    salary_analytics.describe_employees,
    salary_analytics.headcount_by_department_name,
    salary_analytics.company_top_earners,
    salary_analytics.top_earners_by_department_name,
    salary_analytics.deviation_from_department_mean,
    salary_analytics.approx_salary_quartiles,
    salary_analytics.salary_analytics_run,
    checks.check_required_values,
    checks.check_value_rules,
    checks.check_type_bounds,
    checks.check_unique,
    checks.check_email_case_clashes,
    checks.check_foreign_keys,
    loading.load_database,
    loading.assign_keys,
    loading.apply_defaults,
    loading.load_employee_intake,
    loading.load_intake_batches,
    loading.load_order_feed,
    seeding.seed_empty_database,
    maintenance.cascade_delete_departments,
    maintenance.cascade_delete_orders,
    maintenance.refresh_clean_orders,
    deduplication.dedupe_orders,
    deduplication.merge_repeated_customers,
    deduplication.customer_identity_clusters,
    deduplication.product_variants,
    product_master.build_product_master,
    order_book.consolidate_order_book,
    sales.monthly_category_revenue,
    sales.top_products_per_month,
    sales.customer_loyalty_ranking,
    sales.high_quantity_orders,
    sales.approx_frequent_values,
    learned.learned_category_fill,
    learned.learned_salary_fill,
    learned.learned_customer_matching,
    orders.stream_clean_orders,
    orders.stream_upsert_orders,
    orders.stream_daily_order_totals,
    quality.stream_missing_report,
    quality.stream_intake_violations,
    staff.stream_department_payroll,
    staff.stream_top_earners,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
