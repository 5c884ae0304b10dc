-- Namespaces of every model in the build for pull request 9.
SELECT * FROM (VALUES
    ('stg_sales', 'ci_pr_9_staging'),
    ('stg_users', 'ci_pr_9_staging'),
    ('stg_events', 'ci_pr_9_staging'),
    ('stg_venues', 'ci_pr_9_staging'),
    ('stg_listings', 'ci_pr_9_staging'),
    ('stg_categories', 'ci_pr_9_staging'),
    ('stg_dates', 'ci_pr_9_staging'),
    ('int_sales_enriched', 'ci_pr_9_intermediate'),
    ('int_user_stats', 'ci_pr_9_intermediate'),
    ('dim_users', 'ci_pr_9_marts'),
    ('fct_sales', 'ci_pr_9_marts'),
    ('mart_sales_by_category', 'ci_pr_9_marts'),
    ('mart_top_events', 'ci_pr_9_marts'),
    ('mart_venue_performance', 'ci_pr_9_marts'),
    ('mart_user_segments', 'ci_pr_9_marts'),
    ('users_snapshot', 'snapshots')
) AS t(model, namespace)
