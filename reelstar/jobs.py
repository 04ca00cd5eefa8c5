"""Registry of jobs that can be run by name.

Each job takes a SparkSession, an input location and any options, and returns a DataFrame.
"""

from __future__ import annotations

from reelstar.learning import genre_model, rating_model, runtime_model, similar
from reelstar.plans import (
    bronze,
    checks,
    code_lists,
    dates,
    export,
    gold,
    incremental,
    lineage,
    profiles,
    refresh,
    serving,
    silver,
    star_update,
    warehouse,
    weekly_ratings,
)
from reelstar.reports import credits, network, people, ratings, regions, series, titles
from reelstar.streaming import bronze_lines, rating_readings, title_history

_JOBS = (
    refresh.full_refresh,
    refresh.resume_refresh,
    refresh.full_refresh_resume,
    star_update.incremental_refresh,
    star_update.rebuild_table,
    profiles.source_profile,
    profiles.profile_row_counts,
    profiles.profile_quality_flags,
    profiles.profile_distinct_approx,
    profiles.profile_primary_keys,
    profiles.profile_list_columns,
    profiles.profile_top_list_values,
    profiles.profile_numeric_columns,
    profiles.profile_example_values,
    profiles.profile_correlations,
    profiles.profile_sample,
    profiles.profile_joins,
    code_lists.extract_language_codes,
    code_lists.extract_region_codes,
    bronze.ingest_snapshot,
    bronze.ingest_code_lists,
    bronze.bronze_ingest_refresh,
    silver.silver_name_basics,
    silver.silver_title_basics,
    silver.silver_title_akas,
    silver.silver_title_crew,
    silver.silver_title_episode,
    silver.silver_title_principals,
    silver.silver_title_ratings,
    silver.silver_reject_log,
    gold.gold_fixed_dimensions,
    gold.gold_dim_name,
    gold.gold_dim_title,
    gold.gold_bridge_title_genre,
    gold.gold_bridge_profession,
    gold.gold_bridge_title_crew,
    gold.gold_bridge_akas,
    gold.gold_dim_principals,
    gold.gold_fact_title_ratings,
    gold.gold_fact_episodes,
    dates.date_dimension,
    dates.fiscal_holiday_calendar,
    incremental.title_history_merge,
    incremental.name_upsert,
    incremental.credit_upsert,
    incremental.genre_profession_merge,
    incremental.ratings_as_of_version,
    incremental.title_change_report,
    lineage.gold_row_lineage,
    weekly_ratings.rating_weekly_snapshot,
    checks.check_row_bounds,
    checks.check_row_conservation,
    checks.check_lookup_orphans,
    checks.check_known_for_titles,
    checks.dropped_row_report,
    checks.check_sentinel_rates,
    checks.check_code_match,
    checks.check_code_case,
    checks.check_column_limits,
    checks.crew_list_outliers,
    checks.value_distributions,
    export.gold_export,
    warehouse.warehouse_load,
    warehouse.warehouse_validation,
    warehouse.warehouse_cluster_tables,
    serving.serving_views,
    serving.register_lake,
    bronze_lines.stream_bronze_refresh,
    title_history.stream_title_history,
    rating_readings.stream_latest_ratings,
    rating_readings.stream_genre_daily_ratings,
    ratings.top_rated_movies,
    ratings.top_rated_by_year_genre,
    ratings.rating_summary,
    ratings.rating_trend,
    ratings.genre_ratings,
    titles.title_genres,
    titles.titles_by_genre,
    titles.titles_by_year,
    titles.top_genres,
    titles.runtime_trend,
    titles.runtime_distribution,
    titles.title_audiences,
    titles.adult_breakdown,
    titles.title_overview,
    titles.title_overview_after_merge,
    titles.title_quantiles_approx,
    series.episodes_per_season,
    series.season_distribution,
    series.series_rating_correlation,
    series.series_season_ratings,
    regions.title_regions_languages,
    regions.regional_releases,
    regions.language_coverage,
    credits.title_crew_listing,
    credits.title_categories_jobs,
    credits.title_characters,
    credits.crew_diversity,
    credits.genre_year_people_approx,
    people.person_professions,
    people.multi_profession_people,
    people.crew_popularity,
    people.prolific_people,
    people.top_directors_by_genre,
    people.director_actor_pairs,
    network.collaboration_components,
    network.collaboration_distance,
    network.person_influence,
    rating_model.rating_prediction,
    runtime_model.runtime_imputation,
    genre_model.genre_prediction,
    similar.similar_titles,
)

JOBS = {job.__name__: job for job in _JOBS}
