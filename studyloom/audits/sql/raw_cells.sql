-- Every value of the six raw tables as text. One extra row per table, which is not "delivered",
-- keeps the columns of an empty table in view.
SELECT 'raw_accounts' AS table_name, *
FROM (
    SELECT true AS delivered, COLUMNS(*)::TEXT FROM raw_accounts
    UNION ALL BY NAME SELECT false AS delivered
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (delivered))))
UNION ALL
SELECT 'raw_profiles' AS table_name, *
FROM (
    SELECT true AS delivered, COLUMNS(*)::TEXT FROM raw_profiles
    UNION ALL BY NAME SELECT false AS delivered
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (delivered))))
UNION ALL
SELECT 'raw_applications' AS table_name, *
FROM (
    SELECT true AS delivered, COLUMNS(*)::TEXT FROM raw_applications
    UNION ALL BY NAME SELECT false AS delivered
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (delivered))))
UNION ALL
SELECT 'raw_cohorts' AS table_name, *
FROM (
    SELECT true AS delivered, COLUMNS(*)::TEXT FROM raw_cohorts
    UNION ALL BY NAME SELECT false AS delivered
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (delivered))))
UNION ALL
SELECT 'raw_opportunities' AS table_name, *
FROM (
    SELECT true AS delivered, COLUMNS(*)::TEXT FROM raw_opportunities
    UNION ALL BY NAME SELECT false AS delivered
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (delivered))))
UNION ALL
SELECT 'raw_campaigns' AS table_name, *
FROM (
    SELECT true AS delivered, COLUMNS(*)::TEXT FROM raw_campaigns
    UNION ALL BY NAME SELECT false AS delivered
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (delivered))))
