SELECT 'COVID-19' AS name, CAST(NULL AS VARCHAR) AS description
