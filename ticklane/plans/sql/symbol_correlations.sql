FROM <<hourly_correlations>>
