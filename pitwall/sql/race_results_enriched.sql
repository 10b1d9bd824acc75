SELECT * FROM race_results_enriched
