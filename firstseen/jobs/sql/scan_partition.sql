-- Baseline summary rows of 2024-03-15.
SELECT * FROM baseline_summary WHERE pt = '2024-03-15'
