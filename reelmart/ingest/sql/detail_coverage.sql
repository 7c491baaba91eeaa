-- Each run's videos by what became of their detail request.
SELECT run_id, count(*) AS found, count(*) FILTER (has_details) AS with_details,
       count(*) FILTER (is_answered AND NOT has_details) AS defaulted,
       count(*) FILTER (NOT is_answered AND NOT has_details) AS unanswered,
       100 * count(*) FILTER (has_details) / count(*) AS coverage_percent
FROM ${found_in_runs}
GROUP BY run_id
