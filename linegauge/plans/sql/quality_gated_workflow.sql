SELECT policy, failed_rules,
       CASE WHEN NOT built THEN 0 WHEN policy = 'quarantine' THEN logged - rejected ELSE logged END AS silver_rows,
       if(policy = 'quarantine', rejected, 0) AS quarantined_rows, silver_rows AS fact_rows, built AS gold_built
FROM (
    SELECT *, policy <> 'strict' OR rejected = 0 AS built
    FROM (
        SELECT unnest(['report', 'quarantine', 'strict']) AS policy,
               (SELECT count(*)::INT FROM ${plans/quality_rule_report} WHERE NOT passed) AS failed_rules,
               (SELECT count(*) FROM inspection_logs) AS logged,
               (SELECT count(*) FROM ${plans/quality_quarantine}) AS rejected
    )
)
