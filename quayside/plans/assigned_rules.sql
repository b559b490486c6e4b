-- Every job's rules 1 to 9, once per assignment row, with the rule's message stem.
SELECT j.job_id, j.job_name, r.rule_id,
       ['CountValidation', 'BalanceAmountValidation', 'ThresholdValidation', 'FileNameValidation',
        'File Size Validation', 'FileArrival_Validation', 'Missing_FileCheck_Validation',
        'CountValidation Post File Processing', 'BalanceAmountValidation'][r.rule_id] AS rule_name
FROM etl_jobs j JOIN job_rules r ON j.job_id = r.job_id
WHERE r.rule_id BETWEEN 1 AND 9
