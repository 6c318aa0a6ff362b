SELECT status, count(*) AS records FROM ${judged_records} GROUP BY ALL
