SELECT input_table, output_table, count(*) AS run_count, max(started_at) AS last_run_at
FROM {{sql_runs}}, unnest(input_tables) inputs(input_table),
    unnest(output_tables) outputs(output_table)
GROUP BY ALL
