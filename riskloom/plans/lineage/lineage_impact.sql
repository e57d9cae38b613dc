WITH RECURSIVE links AS MATERIALIZED {{sql_lineage_edges}},
reached(source_table, affected_table, hops) USING KEY (source_table, affected_table) AS (
    SELECT input_table, output_table, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.source_table, l.output_table, r.hops + 1
    FROM reached r JOIN links l ON l.input_table = r.affected_table
    ANTI JOIN recurring.reached known
        ON known.source_table = r.source_table AND known.affected_table = l.output_table
)
SELECT * FROM reached WHERE source_table <> affected_table
