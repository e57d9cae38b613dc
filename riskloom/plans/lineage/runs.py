"""Extract runs and table lineage from logged SQL statements.

Table names are matched by regex, not a SQL parser, so matches in comments and strings are included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.json_values import as_text
from riskloom.functions.times import elapsed_seconds
from riskloom.operators.graphs import compute_shortest_paths
from riskloom.plans.activity.journal import parse_journal_entries

_TABLE_NAME_PATTERN = r"([A-Za-z_][A-Za-z0-9_.]*)"

# SQL keywords that precede input and output table names, respectively.
_READ_KEYWORDS = (r"FROM", r"JOIN")
_WRITE_KEYWORDS = (r"INSERT\s+INTO", r"CREATE\s+(?:OR\s+REPLACE\s+)?TABLE")
_RESERVED_WORDS = ["select", "from", "where"]


def input_tables(sql: Column, skip_subqueries: bool = False) -> Column:
    """Return the sorted table names read by ``sql``, excluding CTEs if ``skip_subqueries``."""
    table_names = F.array_except(
        _extract_names_after(sql, _READ_KEYWORDS), F.lit(_RESERVED_WORDS)
    )
    if skip_subqueries:
        cte_pattern = (
            rf"(?:\bWITH(?:\s+RECURSIVE)?\s|,)\s*{_TABLE_NAME_PATTERN}\s+AS\s*\("
        )
        table_names = F.array_except(table_names, _extract_names(sql, cte_pattern))
    return F.sort_array(table_names)


def output_tables(sql: Column) -> Column:
    return F.sort_array(F.array_distinct(_extract_names_after(sql, _WRITE_KEYWORDS)))


def parse_sql_runs(
    activity_logs: DataFrame, skip_subqueries: bool = False
) -> DataFrame:
    """Return the job, tables and timing of each logged SQL statement, including failed ones."""
    sql = F.col("sql")
    return (
        parse_journal_entries(activity_logs, "sql_executed", ("job", "sql", "status"))
        .withColumn("sql", as_text(sql))
        .filter(sql.isNotNull())
        .select(
            F.col("id").alias("run_id"),
            as_text("job").alias("job_name"),
            as_text("status").alias("status"),
            input_tables(sql, skip_subqueries).alias("input_tables"),
            output_tables(sql).alias("output_tables"),
            F.col("created_at").alias("started_at"),
            F.col("updated_at").alias("event_time"),
            elapsed_seconds("created_at", "updated_at").alias("duration_seconds"),
        )
    )


def build_lineage_edges(runs: DataFrame) -> DataFrame:
    """Return one edge per input/output table pair with its run count and latest run time."""
    return (
        runs.withColumn("input_table", F.explode("input_tables"))
        .withColumn("output_table", F.explode("output_tables"))
        .groupBy("input_table", "output_table")
        .agg(F.count("*").alias("run_count"), F.max("started_at").alias("last_run_at"))
    )


def find_downstream_tables(lineage_edges: DataFrame) -> DataFrame:
    """Return each table's direct and transitive downstream tables with the minimum hop count."""
    edges = lineage_edges.select("input_table", "output_table").toDF("src", "dst")
    return compute_shortest_paths(edges).toDF("source_table", "affected_table", "hops")


def _extract_names_after(sql: Column, keywords: tuple[str, ...]) -> Column:
    return F.concat(
        *[
            _extract_names(sql, rf"{keyword}\s+{_TABLE_NAME_PATTERN}")
            for keyword in keywords
        ]
    )


def _extract_names(sql: Column, pattern: str) -> Column:
    matches = F.regexp_extract_all(sql, F.lit(f"(?i){pattern}"), 1)
    return F.transform(matches, lambda name: F.lower(name))
