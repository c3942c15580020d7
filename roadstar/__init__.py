"""roadstar: a road-traffic star-schema warehouse on Spark.

Raw hourly vehicle counts, an authority-to-region lookup and free-text
weather reports are typed and parsed into five dimensions (regions, roads,
directions, hours, weather) around one fact table, which then feeds
parameterised cross-tab reports.  Everything is a DataFrame function over
Spark's built-in expressions, so Catalyst plans and distributes the work.

Modules:
    schemas          declared source and warehouse schemas
    functions        column expressions for typing and parsing raw text
    sources          readers for the raw inputs (batch)
    operators        reusable DataFrame operators (numbering, neighbours,
                     nearest-in-time match, cross-tab)
    plans            dimensions, facts, reports, data-quality checks and
                     the warehouse refresh
    streaming        incremental ingestion and a streaming fact
    jobs             one function of (spark, source_dir) per named query
    cli              ``python -m roadstar refresh|report``
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming", "jobs", "cli"]
