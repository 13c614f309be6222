"""Reports and jobs for farm parcels and land cover, organized by topic.

Each topic's `jobs` module holds the entry points. They take a SparkSession and the input table directory, plus an
`out_dir` if they write files. The other modules contain DataFrame transformations. Each `.sql` file is the DuckDB
reference query for the job of the same name; the tests compare their results.
"""
