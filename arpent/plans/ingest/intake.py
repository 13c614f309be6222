"""Split a raw layer into accepted and quarantined rows, and publish both in a single write.

Accepted rows go to `part=table`, partitioned by commune hash prefix and sorted by commune within each file, so reading
one commune prunes the other partitions and skips most row groups. Rejected rows go to `part=quarantine`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, isnull, left, lit, md5, when

from arpent.operators.geometry import flag_invalid_geometries
from arpent.operators.selection import filter_equal
from arpent.plans.vocabulary import LayerColumns
from arpent.sources.tables import write_table

OUTCOME_ACCEPTED = "accepted"

# Number of hex digits in the bucket key: 1 gives 16 partitions, 3 gives 4,096.
BUCKET_DIGITS = 1


def ingest_layer(
    layer: DataFrame,
    columns: LayerColumns,
    path: str,
    bucket_digits: int = BUCKET_DIGITS,
) -> DataFrame:
    """Write each row once, unchanged apart from an added `outcome`, overwriting any previous load; return the rows."""
    outcome = (
        when(isnull("geom"), "no_geometry")
        .when(isnotnull("reason"), "unreadable_geometry")
        .when(isnull("nom_officiel"), "no_commune")
        .when(isnull(columns.codes["k"]), "no_code")
        .otherwise(OUTCOME_ACCEPTED)
    )
    sort_keys = ["bucket", "nom_officiel", columns.id]
    bucketed = layer.withColumn(
        "bucket", left(_commune_hash(col("nom_officiel")), lit(1 + bucket_digits))
    )
    validated = (
        flag_invalid_geometries(bucketed.repartitionByRange(*sort_keys))
        .withColumn("outcome", outcome)
        .drop("reason")
    )

    is_accepted = col("outcome") == OUTCOME_ACCEPTED
    partition_columns = {
        "part": when(is_accepted, "table").otherwise("quarantine"),
        "bucket": when(is_accepted, col("bucket")).otherwise("all"),
    }
    return write_table(
        validated.withColumns(partition_columns).sortWithinPartitions(
            "part", *sort_keys
        ),
        path,
        list(partition_columns),
    )


def read_commune(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the accepted rows of one commune, scanning only its partition."""
    partition_filter = (col("part") == "table") & _commune_hash(lit(name)).startswith(
        col("bucket")
    )
    df = (
        spark.read.parquet(path)
        .filter(partition_filter)
        .drop("outcome", "part", "bucket")
    )
    return filter_equal(df, "nom_officiel", name)


def _commune_hash(name: Column) -> Column:
    """Hash a commune name, adding a letter prefix so partition values are never inferred as numeric."""
    return concat(lit("h"), md5(name))
