"""Reader for the manually maintained tariff file: JSON Lines with one plan per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.text import parse_json_strict, strip
from billwright.sources.schemas import INPUT_SCHEMAS


def read_tariff_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-blank line into the plan fields, the raw ``line`` and a ``line_error``.

    ``line_error`` is null for lines that parse against the declared schema.
    """
    schema = f"{INPUT_SCHEMAS['billing_plans']}, unreadable STRING"
    plan = F.from_json("line", schema, {"columnNameOfCorruptRecord": "unreadable"})
    is_object = f"startswith(schema_of_variant({parse_json_strict('line')}), 'OBJECT')"
    line_error = f"""
        CASE WHEN {is_object} IS NOT TRUE THEN 'not a complete JSON object'
             WHEN plan.unreadable IS NOT NULL THEN 'a field has the wrong type' END
    """
    return (
        spark.read.text(path)
        .toDF("line")
        .filter(f"{strip('line')} != ''")
        .withColumn("plan", plan)
        .select("plan.*", "line", *aliased_columns(line_error=line_error))
        .drop("unreadable")
    )
