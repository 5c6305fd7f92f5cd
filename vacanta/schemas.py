"""Explicit posting schemas, which prevent schema drift between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by the named nullable ``fields``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Output schema of every collector. Timestamps are unparsed strings in the source's format.
RAW_POSTING = build_schema(
    source=STRING,
    external_id=STRING,
    title=STRING,
    company=STRING,
    location=STRING,
    country=STRING,
    salary_from=DOUBLE,
    salary_to=DOUBLE,
    salary_currency=STRING,
    remote_type=STRING,
    seniority=STRING,
    skills=STRING_ARRAY,
    description=STRING,
    url=STRING,
    published_at=STRING,
    collected_at=STRING,
)

# Columns of a cleaned posting that are loaded into the warehouse.
JOB = build_schema(
    external_id=STRING,
    fingerprint=STRING,
    source=STRING,
    title=STRING,
    company=STRING,
    location=STRING,
    country=STRING,
    salary_from=DOUBLE,
    salary_to=DOUBLE,
    salary_currency=STRING,
    salary_usd_from=DOUBLE,
    salary_usd_to=DOUBLE,
    salary_usd_mid=DOUBLE,
    remote_type=STRING,
    seniority=STRING,
    role_category=STRING,
    skills=STRING_ARRAY,
    url=STRING,
    published_at=TIMESTAMP,
    collected_at=TIMESTAMP,
)

# A record's position in its source, used as a sort key to restore collection order.
POSITION = build_schema(feed=STRING, sequence=LONG, page=INT, item=INT)

RAW_COLUMNS = tuple(RAW_POSTING.names)
JOB_COLUMNS = tuple(JOB.names)
REQUIRED_RAW_COLUMNS = ("external_id", "source")
REQUIRED_JOB_COLUMNS = ("external_id", "fingerprint", "source")
STATED_SALARY_COLUMNS = ("salary_from", "salary_to", "salary_currency")
USD_SALARY_COLUMNS = ("salary_usd_from", "salary_usd_to", "salary_usd_mid")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with null."""
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in existing_columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


def conform_keeping_extras(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``conform_to_schema``, but keep extra columns after those in ``schema``."""
    extra_fields = StructType(
        [field for field in df.schema if field.name not in schema.names]
    )
    return conform_to_schema(df, build_schema(schema, extra_fields))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from the plan."""
    return conform_to_schema(spark.range(0).drop("id").limit(0), schema)
