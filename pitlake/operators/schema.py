"""Schema enforcement, evolution and migration."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from pitlake.functions.columns import column

# Lossless type widenings. Spark's Parquet reader applies them on read, so existing files need no rewrite.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class SchemaMismatchError(ValueError):
    """Raised when data is incompatible with the target table's schema."""


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    type_name = source_type.simpleString()
    return type_name == "void" or target_type.simpleString() in (
        type_name,
        *_WIDER_TYPES.get(type_name, ()),
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with null. Reject unknown columns and lossy casts."""
    target_types = {field.name: field.dataType for field in schema.toNullable()}
    errors = []
    for field in df.schema:
        if field.name not in target_types:
            errors.append(f"unknown column {field.name}")
        elif not _is_compatible_type(field.dataType, target_types[field.name]):
            errors.append(
                f"{field.name} is {field.dataType.simpleString()}, not {target_types[field.name].simpleString()}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_cols = {name: column(name) for name in df.columns}
    return df.select(
        *(
            source_cols.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in target_types.items()
        )
    )


def evolved_schema(schema: StructType, incoming: StructType) -> StructType:
    """Return ``schema`` with the new columns from ``incoming`` added and existing types widened where needed."""
    fields = {field.name: field for field in schema}
    for field in incoming:
        existing = fields.get(field.name, field)
        if _is_compatible_type(existing.dataType, field.dataType):
            fields[field.name] = StructField(
                field.name, field.dataType, metadata=existing.metadata
            )
    if len({name.lower() for name in fields}) < len(fields):
        raise SchemaMismatchError(f"columns differ only in case: {', '.join(fields)}")
    return StructType(list(fields.values()))


def migrate_columns(
    df: DataFrame, renames: Mapping[str, str], drops: Iterable[str]
) -> DataFrame:
    """Rename and drop columns. Steps that were already applied are skipped, so the migration is idempotent."""
    pruned_df = df.drop(*drops)
    for old, new in renames.items():
        if (old in pruned_df.columns) == (new in pruned_df.columns):
            raise SchemaMismatchError(
                f"cannot rename {old} to {new}: exactly one of them must exist"
            )
    return pruned_df.withColumnsRenamed(dict(renames))
