"""Personal-data tags on columns and fields of any depth, and the masks that follow from them.

A tag lives in the metadata of its column or struct field, as part of the table's stored schema.
Arrays and maps are walked through: a tag on a field inside them masks it in every element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgov.functions.masks import mask_sql
from docgov.operators.governance import PII_PATTERNS, TAG_KEY

Path = tuple[str, ...]


def with_tags(schema: T.StructType, tags: Mapping[str, str], key: str = TAG_KEY, above: Path = ()) -> T.StructType:
    """The schema with ``{key: tag}`` on each named field, given as ``column`` or ``column.field``."""
    def tagged(kind: T.DataType, path: Path) -> T.DataType:
        if isinstance(kind, T.StructType):
            return with_tags(kind, tags, key, path)
        if isinstance(kind, T.ArrayType):
            return T.ArrayType(tagged(kind.elementType, path), kind.containsNull)
        if isinstance(kind, T.MapType):
            return T.MapType(kind.keyType, tagged(kind.valueType, path), kind.valueContainsNull)
        return kind

    fields = []
    for f in schema.fields:
        path = (*above, f.name)
        tag = tags.get(".".join(path))
        fields.append(T.StructField(f.name, tagged(f.dataType, path), f.nullable, {**f.metadata, key: tag} if tag else f.metadata))
    return T.StructType(fields)


def tagged_fields(kind: T.DataType, key: str = TAG_KEY, above: Path = ()) -> Iterator[tuple[Path, str]]:
    """Path and tag of every tagged field of a schema."""
    if isinstance(kind, T.StructType):
        for f in kind.fields:
            if key in f.metadata:
                yield (*above, f.name), f.metadata[key]
            yield from tagged_fields(f.dataType, key, (*above, f.name))
    elif isinstance(kind, T.ArrayType):
        yield from tagged_fields(kind.elementType, key, above)
    elif isinstance(kind, T.MapType):
        yield from tagged_fields(kind.valueType, key, above)


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def masked(value: str, kind: T.DataType, tag: str | None = None, key: str = TAG_KEY, depth: int = 0) -> str:
    """SQL of a value masked by its own tag, or by the tags inside it; null structs stay null."""
    if not tag and not any(True for _ in tagged_fields(kind, key)):
        return value
    if isinstance(kind, T.ArrayType):
        return f"transform({value}, x{depth} -> {masked(f'x{depth}', kind.elementType, tag, key, depth + 1)})"
    if isinstance(kind, T.MapType):
        inner = masked(f"x{depth}", kind.valueType, tag, key, depth + 1)
        return f"transform_values({value}, (k{depth}, x{depth}) -> {inner})"
    if tag:
        return f"CAST({mask_sql(tag, value)} AS {kind.simpleString()})"
    parts = [f"'{f.name}', {masked(f'{value}.{quoted(f.name)}', f.dataType, f.metadata.get(key), key, depth)}" for f in kind]
    return f"CASE WHEN {value} IS NOT NULL THEN named_struct({', '.join(parts)}) END"


def masked_columns(schema: T.StructType, key: str = TAG_KEY) -> list[str]:
    """SQL of every column, tagged ones and tagged fields masked; names, order and types are kept."""
    return [f"{masked(quoted(f.name), f.dataType, f.metadata.get(key), key)} AS {quoted(f.name)}" for f in schema]


def leaf_values(df: DataFrame, path: Path) -> Column:
    """All values that a row holds under a path, as an array; a plain column gives its one value."""
    def walk(value: Column, kind: T.DataType, rest: Path) -> Column:
        if isinstance(kind, T.MapType):
            return walk(F.map_values(value), T.ArrayType(kind.valueType), rest)
        if isinstance(kind, T.ArrayType):
            return F.flatten(F.transform(value, lambda x: walk(x, kind.elementType, rest)))
        return walk(value.getField(rest[0]), kind[rest[0]].dataType, rest[1:]) if rest else F.array(value)

    return F.coalesce(walk(F.col(f"`{path[0]}`"), df.schema[path[0]].dataType, path[1:]), F.array())


def text_fields(kind: T.DataType, above: Path = ()) -> Iterator[Path]:
    """Paths of all string values of a schema, those inside structs, arrays and maps included."""
    if isinstance(kind, T.StructType):
        for f in kind.fields:
            yield from text_fields(f.dataType, (*above, f.name))
    elif isinstance(kind, T.ArrayType):
        yield from text_fields(kind.elementType, above)
    elif isinstance(kind, T.MapType):
        yield from text_fields(kind.valueType, above)
    elif isinstance(kind, T.StringType):
        yield above


def matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def classify_fields(df: DataFrame, patterns: Mapping[str, str] = PII_PATTERNS, min_rate: float = 0.5) -> DataFrame:
    """Propose tags for columns and fields of any depth whose non-null values mostly match a pattern.

    One aggregation counts, per field and tag, the matching and the non-null values.
    """
    counts = []
    for path in text_fields(df.schema):
        values = F.filter(leaf_values(df, path), lambda v: v.isNotNull())
        for tag, pattern in patterns.items():
            counts.append(F.struct(F.lit(".".join(path)).alias("column_name"), F.lit(tag).alias("proposed_tag"),
                                   F.sum(F.size(F.filter(values, matches(pattern)))).alias("matches"),
                                   F.sum(F.size(values)).alias("non_null")))
    rate = F.try_divide(F.col("matches").cast("double"), F.col("non_null").cast("double")).alias("match_rate")
    return df.agg(F.array(*counts).alias("c")).select(F.inline("c")).select("column_name", "proposed_tag", rate).where(
        F.col("match_rate") >= min_rate)


def shown_values(view: DataFrame, table_name: str, tags: Mapping[Path, str]) -> DataFrame:
    """``table_name, column_name, tag, shown, row_count``: what readers of a masked view see in tagged columns."""
    def labelled(path: Path, tag: str) -> Column:
        name = F.lit(".".join(path)).alias("column_name")
        return F.transform(leaf_values(view, path), lambda v: F.struct(name, F.lit(tag).alias("tag"), v.cast("string").alias("shown")))

    shown = [labelled(path, tag) for path, tag in tags.items()]
    return (view.select(F.explode(F.concat(*shown)).alias("x")).groupBy("x.column_name", "x.tag", "x.shown")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "tag", "shown", "row_count"))


def store_tags(spark: SparkSession, table: str, tags: Mapping[str, str], path: str | None = None) -> None:
    """Tag columns of a catalog table, or enter the Parquet table at ``path`` under that name with its tags.

    Only the catalog entry changes; files stay as they are.
    """
    if path is None:
        path = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
        schema = spark.table(table).schema
        spark.sql(f"DROP TABLE {table}")
    else:
        schema = spark.read.parquet(path).schema
    spark.catalog.createTable(table, path=path, source="parquet", schema=with_tags(schema, tags))


def publish_masked_views(spark: SparkSession, database: str) -> dict[str, dict[Path, str]]:
    """One view ``<table>_masked`` for every table of a database that has a tag; returns the tags by table."""
    found = {}
    for entry in spark.catalog.listTables(database):
        if entry.isTemporary or entry.tableType == "VIEW":  # a session's own views are listed with every database
            continue
        name = f"{quoted(database)}.{quoted(entry.name)}"
        schema = spark.table(name).schema
        if tags := dict(tagged_fields(schema)):
            spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(entry.name + '_masked')} AS "
                      f"SELECT {', '.join(masked_columns(schema))} FROM {name}")
            found[entry.name] = tags
    return found
