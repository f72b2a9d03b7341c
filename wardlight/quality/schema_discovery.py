"""Discovers which fields the landed documents have, at any depth, and where their types conflict."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from wardlight.functions.dates import utc_date
from wardlight.plans.scratch import materialize

# The JSON type of each kind of value that Python's parser gives.
_JSON_TYPES = {
    "dict": "object",
    "list": "array",
    "str": "string",
    "int": "number",
    "float": "number",
    "bool": "boolean",
    "NoneType": "null",
}

# A field's type, by the kinds of value other than null that it holds. Any other mix is a conflict, and so text.
_FIELD_TYPES = {
    "dict": "struct",
    "list": "array",
    "int": "bigint",
    "float": "double",
    "float,int": "double",
    "bool": "boolean",
}
_SAVED_FIELDS_SCHEMA = "steps array<string>, data_type string"


def _count_values(line_log: DataFrame) -> DataFrame:
    """The `occurrences` of each `kind` of value at each list of `steps`; a null step enters a list.

    No built-in function follows JSON to an unknown depth, so tasks walk it in Python. Each batch of lines
    is tallied where it is read and gives one row per path and day, not one per value. The helpers are
    nested so that they travel with the task, and executors need not have this package.
    """

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def whole_number(digits: str) -> int | float:
        return int(digits) if len(digits) < 19 else float(digits)

    def values_of(text: str, parser: json.JSONDecoder) -> list[tuple[tuple, type]]:
        try:
            document = parser.decode(text)
        except (ValueError, RecursionError):
            return []
        found = []
        pending = [((), document)] if isinstance(document, dict) else []
        while pending:
            path, holder = pending.pop()
            for key, value in (
                holder.items()
                if isinstance(holder, dict)
                else ((None, item) for item in holder)
            ):
                steps = (*path, key)
                found.append((steps, type(value)))
                if isinstance(value, (dict, list)):
                    pending.append((steps, value))
        return found

    def encodable(steps: tuple) -> list[str | None]:
        return [key and key.encode("utf-8", "replace").decode("utf-8") for key in steps]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = json.JSONDecoder(parse_constant=refuse, parse_int=whole_number)
        for batch in batches:
            by_day = defaultdict(Counter)
            for text, day in zip(
                batch["json_text"].to_pylist(), batch["day"].to_pylist()
            ):
                by_day[day].update(values_of(text, parser))
            for day, counts in by_day.items():
                columns = {
                    "steps": pa.array(
                        [encodable(steps) for steps, _ in counts], pa.list_(pa.string())
                    ),
                    "kind": pa.array(
                        [kind.__name__ for _, kind in counts], pa.string()
                    ),
                    "occurrences": pa.array(list(counts.values()), pa.int64()),
                    "first_seen": pa.repeat(day, len(counts)),
                }
                yield pa.record_batch(columns)

    lines = line_log.select("json_text", utc_date("arrived_at").alias("day"))
    return lines.mapInArrow(
        tally, "steps array<string>, kind string, occurrences bigint, first_seen date"
    )


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
    )


def _infer_field_types(counts: DataFrame) -> DataFrame:
    """The `data_type` at each list of `steps`. A field with conflicting types, or with no content at all, is text."""
    kinds = F.array_join(
        F.sort_array(F.array_remove(F.collect_set("kind"), "NoneType")), ","
    )
    types = F.create_map(
        *(F.lit(word) for entry in _FIELD_TYPES.items() for word in entry)
    )
    return counts.groupBy("steps").agg(
        F.coalesce(F.try_element_at(types, kinds), F.lit("string")).alias("data_type")
    )


def infer_bundle_schema(
    line_log: DataFrame, schema_folder: str | None = None
) -> DataFrame:
    """Count the values of every `path` and `json_type` in all lines that are whole JSON objects.

    A path is `conflicting` if it has two types other than null. With `schema_folder`, the schema that follows from
    the same pass is saved in that new folder. It is a table of fields, so it may be of any size.
    """
    counts = _summed(_count_values(line_log), "steps", "kind")
    if schema_folder:
        counts = materialize(counts, "json_paths")
        _infer_field_types(counts).write.parquet(schema_folder)
    marks = F.transform(
        "steps", lambda step: F.coalesce(F.concat(F.lit("."), step), F.lit("[]"))
    )
    named = counts.withColumns(
        {
            "path": F.substr(F.array_join(marks, ""), F.lit(2)),
            "json_type": F.col("kind"),
        }
    )
    paths = _summed(named.replace(_JSON_TYPES, subset="json_type"), "path", "json_type")
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("path")
    )
    return paths.withColumn("conflicting", type_count > 1)


def load_schema(spark: SparkSession, schema_folder: str) -> StructType:
    """The schema that `infer_bundle_schema` saved, for the landing readers. Text hides the fields below it."""
    children = defaultdict(dict)
    atomic = cache(DataType.fromDDL)
    for steps, name in (
        spark.read.schema(_SAVED_FIELDS_SCHEMA).parquet(schema_folder).toLocalIterator()
    ):
        children[tuple(steps[:-1])][steps[-1]] = name

    def record(path: tuple) -> StructType:
        return StructType(
            [StructField(key, data_type(path, key)) for key in sorted(children[path])]
        )

    def data_type(holder: tuple, key: str | None) -> DataType:
        path = (*holder, key)
        name = children[holder].get(key, "string")
        if name == "struct":
            return record(path) if children[path] else StringType()
        return ArrayType(data_type(path, None)) if name == "array" else atomic(name)

    return record(())
