"""Star schema reporting mart: a narrow encounter fact table and five dimensions with numeric surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.plans.joins import lookup_join
from wardlight.plans.ordering import ascending, number_rows
from wardlight.plans.scratch import materialize
from wardlight.schema import PLACE_COLUMNS, VISIT_KEY

# Natural key columns of each dimension.
DIMENSIONS = {
    "patient": ("patient_id",),
    "doctor": ("doctor_name",),
    "diagnosis": ("diagnosis",),
    "service": ("service",),
    "place": PLACE_COLUMNS,
}

# Maps each foreign key to its dimension and source encounter columns. Service keys are positioned after these.
_FOREIGN_KEYS = {
    "patient_key": ("patient", "patient_id"),
    "doctor_key": ("doctor", "doctor_name"),
    "requester_key": ("doctor", "requester"),
    "diagnosis_key": ("diagnosis", "diagnosis"),
    "place_key": ("place", *PLACE_COLUMNS),
}
_NATURAL_KEY_PARTS = ("first", "second", "third")
_MEMBER_COLUMNS = ("dimension", *_NATURAL_KEY_PARTS)
_MAX_BROADCAST_MEMBERS = 20_000


def _build_dimension_ref(dimension: str, *values: Column) -> Column:
    padded = [
        *values,
        *[F.lit(None).cast("string")] * (len(_NATURAL_KEY_PARTS) - len(values)),
    ]
    return F.struct(
        F.lit(dimension).alias("dimension"),
        *(value.alias(part) for value, part in zip(padded, _NATURAL_KEY_PARTS)),
    )


def _prepare_facts(encounters: DataFrame) -> DataFrame:
    """Select the columns the mart needs, add a unique `fact` id, and materialize the result."""
    columns = dict.fromkeys(
        column
        for _, *source_columns in _FOREIGN_KEYS.values()
        for column in source_columns
    )
    projected = encounters.select(*VISIT_KEY, ingest_date(), *columns, "services")
    return materialize(
        projected.withColumn("fact", F.monotonically_increasing_id()), "facts"
    )


def _explode_dimension_refs(facts: DataFrame) -> DataFrame:
    """Return one row per `fact` and dimension reference, with its `position` among the fact's foreign keys."""
    scalar_refs = F.array(
        *(
            _build_dimension_ref(dimension, *map(F.col, source_columns))
            for dimension, *source_columns in _FOREIGN_KEYS.values()
        )
    )
    service_refs = F.transform(
        F.coalesce("services", F.array()),
        lambda name: _build_dimension_ref("service", name),
    )
    exploded = facts.select(
        "*",
        F.posexplode(F.concat(scalar_refs, service_refs)).alias("position", "member"),
    )
    return exploded.select("fact", "ingest_date", "position", "member.*")


def _assign_surrogate_keys(dimension_refs: DataFrame) -> DataFrame:
    """Assign each member a surrogate `key`, from 1 per dimension, ordered by first-seen date and then natural key."""
    valid_refs = dimension_refs.filter(
        F.isnotnull("first") | (F.col("dimension") == "place")
    )
    member_stats = valid_refs.groupBy(*_MEMBER_COLUMNS).agg(
        F.min("ingest_date").alias("first_seen"), F.count("*").alias("uses")
    )
    numbered = number_rows(
        materialize(member_stats, "seen"),
        ascending(["dimension", "first_seen", *_NATURAL_KEY_PARTS]),
        "number",
    )
    # Safe to broadcast: there is one row per dimension.
    dimension_offsets = F.broadcast(
        numbered.groupBy("dimension").agg(F.min("number").alias("start"))
    )
    key = (F.col("number") - F.col("start") + 1).alias("key")
    return materialize(
        numbered.join(dimension_offsets, "dimension").select(
            *_MEMBER_COLUMNS, "first_seen", "uses", key
        ),
        "members",
    )


def _lookup_fact_keys(dimension_refs: DataFrame, members: DataFrame) -> DataFrame:
    """Look up each fact's surrogate `keys`, ordered by position.

    The most frequent members are resolved with a broadcast join. Only the remaining natural keys are shuffled, and
    none of them is frequent enough to cause skew.
    """
    # Safe to broadcast: the row count is capped.
    top_members = (
        members.orderBy(F.desc("uses"))
        .limit(_MAX_BROADCAST_MEMBERS)
        .select(*_MEMBER_COLUMNS, "key")
    )
    broadcast_members = F.broadcast(materialize(top_members, "common_members"))
    rare_refs = lookup_join(
        lookup_join(dimension_refs, broadcast_members, _MEMBER_COLUMNS, "left_anti"),
        members.select(*_MEMBER_COLUMNS, "key"),
        _MEMBER_COLUMNS,
        "left",
    )
    resolved_refs = (
        lookup_join(dimension_refs, broadcast_members, _MEMBER_COLUMNS)
        .unionByName(rare_refs)
        .select("fact", "position", "key")
    )
    ordered_keys = F.sort_array(
        F.collect_list(F.struct("position", F.zeroifnull("key").alias("key")))
    )["key"]
    return (
        resolved_refs.repartition("fact")
        .groupBy("fact")
        .agg(ordered_keys.alias("keys"))
    )


def build_star_schema(encounters: DataFrame, folder: str) -> DataFrame:
    """Write the tables `dim_NAME` and `fact_encounter` into a new `folder`, and return a scan of the fact table.

    Surrogate keys are assigned in order of first appearance, so they are stable when rebuilding with later days.
    Key 0 represents null, except that every place gets a dimension row even if its columns are null. Facts are
    partitioned by month. All foreign keys are resolved together to avoid shuffling the facts once per dimension.
    """
    staged_facts = _prepare_facts(encounters)
    dimension_refs = _explode_dimension_refs(staged_facts)
    members = _assign_surrogate_keys(dimension_refs)
    for dimension, columns in DIMENSIONS.items():
        dimension_table = members.filter(F.col("dimension") == dimension).select(
            "key", *_NATURAL_KEY_PARTS[: len(columns)], "first_seen"
        )
        dimension_table.toDF(f"{dimension}_key", *columns, "first_seen").write.parquet(
            f"{folder}/dim_{dimension}"
        )

    visits = staged_facts.select(
        "fact", *VISIT_KEY, "ingest_date", F.isnotnull("services").alias("has_list")
    )
    visits_with_keys = visits.join(_lookup_fact_keys(dimension_refs, members), "fact")
    facts = visits_with_keys.select(
        *VISIT_KEY,
        "ingest_date",
        *(
            F.col("keys")[position].alias(name)
            for position, name in enumerate(_FOREIGN_KEYS)
        ),
        F.when(
            F.col("has_list"), F.slice("keys", len(_FOREIGN_KEYS) + 1, F.size("keys"))
        ).alias("service_keys"),
    )
    facts_with_month = facts.withColumn("month", F.trunc("ingest_date", "month"))
    facts_with_month.write.parquet(f"{folder}/fact_encounter", partitionBy="month")
    return (
        encounters.sparkSession.read.schema(facts_with_month.schema)
        .parquet(f"{folder}/fact_encounter")
        .drop("month")
    )
