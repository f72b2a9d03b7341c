"""Bin-packs document chunks into fixed-length sequences using an island-model genetic algorithm.

Chunks are sorted by length and assigned round-robin to partitions of bounded size (lots), so each lot has the same
length distribution as the corpus. Several islands evolve packings for each lot. After every epoch, a shuffle migrates
each island's best packing to the next island in a ring topology.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import offsets
from wardlight.llm.bin_genetics import Island
from wardlight.llm.corpus import (
    map_groups,
    settle,
    unique_column_name,
    with_lookup_columns,
)
from wardlight.plans.joins import get_shuffle_partitions
from wardlight.plans.ordering import number_rows

_POPULATION_SCHEMA = "lot bigint, island int, lengths binary, packings binary"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Search settings. Each island runs `children` crossovers per epoch. Results are deterministic for a given config."""

    lot_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0


def _restore_island(
    rows: pa.Table, capacity: int, seeds: list[int]
) -> tuple[Island, list[np.ndarray]]:
    """Deserialize an island and its packings, sorted so the result does not depend on shuffle order."""
    lengths = np.frombuffer(rows["lengths"][0].as_py(), ">i4")
    packings = np.frombuffer(
        b"".join(sorted(rows["packings"].to_pylist())), np.int32
    ).reshape(-1, len(lengths))
    return Island(lengths, capacity, np.random.default_rng(seeds)), list(packings)


def _run_epoch(
    rows: pa.Table, capacity: int, breeding: GeneticSearchConfig, epoch: int
) -> pa.Table:
    """Evolve one island for an epoch. Return its population, plus a copy of its best packing for the next island."""
    lot_id = rows["lot"][0].as_py()
    island_id = rows["island"][0].as_py()
    island, packings = _restore_island(
        rows, capacity, [breeding.seed, epoch, lot_id, island_id]
    )
    evolved = island.evolve(
        packings or island.founders(breeding.population),
        breeding.population,
        breeding.children,
    )
    return pa.table(
        {
            "lot": [lot_id, lot_id],
            "island": pa.array(
                [island_id, (island_id + 1) % breeding.islands], pa.int32()
            ),
            "lengths": rows["lengths"].take([0, 0]),
            "packings": [np.concatenate(evolved).tobytes(), evolved[0].tobytes()],
        }
    )


def _best_packing_to_placements(rows: pa.Table, capacity: int, lots: int) -> pa.Table:
    """Convert a lot's best packing to placements. Each sequence's id is the rank of its first chunk."""
    island, packings = _restore_island(rows, capacity, [0])
    best = max(packings, key=island.fitness)
    order = np.argsort(best, kind="stable")
    ranks = order * lots + rows["lot"][0].as_py() + 1
    starts = offsets(island.lengths[order])[:-1]
    first_chunk_idx = np.searchsorted(best[order], best[order])
    return pa.table(
        {
            "rank": ranks,
            "sequence": ranks[first_chunk_idx],
            "offset": starts - starts[first_chunk_idx],
        }
    )


def _compute_placements(
    chunks: DataFrame, capacity: int, breeding: GeneticSearchConfig
) -> DataFrame:
    """Assign each chunk (`key`, `length`) a 1-based `sequence` id and an `offset` within that sequence."""
    num_partitions = get_shuffle_partitions(chunks)
    num_lots = max(1, -(-chunks.count() // breeding.lot_pieces))
    ranked = number_rows(chunks, [F.desc("length"), F.col("key")], "rank")
    sorted_lengths = F.sort_array(F.collect_list("length"), asc=False)
    encoded_lengths = F.unhex(
        F.array_join(
            F.transform(sorted_lengths, lambda length: F.lpad(F.hex(length), 8, "0")),
            "",
        )
    )
    lot_lengths = ranked.groupBy(
        F.pmod(F.col("rank") - 1, F.lit(num_lots)).alias("lot")
    ).agg(encoded_lengths.alias("lengths"))

    island_ids = F.explode(F.sequence(F.lit(0), F.lit(breeding.islands - 1)))
    populations = lot_lengths.select(
        "lot", island_ids.alias("island"), "lengths", F.lit(b"").alias("packings")
    )
    for epoch in range(breeding.epochs):
        evolve_island = partial(
            _run_epoch, capacity=capacity, breeding=breeding, epoch=epoch
        )
        populations = map_groups(
            populations,
            ["lot", "island"],
            num_partitions,
            evolve_island,
            _POPULATION_SCHEMA,
        )
    to_placements = partial(
        _best_packing_to_placements, capacity=capacity, lots=num_lots
    )
    placements = map_groups(
        populations,
        ["lot"],
        num_partitions,
        to_placements,
        "rank bigint, sequence bigint, offset bigint",
    )
    return placements.join(ranked.select("rank", "key").hint("merge"), "rank").drop(
        "rank"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    breeding: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Pack chunks contiguously by `length` into sequences of at most `capacity`, adding `sequence_id` and `offset`.

    A chunk gets its own sequence if it exactly fills one, or if its length is null, non-positive or over capacity.
    Within a lot, the result is never worse than best-fit decreasing. Only lengths are shuffled during the search;
    other columns are materialized once and joined back.
    """
    key_col = unique_column_name(chunks, "key")
    keyed_chunks = settle(
        chunks.withColumn(key_col, F.monotonically_increasing_id()), "pieces"
    )
    is_packable = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    placements = _compute_placements(
        keyed_chunks.filter(is_packable).select(F.col(key_col).alias("key"), "length"),
        capacity,
        breeding,
    )
    packed = with_lookup_columns(
        keyed_chunks.filter(is_packable),
        F.col(key_col),
        placements,
        sequence_id=lambda placement: 2 * placement["sequence"] - 1,
        offset=lambda placement: placement["offset"],
    )
    singletons = keyed_chunks.filter(~is_packable).withColumns(
        {"sequence_id": 2 * F.col(key_col), "offset": F.lit(0).cast("bigint")}
    )
    return packed.union(singletons).drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids`, plus the `doc_ids` and `lengths` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )
