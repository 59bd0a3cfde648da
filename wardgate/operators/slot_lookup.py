"""Populate several columns of a row-numbered table from lookup tables that are too large to broadcast.

With one join per column, every shuffle includes all previously added columns. Instead, each block of rows requests its
slots from the lookup partitions and assembles the responses, so a value is not reshuffled for each extra column. Each
request or response between a block and a partition is one compressed chunk (the `parcel` column) instead of many rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate.operators.rows import union_all

# Target size of a block of rows, and of a lookup partition together with its responses.
TASK_BYTES = 64 * 2**20

# Below this many rows per chunk, serialization costs more than it saves.
MIN_PARCEL_ROWS = 256

_CHUNK_SCHEMA = "list_no int, part bigint, block int, parcel binary"
_CHUNK_FIELDS = {
    "list_no": pa.int32(),
    "part": pa.int64(),
    "block": pa.int32(),
    "parcel": pa.binary(),
}


@dataclass(frozen=True)
class Lookup:
    """A lookup table that maps `slot_count` slots, numbered from 0, to values.

    `spans` holds each `value` with its first slot (`_first`) and its number of slots (`_weight`).
    `slot` is an expression over the row number `_row`. `entry_bytes` is the average size of a slot and its value.
    """

    spans: DataFrame
    slot_count: int
    entry_bytes: int
    slot: str


@dataclass(frozen=True)
class SlotLookup:
    """Builds rows numbered 1 to `row_count`, with one column for each of the `lookups`."""

    spark: SparkSession
    row_count: int
    lookups: Mapping[str, Lookup]

    @property
    def beats_joins(self) -> bool:
        if len(self.lookups) < 2:
            return False
        return self.row_count >= MIN_PARCEL_ROWS * self._blocks * max(
            map(self._parts, self.lookups.values())
        )

    def rows(self) -> DataFrame:
        lookups = list(self.lookups.values())
        num_blocks = self._blocks
        widths = [-(-lookup.slot_count // self._parts(lookup)) for lookup in lookups]
        numbered_df = self.spark.range(
            1, self.row_count + 1, numPartitions=num_blocks
        ).toDF("_row")
        slots_df = numbered_df.selectExpr(
            "_row",
            "spark_partition_id() AS block",
            *(f"{lookup.slot} AS slot_{i}" for i, lookup in enumerate(lookups)),
        )
        requests = slots_df.mapInArrow(
            partial(_build_lookup_requests, widths), _CHUNK_SCHEMA
        ).groupBy("list_no", "part")
        lookups_df = union_all(
            _serialize_lookup(lookup.spans, i, widths[i])
            for i, lookup in enumerate(lookups)
        )
        responses_df = requests.cogroup(
            lookups_df.groupBy("list_no", "part")
        ).applyInArrow(_resolve_lookup_requests, _CHUNK_SCHEMA)
        value_schema = ", ".join(
            f"value_{i} {dict(lookup.spans.dtypes)['value']}"
            for i, lookup in enumerate(lookups)
        )
        result_df = responses_df.repartitionById(num_blocks, F.col("block")).mapInArrow(
            _assemble_rows, f"_row bigint, {value_schema}"
        )
        return result_df.toDF("_row", *self.lookups)

    @property
    def _blocks(self) -> int:
        total_bytes = self.row_count * sum(
            lookup.entry_bytes for lookup in self.lookups.values()
        )
        return max(
            self.spark.sparkContext.defaultParallelism, -(-total_bytes // TASK_BYTES)
        )

    def _parts(self, lookup: Lookup) -> int:
        return -(
            -(lookup.slot_count + self.row_count) * lookup.entry_bytes // TASK_BYTES
        )


def _serialize_lookup(spans: DataFrame, list_no: int, width: int) -> DataFrame:
    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _serialize_by_partition(
                pa.table(batch).drop_columns("part"),
                batch["part"].to_numpy(),
                list_no=list_no,
            )

    partition_expr = f"explode(sequence(_first DIV {width}, (_first + _weight - 1) DIV {width})) AS part"
    return spans.selectExpr("_first", "value", partition_expr).mapInArrow(
        serialize_batches, _CHUNK_SCHEMA
    )


def _build_lookup_requests(
    widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (block_batches := list(batches)):
        return
    rows = pa.Table.from_batches(block_batches).combine_chunks()
    for list_no, width in enumerate(widths):
        slots = pa.table({"_row": rows["_row"], "slot": rows[f"slot_{list_no}"]})
        yield from _serialize_by_partition(
            slots,
            slots["slot"].to_numpy() // width,
            list_no=list_no,
            block=rows["block"][0].as_py(),
        )


def _resolve_lookup_requests(questions: pa.Table, listed: pa.Table) -> pa.Table:
    spans = _deserialize_chunks(listed["parcel"].to_pylist()).sort_by("_first")
    span_starts = spans["_first"].to_numpy()
    responses = []
    for request in questions.to_pylist():
        slots = _deserialize_chunks([request["parcel"]])
        values = spans["value"].take(
            np.searchsorted(span_starts, slots["slot"].to_numpy(), side="right") - 1
        )
        responses.append(
            {
                **request,
                "parcel": _serialize_chunk(
                    pa.table({"_row": slots["_row"], "value": values})
                ),
            }
        )
    return pa.Table.from_pylist(responses, pa.schema(_CHUNK_FIELDS))


def _assemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    responses = [response for batch in batches for response in batch.to_pylist()]
    columns = {}
    for list_no in sorted({response["list_no"] for response in responses}):
        resolved = _deserialize_chunks(
            [
                response["parcel"]
                for response in responses
                if response["list_no"] == list_no
            ]
        ).sort_by("_row")
        columns |= {"_row": resolved["_row"], f"value_{list_no}": resolved["value"]}
    if columns:
        yield from pa.table(columns).to_batches(max_chunksize=10_000)


def _serialize_by_partition(
    rows: pa.Table, parts: np.ndarray, **routing_keys: int
) -> Iterator[pa.RecordBatch]:
    """Yield one chunk per partition. Row order is preserved so that ascending integers delta-encode well."""
    sort_indices = np.argsort(parts, kind="stable")
    for indices in np.split(
        sort_indices, np.flatnonzero(np.diff(parts[sort_indices])) + 1
    ):
        chunk = {
            **routing_keys,
            "part": int(parts[indices[0]]),
            "parcel": _serialize_chunk(rows.take(indices)),
        }
        yield pa.RecordBatch.from_pylist([chunk], pa.schema(_CHUNK_FIELDS))


def _serialize_chunk(rows: pa.Table) -> bytes:
    delta_encodings = {
        field.name: "DELTA_BINARY_PACKED"
        for field in rows.schema
        if pa.types.is_integer(field.type)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=delta_encodings,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_chunks(chunks: Sequence[bytes]) -> pa.Table:
    tables = [
        pq.ParquetFile(pa.BufferReader(chunk)).read(use_threads=False)
        for chunk in chunks
    ]
    return pa.concat_tables(tables).combine_chunks()
