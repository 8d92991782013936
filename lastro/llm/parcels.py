"""Shuffle per-word entries in batches to avoid the overhead of one row per word.

A *message* is a row that holds all entries from one sender to one address, as compressed numpy
columns. Senders and addresses are the ids of document blocks or key groups, similar to how
MLlib's ALS exchanges blocks of factors.

With millions of addresses, each message would hold only one or two entries, so a sender emits at most
``FAN_OUT`` messages. Above that limit, *multiplexed* messages carry the entries for all addresses that
are equal modulo ``FAN_OUT``, with address and sender as their first two columns. An extra shuffle merges
these across senders and splits them by address, which maintains hundreds of entries per row for up to
``FAN_OUT`` squared addresses.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lastro.llm.corpus import (
    split_into_blocks,
    slice_batch_evenly,
    select_id_and_text,
    text_key,
)
from lastro.llm.words import changes

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "to": pa.int64(),
        "sender": pa.int64(),
        "entries": pa.int64(),
        "columns": pa.list_(pa.binary()),
        "tally": pa.list_(pa.int64()),
        "kind": pa.string(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)

FAN_OUT = 4096

_MAX_COALESCED_ENTRIES = 1 << 21
_MAX_TASKS = 200_000
# Prime, so that block ids are distributed evenly across any number of tasks.
_BLOCKS_PER_PARTITION = 1_000_003


def _compress(values: np.ndarray) -> bytes:
    """Compress an array with zstd, downcasting integers and byte-shuffling to improve the ratio.

    Hashes (uint64) are not byte-shuffled, because they only compress when whole values repeat.
    """
    dtype = values.dtype
    if (
        dtype.kind == "i"
        and values.min(initial=0) >= 0
        and (max_value := values.max(initial=0)) < 2**32
    ):
        values = values.astype(np.min_scalar_type(max_value))
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    packed = zstandard.compress((raw if dtype == np.uint64 else raw.T).tobytes(), 1)
    return f"{dtype.char}{values.dtype.char}".encode() + packed


def _decompress(packed: bytes) -> np.ndarray:
    dtype, stored_dtype = (np.dtype(chr(code)) for code in packed[:2])
    raw = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8)
    if dtype != np.uint64:
        raw = np.stack(raw.reshape(stored_dtype.itemsize, -1), axis=1).ravel()
    return raw.view(stored_dtype).astype(dtype, copy=False)


def _build_message(
    kind: str,
    address: int,
    sender: int | None,
    columns: Sequence[np.ndarray],
    tally: Sequence[int] = (),
) -> dict:
    return dict(
        zip(
            _MESSAGE_ARROW_SCHEMA.names,
            (
                address,
                sender,
                len(columns[0]),
                list(map(_compress, columns)),
                list(tally),
                kind,
            ),
        )
    )


def send_to_self(
    kind: str, address: int, *columns: np.ndarray, tally: Sequence[int] = ()
) -> pa.RecordBatch:
    """Build a message from an address to itself. ``tally`` holds counters for Spark to sum across messages."""
    return pa.RecordBatch.from_pylist(
        [_build_message(kind, address, address, columns, tally)], _MESSAGE_ARROW_SCHEMA
    )


def _argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def reply_indices(request_addresses: np.ndarray) -> np.ndarray:
    """Return the index into the received replies for each entry sent to ``request_addresses``."""
    indices = np.empty(len(request_addresses), np.int64)
    indices[_argsort_by_address(request_addresses)] = np.arange(len(request_addresses))
    return indices


def _group_by_address(
    addresses: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, list[np.ndarray]]]:
    order = _argsort_by_address(addresses)
    index_groups = np.split(order, np.flatnonzero(changes(addresses[order])))[1:]
    return (
        (int(addresses[indices[0]]), [column[indices] for column in columns])
        for indices in index_groups
    )


def send(
    kind: str, sender: int, addresses: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build messages that route each entry of ``columns`` to its address, preserving entry order."""
    if (
        addresses.max(initial=0) >= FAN_OUT
        and len(pa.array(addresses).unique()) > FAN_OUT
    ):
        addresses, sender, columns = (
            addresses % FAN_OUT,
            None,
            (addresses.astype(np.int64), np.full(len(addresses), sender), *columns),
        )
    messages = [
        _build_message(kind, address, sender, payload)
        for address, payload in _group_by_address(addresses, columns)
    ]
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


def _decompress_and_concat(packed: Iterable[list[bytes]]) -> list[np.ndarray]:
    return [
        np.concatenate(list(map(_decompress, column_chunks)))
        for column_chunks in zip(*packed)
    ]


def _regroup_messages(messages: list[dict]) -> list[dict]:
    """Regroup multiplexed messages into one message per kind and address. Other messages pass through."""
    result = [message for message in messages if message["sender"] is not None]
    multiplexed = sorted(
        (message for message in messages if message["sender"] is None),
        key=itemgetter("kind"),
    )
    for kind, kind_messages in groupby(multiplexed, itemgetter("kind")):
        columns = _decompress_and_concat(
            message["columns"] for message in kind_messages
        )
        result += [
            _build_message(kind, address, None, payload)
            for address, payload in _group_by_address(columns[0], columns)
        ]
    return result


class Inbox:
    """The entries delivered to one address, ordered by sender."""

    def __init__(self, address: int, messages: Iterable[dict]):
        self.address = address
        self._by_kind = {}
        for message in messages:
            self._by_kind.setdefault(message["kind"], []).append(message)

    def __contains__(self, kind: str) -> bool:
        return kind in self._by_kind

    def open(self, kind: str) -> list[np.ndarray]:
        """Decompress and concatenate the columns of all messages of the given kind."""
        messages = self._by_kind[kind]
        columns = _decompress_and_concat(
            message["columns"][2 if message["sender"] is None else 0 :]
            for message in messages
        )
        if all(message["sender"] is not None for message in messages):
            return columns
        order = _argsort_by_address(self._senders_as_arrived(kind))
        return [column[order] for column in columns]

    def senders(self, kind: str) -> np.ndarray:
        """Return the sender of each entry returned by ``open``."""
        return np.sort(self._senders_as_arrived(kind), kind="stable")

    def _senders_as_arrived(self, kind: str) -> np.ndarray:
        def extract_senders(
            sender: int | None, entries: int, columns: list[bytes], **_
        ) -> np.ndarray:
            return (
                _decompress(columns[1]) if sender is None else np.full(entries, sender)
            )

        return np.concatenate(
            [extract_senders(**message) for message in self._by_kind[kind]]
        )

    def answers(self, kind: str, request_addresses: np.ndarray) -> list[np.ndarray]:
        """Return one reply for each entry sent to ``request_addresses``, in request order."""
        indices = reply_indices(request_addresses)
        return [column[indices] for column in self.open(kind)]

    def forward(self, kind: str) -> pa.RecordBatch:
        """Return the messages of the given kind, still compressed, for a later stage."""
        return pa.RecordBatch.from_pylist(
            self._by_kind.get(kind, []), _MESSAGE_ARROW_SCHEMA
        )


def map_blocks_to_messages(
    docs: DataFrame, func: Callable[[int, pa.RecordBatch], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``func`` to each numbered block of ``doc_id``, ``text`` and ``text_key`` and return its messages.

    Partitions are sorted first, so a retried task produces the same block boundaries and ids.
    """

    def process_partition(batches):
        for block_id, block in enumerate(
            split_into_blocks(batches),
            TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION,
        ):
            yield from func(block_id, block)

    return (
        select_id_and_text(docs, text_key())
        .sortWithinPartitions("doc_id", "text_key")
        .mapInArrow(process_partition, MESSAGE_SCHEMA)
    )


def deliver(
    messages: DataFrame,
    num_groups: int,
    func: Callable[[Inbox], Iterator[pa.RecordBatch]],
    schema: StructType | str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages by address and apply ``func`` to each inbox.

    Assumes that 1 / ``num_groups`` of all messages fits in a single task.
    """
    num_partitions = min(num_groups, _MAX_TASKS)
    slot = F.col("to") % FAN_OUT
    if num_groups > FAN_OUT:
        salted_slot = (
            slot + F.spark_partition_id() % -(-num_partitions // FAN_OUT) * FAN_OUT
        )
        messages = _repartition_by_slot(
            messages, salted_slot, num_partitions
        ).mapInArrow(_coalesce_messages, MESSAGE_SCHEMA)
        slot = F.col("to")

    def process_partition(batches):
        received = (message for batch in batches for message in batch.to_pylist())
        for _, slot_messages in groupby(received, itemgetter("slot")):
            for address, inbox_messages in groupby(
                sorted(_regroup_messages(list(slot_messages)), key=itemgetter("to")),
                itemgetter("to"),
            ):
                yield from func(Inbox(address, inbox_messages))

    return (
        _repartition_by_slot(messages, slot, num_partitions)
        .sortWithinPartitions("slot", "sender")
        .mapInArrow(process_partition, schema)
    )


def _repartition_by_slot(
    messages: DataFrame, slot: Column, num_partitions: int
) -> DataFrame:
    return messages.withColumn("slot", slot).repartitionById(
        num_partitions, (F.col("slot") % num_partitions).cast("int")
    )


def _coalesce_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_batch_evenly(
            batch, batch["entries"].to_numpy(), _MAX_COALESCED_ENTRIES
        ):
            yield pa.RecordBatch.from_pylist(
                _regroup_messages(batch_slice.to_pylist()), _MESSAGE_ARROW_SCHEMA
            )
