"""Ingest job configuration, loaded from a JSON file. See ``lastro/conf`` for examples."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from importlib import resources
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lastro.operators.decode import FIELD_TYPES
from lastro.operators.fold import PAGE_ENTRIES
from lastro.schema import TABLE_SCHEMAS, TOPICS
from lastro.sources.feeds import Feed, create_kafka_feed, landing_feed, table_feed
from lastro.sources.tables import table_path

_PARQUET_FEEDS = {"folder": landing_feed, "table": table_feed}
_OUTPUTS = ("store", "index", "dead_letters", "reports", "checkpoint")


def minutes_to_seconds(minutes: float) -> int:
    """Convert a window duration from minutes to seconds, truncating fractional seconds."""
    seconds = int(Decimal(str(minutes)) * 60)
    if seconds < 1:
        raise ValueError(f"a window must last at least a second, not {minutes} minutes")
    return seconds


@dataclass(frozen=True)
class JobConfig:
    """Source, sink, key and window settings for an ingest job.

    Attributes:
        source: Kafka bootstrap servers, or the path to topic records in Parquet.
        store, index, dead_letters, reports, checkpoint: output directories on shared storage.
        source_format: ``kafka``, ``folder`` (landing directory for new files) or ``table`` (static input).
        source_options: options passed to the Spark source, such as ``maxOffsetsPerTrigger``.
        topics: the topics to read. For Parquet sources, an empty list reads all topics.
        trigger_seconds: micro-batch trigger interval; null processes all available records and stops.
        window_minutes: duration of the windows in which a receivable's events are counted.
        lateness: allowed lateness for the window jobs, such as ``1 minute``; null keeps windows open indefinitely.
        id_path, sort_key_path: JSON paths of the store key, for jobs without a fixed schema.
        added_fields: names and types of payload fields to store in addition to the fixed schema.
        keep_every_operation: include the operation in the store key so operations don't overwrite each other.
        page_entries: maximum number of operations per row of a paged index.
        store_seed, index_seed: Parquet tables used to seed a new store or index.
        index_connector: ``format`` and options of a connector that also receives the documents,
            with dates and window bounds formatted for a search index.
        skipped_rules: validation rules to skip. A document counts only the events in its last
            window, so ``event_count`` fails even when ingestion is correct.
    """

    source: str
    store: str
    index: str
    dead_letters: str
    reports: str
    checkpoint: str
    source_format: str = "kafka"
    source_options: Mapping[str, str] = field(default_factory=dict)
    topics: Sequence[str] = TOPICS
    trigger_seconds: float | None = None
    window_minutes: float = 0.25
    lateness: str | None = None
    id_path: str = "$.id_recebivel"
    sort_key_path: str = "$.tipo_evento"
    added_fields: Mapping[str, str] = field(default_factory=dict)
    keep_every_operation: bool = False
    page_entries: int = PAGE_ENTRIES
    store_seed: str | None = None
    index_seed: str | None = None
    index_connector: Mapping[str, str] | None = None
    skipped_rules: Sequence[str] = ()

    def __post_init__(self):
        if self.source_format not in ("kafka", *_PARQUET_FEEDS):
            raise ValueError(
                f"source_format must be kafka, folder or table, not {self.source_format!r}"
            )
        if self.source_format == "kafka" and not self.topics:
            raise ValueError("a Kafka source needs topics")
        if unknown_types := set(self.added_fields.values()) - set(FIELD_TYPES):
            raise ValueError(
                f"added fields must be of {FIELD_TYPES}, not {sorted(unknown_types)}"
            )
        minutes_to_seconds(self.window_minutes)

    @classmethod
    def load(cls, path: str) -> "JobConfig":
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def bundled(cls, name: str) -> "JobConfig":
        """Load a bundled configuration from ``lastro/conf``."""
        return cls(
            **json.loads(
                (resources.files("lastro") / "conf" / f"{name}.json").read_text(
                    encoding="utf-8"
                )
            )
        )

    @property
    def window_seconds(self) -> int:
        return minutes_to_seconds(self.window_minutes)

    def replaying(self, data_dir: str, out_dir: str, **overrides) -> "JobConfig":
        """Return a copy that replays all topic records in ``data_dir`` once and writes under ``out_dir``."""
        source = {
            "source_format": "table",
            "source": table_path(data_dir, "topic_records"),
            "topics": (),
        }
        outputs = {name: f"{out_dir}/{name}" for name in _OUTPUTS}
        return replace(
            self,
            **{
                **source,
                **outputs,
                "source_options": {},
                "trigger_seconds": None,
                **overrides,
            },
        )

    def open_feed(self, spark: SparkSession) -> Feed:
        """Open a single feed of records from the configured topics."""
        if self.source_format == "kafka":
            feed = create_kafka_feed(
                spark, self.source, self.topics, self.source_options
            )
        else:
            feed = _PARQUET_FEEDS[self.source_format](
                spark, self.source, TABLE_SCHEMAS["topic_records"], self.source_options
            )
            if self.topics:
                feed = replace(
                    feed, rows=feed.rows.filter(F.col("topic").isin(list(self.topics)))
                )
        return replace(feed, trigger_seconds=self.trigger_seconds)
