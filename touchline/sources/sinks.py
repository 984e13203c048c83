"""Result tables: replace-on-write sinks, multi-table publishing and snapshots."""

from __future__ import annotations

import json
import logging
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSink:
    """Tables replaced on each write: files under ``root`` or a JDBC database.

    ``format="jdbc"`` writes ``<name>`` through ``url`` and ``options``
    (driver, user, password, batchsize, numPartitions, truncate ...);
    any other format writes ``<root>/<name>``.
    """

    root: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, name: str) -> None:
        writer = df.write.mode("overwrite").options(**self.options)
        if self.format == "jdbc":
            writer.format("jdbc").option("url", self.root).option("dbtable", name).save()
        else:
            writer.format(self.format).save(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.format == "jdbc":
            return spark.read.format("jdbc").option("url", self.root).option("dbtable", name).options(**self.options).load()
        return spark.read.format(self.format).load(self.path(name))


class PublishError(RuntimeError):
    """One or more tables failed to publish; the others were still attempted."""

    def __init__(self, failures: dict[str, BaseException]):
        self.failures = failures
        super().__init__("failed to publish: " + ", ".join(f"{k} ({v})" for k, v in failures.items()))


def write_counted(sink: TableSink, df: DataFrame, name: str) -> int:
    """Write a table and return its row count, measured during the write itself."""
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    sink.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), name)
    return int(obs.get["rows"])


def publish_tables(sink: TableSink, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Write every table, then raise if any failed, so a caller can retry the lot.

    Returns the row count written per table.
    """
    counts: dict[str, int] = {}
    failures: dict[str, BaseException] = {}
    for name, df in tables.items():
        try:
            counts[name] = write_counted(sink, df, name)
        except Exception as exc:  # every table is attempted before failing
            log.error("writing %s failed: %s", name, exc)
            failures[name] = exc
    if failures:
        raise PublishError(failures)
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The per-table row counts as a DataFrame (table_name, row_count)."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], "table_name string, row_count bigint"
    )


class SnapshotPublisher:
    """Publishes sets of tables so that readers see whole, matching snapshots.

    Each publication writes all tables to a new snapshot folder, then commits
    it by creating one small version file (written under a temporary name and
    renamed, which the file system does atomically).  Readers resolve the
    newest committed version, so they never see a missing table, a partly
    written one, or tables of different snapshots.  Old snapshots stay until
    the owner removes them.

    A table can also be kept in parts by a hash of its key (see
    :meth:`replace_parts`).  A new snapshot then holds only the parts that an
    update touches, and refers to the older ones for the rest.
    """

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet", parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = format
        self.parts = (self.current() or {}).get("n_parts", parts)

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        snapshot = self._new_snapshot()
        sink = TableSink(f"{self.root}/snapshots/{snapshot}", self.format)
        counts = publish_tables(sink, tables)
        self._commit(snapshot, {"tables": counts})
        return counts

    def part_of(self, *key: str) -> Column:
        """The part of a table that a row belongs to, by its key."""
        return F.pmod(F.xxhash64(*key), F.lit(self.parts)).cast("int")

    def replace_parts(self, tables: dict[str, DataFrame]) -> None:
        """Publish new contents of some parts of some tables; all other parts stay as they are.

        Each frame has a column ``part`` (see :meth:`part_of`) and all rows of
        every part that it names.
        """
        snapshot, before = self._new_snapshot(), self.current() or {}
        folders = {name: dict(parts) for name, parts in before.get("parts", {}).items()}
        for name, rows in tables.items():
            path = f"{self.root}/snapshots/{snapshot}/{name}"
            seen = Observation(f"parts-{uuid.uuid4().hex[:8]}")
            rows = rows.hint("rebalance", "part").observe(seen, F.collect_set("part").alias("parts"))
            rows.write.format(self.format).partitionBy("part").save(path)
            folders.setdefault(name, {}).update({str(part): snapshot for part in seen.get["parts"]})
        self._commit(snapshot, {"tables": before.get("tables", {}), "parts": folders, "n_parts": self.parts})

    def read_parts(self, name: str, parts: list[int] | None = None) -> DataFrame | None:
        """The rows of a table in parts, or of some of its parts; None where there are none yet."""
        folders = (self.current() or {}).get("parts", {}).get(name, {})
        chosen = folders if parts is None else {str(p) for p in parts} & folders.keys()
        paths = [f"{self.root}/snapshots/{folders[p]}/{name}/part={p}" for p in sorted(chosen)]
        return self.spark.read.format(self.format).load(paths) if paths else None

    @staticmethod
    def _new_snapshot() -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, snapshot: str, content: dict) -> None:
        body = json.dumps({"snapshot": snapshot} | content).encode("utf-8")
        tmp, fs = self._fs(f"{self.root}/_versions/.{snapshot}.tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(body))
        out.close()
        final, _ = self._fs(f"{self.root}/_versions/{snapshot}.json")
        if not fs.rename(tmp, final):
            raise RuntimeError(f"could not commit snapshot {snapshot}")

    def current(self) -> dict | None:
        """The newest committed snapshot: {'snapshot': id, 'tables': {name: rows}}."""
        versions, fs = self._fs(f"{self.root}/_versions")
        if not fs.exists(versions):
            return None
        names = sorted(
            s.getPath().getName() for s in fs.listStatus(versions) if s.getPath().getName().endswith(".json")
        )
        if not names:
            return None
        path, _ = self._fs(f"{self.root}/_versions/{names[-1]}")
        stream = fs.open(path)
        try:
            raw = self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return json.loads(bytes(raw).decode("utf-8"))

    def read(self, name: str) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.format(self.format).load(f"{self.root}/snapshots/{cur['snapshot']}/{name}")
