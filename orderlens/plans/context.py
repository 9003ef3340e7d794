"""Shared state of the jobs that read one source folder.

``Workspace`` loads the raw extracts by their load rules and builds the order
facts once.  When the session names a shared folder (``spark.checkpoint.dir``)
each loaded table and the facts are written there as Parquet and read back:
later jobs start from the written tables instead of re-running validation,
deduplication and joins, and the lineage of every job is cut at those
tables, so a lost executor costs a re-read rather than a replay of the load.

Each source folder has one fixed folder there.  A load writes its tables beside the
earlier ones and then records them as the current version, so a reader never meets a
half-written table; ``current_table`` finds them from any session.

Without a shared folder analyses keep the lazy plans, and load jobs raise an error.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import facts as facts_ops
from orderlens.sources import ingest
from orderlens.sources.raw import read_raw
from orderlens.sources.rules import RULES_BY_TARGET

_LOCK = threading.Lock()
_WORKSPACES: dict[tuple, "Workspace"] = {}


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by spark.checkpoint.dir, or None when unset."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or None


def _absolute(source_dir: str) -> str:
    return source_dir.rstrip("/") if ":" in source_dir else os.path.abspath(source_dir)


def source_folder(spark: SparkSession, source_dir: str) -> str | None:
    """The fixed folder of all that is loaded from ``source_dir``, or None without a shared folder."""
    base, source = shared_dir(spark), _absolute(source_dir)
    if not base:
        return None
    return f"{base.rstrip('/')}/orderlens/{os.path.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def current_table(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """The table ``target`` as the last finished load job of any session left it."""
    versions = spark.read.parquet(f"{source_folder(spark, source_dir)}/versions/*").where(F.col("table_name") == target)
    last = versions.agg(F.max_by("path", "loaded_at").alias("path")).first().path
    if last is None:
        raise ValueError(f"{target} has not been loaded from {source_dir}")
    return spark.read.parquet(last)


def _fingerprint(source_dir: str) -> tuple:
    """Sizes and modification times of a local source folder, so that a changed folder
    gets a fresh workspace.  Remote folders are identified by path alone."""
    path = source_dir[len("file:") :] if source_dir.startswith("file:") else source_dir
    if not os.path.isdir(path):
        return ()
    out = []
    for name in sorted(os.listdir(path)):
        st = os.stat(os.path.join(path, name))
        out.append((name, st.st_size, int(st.st_mtime)))
    return tuple(out)


class Workspace:
    def __init__(self, spark: SparkSession, source_dir: str, kind: str = "parquet"):
        self.spark = spark
        self.kind = kind
        self.source_dir = source_dir
        self.folder = source_folder(spark, source_dir)
        self.out_dir = self._new_version()
        self._loaded: dict[str, ingest.LoadResult] = {}
        self._frames: dict[str, DataFrame] = {}
        self._results: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self._load_locks: dict[str, threading.Lock] = {}

    def _new_version(self) -> str | None:
        return self.folder and f"{self.folder}/{uuid.uuid4().hex}"

    # raw and loaded tables -------------------------------------------------
    def reload(self, targets: list[str]) -> DataFrame:
        """Load ``targets`` from the source as it is now, make them current and return their audit.

        What was derived from the earlier tables is built anew when next asked for."""
        if not self.folder:
            raise ValueError("set spark.checkpoint.dir to a shared folder for the loaded tables")
        with self._lock:
            for target in targets:
                self._loaded.pop(target, None)
            self._frames.clear()
            self._results.clear()
            self.out_dir = self._new_version()
        audit = self._load(targets)
        rows = [(t, f"{self.out_dir}/tables/{t}") for t in targets]
        versions = self.spark.createDataFrame(rows, "table_name string, path string").coalesce(1)
        versions.withColumn("loaded_at", F.current_timestamp()).write.parquet(f"{self.folder}/versions/{uuid.uuid4().hex}")
        return audit

    def raw(self, name: str, with_position: bool = False) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name, with_position, self.kind)

    def load_result(self, target: str) -> ingest.LoadResult:
        """Load one table by its rule, once; loads of different tables may run concurrently."""
        with self._lock:
            lock = self._load_locks.setdefault(target, threading.Lock())
        with lock:
            if target not in self._loaded:
                rule = RULES_BY_TARGET[target]
                raw = self.raw(rule.source, with_position=rule.first_by == "file")
                if self.out_dir:
                    res = ingest.load_and_write(self.spark, raw, rule, f"{self.out_dir}/tables", parse_once=self.kind == "csv")
                else:
                    res = ingest.load(raw, rule)
                self._loaded[target] = res
            return self._loaded[target]

    def _load(self, targets: list[str], parallel: int = 4) -> DataFrame:
        """Load tables, up to ``parallel`` at once, each as its own Spark jobs, so the small
        ones fill the slots the large ones leave idle; one audit row per table, in order."""
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            results = list(pool.map(self.load_result, targets))
        audit = results[0].audit
        for r in results[1:]:
            audit = audit.unionByName(r.audit)
        return audit

    def table(self, target: str) -> DataFrame:
        return self.load_result(target).table

    # derived tables ---------------------------------------------------------
    def _derived(self, name: str, build) -> DataFrame:
        with self._lock:
            if name not in self._frames:
                df = build()
                if self.out_dir:
                    path = f"{self.out_dir}/derived/{name}"
                    ingest.write_table(df, path)
                    df = self.spark.read.parquet(path)
                self._frames[name] = df
            return self._frames[name]

    def save_result(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result table under the workspace and return it read back; warn when there is no folder."""
        if self.out_dir:
            path = f"{self.out_dir}/results/{name}/{uuid.uuid4().hex}"
            ingest.write_table(df, path)
            df = self.spark.read.parquet(path)
        else:
            warnings.warn(f"{name} is not written: spark.checkpoint.dir names no shared folder", stacklevel=2)
        with self._lock:
            self._results[name] = df
        return df

    def frames_saved(self, name: str) -> DataFrame | None:
        """The result table last saved under ``name`` in this workspace, if any."""
        with self._lock:
            return self._results.get(name)

    def facts(self) -> DataFrame:
        t = self.table
        return self._derived(
            "order_facts",
            lambda: facts_ops.order_facts(
                t("order_items"), t("orders"), t("customers"), t("products"), t("category_translation"), t("payments")
            ),
        )

    def facts_all(self) -> DataFrame:
        t = self.table
        return self._derived(
            "order_facts_all",
            lambda: facts_ops.order_facts_all(t("order_items"), t("products"), t("category_translation")),
        )

    def features(self) -> DataFrame:
        return self._derived("order_features", lambda: facts_ops.order_features(self.facts()))

    def surviving_items(self) -> DataFrame:
        t = self.table
        return facts_ops.surviving_items(
            t("order_items"), t("orders"), t("customers"), t("products"), t("category_translation")
        )

    def staged_items(self) -> DataFrame:
        t = self.table
        return facts_ops.item_stages(t("order_items"), t("orders"), t("customers"), t("products"), t("category_translation"))


def workspace(spark: SparkSession, source_dir: str, kind: str = "parquet") -> Workspace:
    """The workspace of ``source_dir`` in this Spark application, created on first use; ``kind``
    is the format of its extracts, parquet or csv."""
    key = (spark.sparkContext.applicationId, _absolute(source_dir), kind, _fingerprint(source_dir))
    with _LOCK:
        if key not in _WORKSPACES:
            _WORKSPACES[key] = Workspace(spark, source_dir, kind)
        return _WORKSPACES[key]
