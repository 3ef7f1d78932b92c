"""Session settings and per-run folders.

Jobs read times as UTC and rely on adaptive query execution to size shuffles and
split skewed join partitions at run time.  Folders that jobs write (tables,
stream checkpoints, model versions) live under the shared folder the cluster
names in ``spark.checkpoint.dir``, or in the session's warehouse where that is
unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from quayside.sources.files import remove_folder

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle partitions toward a size that fits executor memory
    # rather than toward the number of cores.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    Where the cluster names none, a folder in the session's warehouse, which
    executors share too, becomes the checkpoint folder of this session.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if named:
        return named.rstrip("/")
    shared = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_runs"
    sc.setCheckpointDir(shared)
    return (sc.getCheckpointDir() or shared).rstrip("/")


class Workspace:
    """Folders and a private catalog namespace for one run of a job.

    Each run writes below its own folder and registers tables in its own
    namespace, so a new stream checkpoint is never paired with an old sink
    folder and reruns never see each other's tables.  A job that is given the
    workspace of an earlier run continues its tables instead: streams resume from
    their checkpoints and take only what is new.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 namespace: str | None = None):
        run_id = uuid.uuid4().hex[:12]
        base = (root or shared_root(spark)).rstrip("/")
        self.spark = spark
        self.root = f"{base}/run-{run_id}"
        self.own_namespace = namespace is None
        self.namespace = namespace or f"quayside_{run_id}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} "
            f"LOCATION '{self.root}/_catalog'"
        )

    def remove(self) -> None:
        """Delete what this run wrote: its catalog namespace and its own folder.

        Call it once the results are no longer read.  A namespace that was
        given by name may hold other tables and stays.
        """
        if self.own_namespace:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.namespace} CASCADE")
        remove_folder(self.spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def materialize(self, df, name: str):
        """Write ``df`` once as Parquet below the run folder and read it back.

        Later passes then read only the columns they need from columnar files
        instead of recomputing the whole lineage, and the lineage is cut.
        """
        path = self.path(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
