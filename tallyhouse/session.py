"""SparkSession setup and the shared checkpoint directory for intermediate results."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

# These don't affect results, so the library also works with an externally created session.
# Keep adaptive query execution enabled (the default): it splits oversized partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, listing partition directories on the driver is faster than running a task for each.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
# Once a DataFrame is materialized, its shuffle files are never read again and only use disk space.
MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=RECOMMENDED_SETTINGS | dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A session on one machine may leave it unset and gets a temporary folder. On a cluster that
    would scatter files over disks that come and go, so there it is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet files that are kept until the application exits.

    The files are in the shared checkpoint directory, so they survive executor loss. They also give
    Spark size statistics for join planning: it broadcasts a small result without first shuffling
    the other side, and shuffles a large one.
    """
    scratch_dir = files.ScratchFolder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    )
    materialized_df = _materialize_to_parquet(rows, scratch_dir.path)
    scratch_dir.remove_at_exit()
    return materialized_df


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialized``, but delete the files when the context exits."""
    scratch_dir = files.ScratchFolder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    )
    try:
        yield _materialize_to_parquet(rows, scratch_dir.path)
    finally:
        scratch_dir.remove()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, MATERIALIZE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
