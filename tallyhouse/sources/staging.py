"""A staged commit protocol that always preserves either the old or the new data.

New files are written once, in their final layout, to a staging directory next to the target. The
target is untouched until they are complete. A manifest then lists the directories to swap. The swap
only renames, and can be retried until it succeeds. Replaced files are archived under
``<target>.retired`` rather than deleted.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.sources import files

MANIFEST_FILE = "manifest.json"
TABLE_ROOT = ""


def staging_folder(target: str) -> str:
    """Return the staging root for ``target``."""
    return f"{target.rstrip('/')}.stages"


def retired_folder(target: str) -> str:
    """Return the archive root for replaced files: one directory per commit, never read again."""
    return f"{target.rstrip('/')}.retired"


@contextmanager
def new_stage(spark: SparkSession, target: str) -> Iterator[files.ScratchFolder]:
    """Yield a staging directory, removing it on error. Write output to its ``new`` subdirectory."""
    stage = files.ScratchFolder(spark, staging_folder(target))
    try:
        yield stage
    except Exception:
        stage.remove()
        raise


def commit(
    spark: SparkSession, stage: str, filled: Sequence[str], emptied: Sequence[str] = ()
) -> None:
    """Commit the stage by writing a manifest of the target directories to write and to remove."""
    files.write_json(
        spark, f"{stage}/{MANIFEST_FILE}", {"filled": filled, "emptied": emptied}
    )


def list_committed_stages(spark: SparkSession, target: str) -> dict[str, dict]:
    """Return the manifests of committed stages that are not yet retired, keyed by stage path."""
    stages = files.list_children(spark, staging_folder(target))
    manifests = {
        stage: files.read_json(spark, f"{stage}/{MANIFEST_FILE}") for stage in stages
    }
    return {stage: manifest for stage, manifest in manifests.items() if manifest}


def swap_staged_folders(
    spark: SparkSession,
    target: str,
    stage: str,
    filled: Sequence[str],
    emptied: Sequence[str] = (),
) -> None:
    """Move staged directories into the target, skipping any moved by an earlier attempt."""

    def archive_existing(folder: str) -> None:
        if files.exists(spark, f"{target}/{folder}"):
            files.move(spark, f"{target}/{folder}", f"{stage}/old/{folder}")

    for folder in emptied:
        archive_existing(folder)
    for folder in filled:
        if files.exists(spark, f"{stage}/new/{folder}"):
            archive_existing(folder)
            files.move(spark, f"{stage}/new/{folder}", f"{target}/{folder}")


def retire_stage(spark: SparkSession, target: str, stage: str) -> None:
    """Archive a stage after its swap so that it is never published again."""
    files.move(spark, stage, f"{retired_folder(target)}/{stage.rpartition('/')[2]}")
