"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session (tests, a
laptop) gets a private temporary folder when that setting is missing; a cluster
session without it is an error, because a machine-local folder is not visible to
executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_OUTPUT_CONF = "loomwork.output.dir"


def build_session(app: str = "loomwork", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the Python workers, once per Spark context, so that they need no copy of their own."""
    sc = spark.sparkContext
    if getattr(sc, "_loomwork_shipped", False):
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="loomwork-code-")) / "loomwork.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, module.relative_to(root.parent))
    sc.addPyFile(str(archive))
    sc._loomwork_shipped = True


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="loomwork-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's tables: ``loomwork.output.dir`` if set, else under the work folder."""
    root = spark.conf.get(_OUTPUT_CONF, None) or f"{work_dir(spark)}/tables"
    return "/".join([root.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the output folder (for one run's scratch tables)."""
    return output_dir(spark, *parts, uuid.uuid4().hex[:12])
