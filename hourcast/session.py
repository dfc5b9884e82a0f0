"""Session helpers: a local session for tests and tools, and shipping this package to workers."""

from __future__ import annotations

import hashlib
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from hourcast.sources.store import shared_dir, write_bytes

_SHIPPED: set[str] = set()


def local_session(cores: int = 8, app: str = "hourcast", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make ``hourcast`` importable in Python workers (for grouped pandas functions).

    The package is zipped into the shared folder and added with
    ``addPyFile``, so executors on other machines fetch it from there.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(root.rglob("*.py")):
            zf.write(f, f"hourcast/{f.relative_to(root).as_posix()}")
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:12]
    target = f"{shared_dir(spark)}/hourcast/pyfiles/hourcast-{digest}.zip"
    write_bytes(spark, target, data)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
