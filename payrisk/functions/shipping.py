"""Make this package importable by Python workers.

Operators that run Python inside tasks (grouped pandas functions, streaming
state functions) need the package on the executors.  A deployed cluster
normally gets it through ``--py-files`` or an installed wheel; when it is
not importable there, the driver ships a zip of it once per SparkContext,
the same mechanism ``--py-files`` uses.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from payrisk.sources.store import HadoopFiles

_SHIPPED: set[str] = set()


def _archive(package_dir: str) -> bytes:
    root = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of the package to the SparkContext, once per application.

    The zip goes to the cluster's shared checkpoint folder; only a local
    master without one may use a temporary folder on this machine.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    name = os.path.basename(package_dir)
    data = _archive(package_dir)
    shared = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared:
        target = f"{shared.rstrip('/')}/{name}/pyfiles-{key}/{name}.zip"
        files = HadoopFiles(spark)
        out = files.fs(target).create(files.path(target), True)
        out.write(bytearray(data))
        out.close()
    elif sc.master.startswith("local"):
        target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-pyfiles-"), f"{name}.zip")
        with open(target, "wb") as f:
            f.write(data)
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
    sc.addPyFile(target)
    _SHIPPED.add(key)
