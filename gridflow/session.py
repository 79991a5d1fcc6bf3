"""Session helpers: the shared work folder, sessions of jobs, and code for the workers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written between stages and RDD checkpoints go here, so they survive
    the loss of an executor. When the setting is absent in a local run, a private
    folder is created and registered as the checkpoint directory; on a cluster,
    where each machine would have its own, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="gridflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/gridflow-runs/{label}-{uuid.uuid4().hex[:12]}"


def job_session(app_name: str) -> SparkSession:
    """The session of a command-line job, with the master and all settings that the
    caller gave to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable on the executors (once per context).

    Functions run by Pandas UDFs are pickled by reference to their module, so
    the workers must import the package: it is zipped on the driver and
    shipped with ``addPyFile``, Spark's own way to distribute Python code.
    """
    import importlib
    import zipfile

    module = importlib.import_module(package) if isinstance(package, str) else package
    name = module.__name__.split(".")[0]
    sc = spark.sparkContext
    shipped = getattr(sc, "_gridflow_shipped", set())
    if name in shipped:
        return
    root = os.path.dirname(os.path.abspath(importlib.import_module(name).__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="gridflow-py-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join(name, os.path.relpath(full, root)))
    sc.addPyFile(archive)
    shipped.add(name)
    sc._gridflow_shipped = shipped
