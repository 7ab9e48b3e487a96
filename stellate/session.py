"""Session helpers: the shared scratch folder and scale settings.

Intermediate tables, checkpoints and staging files go under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only when the session names none (local runs and tests) do we create one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Runtime SQL settings that let the planner re-plan joins and aggregates from
# the real sizes of shuffled data: coalesce tiny partitions, split skewed ones.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a new local folder; on a
    cluster a missing setting is an error, since executors could not reach a
    machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on storage every executor can reach; "
            "intermediate tables, checkpoints and stream state are kept there"
        )
    local = tempfile.mkdtemp(prefix="stellate-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def new_workdir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder name under the scratch root for one run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def use_adaptive_execution(spark: SparkSession) -> None:
    """Turn on adaptive execution unless the session already decided."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def together(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """The results of jobs that don't depend on each other, run at the same time.

    A small job leaves most of the cluster idle.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
