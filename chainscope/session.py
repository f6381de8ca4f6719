"""Session helpers: a configured local session and the shared output folder.

Jobs that persist tables (quarantines, feature tables, text exports) write
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared by all executors, so a written table survives the loss of any
executor and can be used to cut a long lineage.  Only when the setting is
absent and Spark runs in local mode do we create a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "chainscope", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs; production jobs pass their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, created for local runs if unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="chainscope-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder, for one job run."""
    path = os.path.join(shared_root(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The planner knows the size of a stored table before it plans a join, so a
    small one is broadcast and the large side isn't shuffled; a large one is
    joined by a shuffle as usual.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
