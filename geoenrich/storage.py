"""Where jobs keep intermediate and output data, and how they replace it safely.

Intermediate data goes under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for lineage cuts; a job never falls back to a folder on
one machine. Outputs are replaced in one last step or with Spark's own overwrite, so a
job removes nothing else that it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NoSharedFolderError(RuntimeError):
    """Raised when the session names no shared folder for intermediate data."""


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        checkpoint = spark.sparkContext.getCheckpointDir()
        folder = checkpoint if checkpoint else None
    if not folder:
        raise NoSharedFolderError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder all executors share"
        )
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run's intermediate data."""
    return f"{shared_dir(spark)}/geoenrich/_work/{job}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/geoenrich/_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder so later stages and retries start from it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: The data file of an output that is replaced as a whole.
RESULT_FILE = "result.parquet"


class ForeignFilesError(RuntimeError):
    """Raised when an output folder holds data files that :func:`publish_single_file` did not write."""


def write_sorted_single_file(df: DataFrame, path: str, sort_cols) -> DataFrame:
    """Sort ``df`` across the cluster and replace the one Parquet data file of ``path``.

    The global sort runs on all executors and is checkpointed with its range
    partitioning, so the single writing task only streams already sorted
    partitions in order. See :func:`publish_single_file` for what readers see.
    """
    ordered = cut_lineage(df.orderBy(*sort_cols))
    publish_single_file(ordered, path)
    return df.sparkSession.read.parquet(path)


def publish_single_file(df: DataFrame, path: str) -> None:
    """Replace the result in the folder ``path`` by ``df`` as one Parquet file, in one last step.

    The file is written in a hidden folder beside ``path`` and then takes the place of
    the earlier one. A run stopped at any moment leaves the earlier result or the new
    one, whole, and nothing else in ``path``.

    Data files of other writers in ``path`` would be read together with the result, so they
    raise an error before anything is written.
    """
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path.rstrip("/"), RESULT_FILE)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = target.getParent()
    if fs.exists(folder):
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        foreign = [name for name in names if name != RESULT_FILE and name[0] not in "._"]
        if foreign:
            raise ForeignFilesError(f"{path} holds files of another writer, such as {foreign[0]}; name another folder")
    aside = hadoop.Path(folder.getParent(), f"_{folder.getName()}-{uuid.uuid4().hex}")
    try:
        df.coalesce(1).write.parquet(aside.toString())
        written = fs.globStatus(hadoop.Path(aside, "part-*"))[0].getPath()
        fs.mkdirs(folder)
        _replace_file(spark, fs, written, target)
    finally:
        fs.delete(aside, True)


def _replace_file(spark: SparkSession, fs, source, target) -> None:
    """Put the file ``source`` in the place of ``target``, which readers find whole before and after."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if fs.hasPathCapability(target, "fs.capability.outputstream.abortable"):
        # Object stores: a rename would delete first, while an upload appears once it is complete.
        hadoop.FileUtil.copy(fs, source, fs, target, False, True, conf)
        return
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(source, target, options)


def replace_partitions(df: DataFrame, path: str, partition_cols, *, rebalance: bool = True) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; keep all others.

    With ``rebalance`` rows are first clustered by the partition columns with a
    rebalance, so each partition is written by few tasks (few files) while
    adaptive execution still splits a partition too large for one task. Pass
    ``rebalance=False`` when ``df`` is already clustered.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system that Spark uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_with_schema(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned Parquet table with the partition columns typed by ``schema``.

    Without a schema, partition discovery would turn text such as ``08`` into the
    integer 8 and merge it with ``8``.
    """
    return spark.read.schema(schema).parquet(path)


def write_batch(rows: DataFrame, store: str, batch: int) -> None:
    """Store one micro-batch in a folder of its own, which only that batch ever replaces.

    A batch stopped part way is not recorded in the stream's checkpoint, so the restarted
    stream writes its folder again; rows of earlier batches are never touched.
    """
    rows.write.mode("overwrite").parquet(f"{store}/batch={batch}")


def read_batches(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All rows stored by :func:`write_batch`, with their ``batch``."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType(), True)])
    return read_with_schema(spark, store, schema) if path_exists(spark, store) else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, store: str, schema: T.StructType, key_cols) -> DataFrame:
    """For every key, its row from the last batch that has one.

    Rows are dealt out by key before they are sorted, so no task sorts a whole stored file.
    """
    values = [f.name for f in schema.fields if f.name not in key_cols]
    last = F.max_by(F.struct(*values), "batch").alias("last")
    return read_batches(spark, store, schema).repartition(*key_cols).groupBy(*key_cols).agg(last).select(*key_cols, "last.*").select(*schema.names)
