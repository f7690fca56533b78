"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces small
# shuffle partitions at run time, and splits skewed join partitions (one product sits on
# about a tenth of all order lines; one customer places about 3% of all orders).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication keeps every distinct row in state; RocksDB holds it on
    # local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orderlens", extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs that cut lineage write there. Only when the session has no checkpoint folder
    (a local run or a test) is ``fallback`` installed.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def _shared_folder(spark: SparkSession) -> str:
    """Where jobs put what they must read again if the session names no folder for it."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_orderlens"


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint before it is read again.

    The checkpoint goes to the cluster's shared ``spark.checkpoint.dir``, so a lost
    executor costs a re-read of the checkpoint, not a recomputation from the source.
    A session without a checkpoint folder gets one in its warehouse, which all executors
    share.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        checkpoint_dir(spark, _shared_folder(spark))
    elif not sc.getCheckpointDir():
        checkpoint_dir(spark)
    return df.checkpoint(eager=True)


_staged: list[str] = []   # folders that stage_table has written in this process


def stage_table(df):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Like a checkpoint, the result no longer depends on the plan that made it, and a lost
    executor costs a re-read. Unlike Spark's checkpoint, which keeps the plan that made
    it for statistics, the table read back carries no plan at all, so a loop that feeds
    each round's result into the next, often more than once, plans in constant time
    per round instead of time that doubles each round.

    The table stays until ``release_tables`` is called, as results may still read it.
    """
    import uuid

    spark = df.sparkSession
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark, _shared_folder(spark))
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    _staged.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def release_tables(spark: SparkSession) -> int:
    """Delete the intermediate tables that ``stage_table`` has written in this process, and
    return how many there were.

    Call it once the results of all jobs are stored: a DataFrame that still reads such a table
    fails afterwards. Tables of other processes in the same folder stay.
    """
    jvm = spark.sparkContext._jvm
    released = 0
    while _staged:
        path = jvm.org.apache.hadoop.fs.Path(_staged.pop())
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        released += bool(fs.delete(path, True))
    return released


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for the results of one run of job ``name``.

    The base is the session setting ``spark.orderlens.output.dir`` when present, else
    an ``outputs`` folder beside the shared checkpoint folder or, failing both, in the
    session's warehouse: results must land on shared storage.
    """
    import uuid

    base = spark.conf.get("spark.orderlens.output.dir", None)
    if not base:
        sc = spark.sparkContext
        ckpt = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
        if ckpt:
            base = ckpt.rstrip("/") + "/outputs"
        else:
            base = _shared_folder(spark) + "/outputs"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Stored size of a file or folder, read from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


STORED_BYTES_PER_TASK = 4 << 20   # of a table in Parquet, before a shuffle
SHUFFLED_BYTES_PER_TASK = 8 << 20
SCANNED_BYTES_PER_TASK = 16 << 20


def fit_shuffles(spark: SparkSession, stored_bytes: int) -> None:
    """Let the number of the session's tasks grow with a table of ``stored_bytes`` in Parquet.

    Rows of a few ids and amounts take 5 to 10 bytes in a file or a shuffle and some hundred in
    the hash tables and sorts of a task. With a fixed number of partitions, or with partitions
    merged up to Spark's usual 64 MB, a task's memory grows with the table until it spills. Here
    the number grows instead. Settings only ever move towards smaller tasks, and small tables
    change nothing. Beyond 5,000 partitions each takes more, up to 256 MB of the file.

    More partitions do not divide the rows of one key. Joins therefore split a partition that is
    much larger than the others from 16 MB on, not from Spark's usual 256 MB: a product on a
    tenth of all order lines is joined by many tasks.
    """
    parts = max(min(-(-stored_bytes // STORED_BYTES_PER_TASK), 5000), -(-stored_bytes // (256 << 20)))
    if parts <= 1:
        return
    if parts > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_BYTES_PER_TASK),
                      ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 2 * SHUFFLED_BYTES_PER_TASK),
                      ("spark.sql.files.maxPartitionBytes", SCANNED_BYTES_PER_TASK)):
        if to_bytes(spark.conf.get(key).lower()) > most:
            spark.conf.set(key, str(most))


def scale_conf(total_input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings sized for ``total_input_bytes`` of Parquet input.

    Scans split files into tasks of ``partition_bytes``. The first shuffle of a job
    starts with one partition per ``partition_bytes`` of input (Parquet expands two to
    four times in memory, so this keeps a task's share well inside an executor's
    memory); adaptive execution then merges partitions that turn out small and splits
    join partitions that turn out skewed. At 100 TB this is about 400,000 initial
    partitions, merged down for the narrow aggregates.
    """
    parts = max(200, -(-total_input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def tune_for_input(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Apply ``scale_conf`` for the combined size of ``paths`` to the session."""
    conf = scale_conf(sum(input_bytes(spark, p) for p in paths))
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
