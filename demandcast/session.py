"""SparkSession utilities and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TRIM_ARGUMENT_TYPES = (
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library's jobs. Results do not depend on the tuning."""
    builder = SparkSession.builder.appName("demandcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            # Batches repeat the same stages, and one job exceeds the default cache of 100 classes.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Avoid capturing a Python call site for every column expression.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder that ``spark.checkpoint.dir`` names.

    Where the setting is unset, a session on one machine gets a temporary folder. A cluster does
    not: its executors could not see each other's files, and would take them along when lost.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="demandcast-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def interim_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark, "interim")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        fs.delete(path, True)


def materialise(
    df: DataFrame,
    prefix: str,
    compression: str | None = None,
    within: str | None = None,
) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics. If
    ``within`` is an ``interim_folder``, the result is valid only until that directory is deleted.
    """
    spark = df.sparkSession
    path = (
        f"{within}/{prefix}-{uuid.uuid4().hex}"
        if within
        else new_scratch_path(spark, prefix)
    )
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def release_native_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap, returning freed memory to the operating system.

    Jobs with many steps cause heavy JIT compilation, and the C allocator retains the compiler's
    freed memory: a few hundred megabytes off-heap that count against the container memory limit.
    Returns whether the JVM supports the trim command.
    """
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args = jvm.java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    ).toArray()
    # The MBean server's implementation class is JDK-internal, so invoke it through its interface.
    param_types = spark.sparkContext._gateway.new_array(jvm.Class, 4)
    load_class = jvm.Class.forName
    param_types[:] = mbean_name.getClass(), *map(load_class, _TRIM_ARGUMENT_TYPES)
    try:
        load_class("javax.management.MBeanServer").getMethod(
            "invoke", param_types
        ).invoke(mbean_server, invoke_args)
    except Py4JError:
        return False
    return True


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value inside the block and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` inside the block and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in parallel threads to improve core utilization.

    Waits for all actions to finish before returning or raising.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
