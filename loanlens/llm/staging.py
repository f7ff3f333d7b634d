"""Staging tables for the intermediate results of multi-step operators."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loanlens.storage import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TRIM_COMMAND = "systemTrimNativeHeap"

log = logging.getLogger(__name__)


def _release_native_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system, if the JVM supports it.

    Compiling the query planning code causes a brief spike in native memory. The C allocator retains that memory in
    per-thread arenas, so a session with many steps would keep growing. Equivalent to ``jcmd <pid> System.trim_native_heap``.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    signature = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    try:
        # Py4J cannot access the MBean server's implementation class, so invoke it by reflection on its interface.
        load_class = jvm.Class.forName
        parameter_types = new_array(jvm.Class, len(signature))
        arguments = new_array(jvm.Object, len(signature))
        parameter_types[:] = [load_class(name) for name in signature]
        arguments[:2] = (
            jvm.javax.management.ObjectName(
                "com.sun.management:type=DiagnosticCommand"
            ),
            _TRIM_COMMAND,
        )
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        load_class("javax.management.MBeanServer").getMethod(
            "invoke", parameter_types
        ).invoke(mbean_server, arguments)
    except Py4JError as error:
        log.debug("The JVM's native memory was not released: %s", error)


def store(
    rows: DataFrame,
    name: str,
    write_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Materialise an intermediate result to shared storage, and let Spark clean up its shuffle files immediately.

    Later steps read from the table, so losing an executor recomputes at most one step. Materialising an aggregate before
    joining it back to its input also lets adaptive query execution split that join's skewed partitions.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        materialised_df = write_fn(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
    _release_native_memory(rows.sparkSession)
    return materialised_df


def materialise_and_count(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialise the rows and count them in the same pass."""
    observation = Observation()
    materialised_df = store(rows.observe(observation, count("*").alias("rows")), name)
    return materialised_df, observation.get["rows"]
