"""Java UDFs that run the tree learners' inner loops on one group's arrays.

Price histories are so short that per-call overhead dominates training time in NumPy. These UDFs
produce the same models as :mod:`.boosting` and :mod:`.forest`, the reference implementations, which
need no Spark session. The sources are in ``java`` and are compiled on first use by Janino, which
ships with Spark, so neither a JDK nor a build step is required.
"""

import tempfile
import threading
import zipfile
from functools import cache
from importlib.resources import files
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, lit, struct

from wickmill.schemas import TREE_NODES_TYPE

_UDF_RETURN_TYPES = {
    "FitBoosted": f"array<struct<base_score double, nodes {TREE_NODES_TYPE}>>",
    "HeldOutCalls": "array<struct<called bigint, hits bigint>>",
    "Margins": "array<double>",
    "FitForest": "array<struct<chunk int, chunk_trees int, nodes array<bigint>>>",
    "Votes": "array<double>",
    "PooledChance": "double",
}
_JAVA_SOURCE_DIR = files(__package__) / "java"
_REGISTERED_SESSIONS: WeakSet[SparkSession | SparkContext] = WeakSet()
_LOCK = threading.Lock()


def call_java_udf(spark: SparkSession, name: str, **arguments: Any) -> Column:
    """Call a UDF defined in ``Functions.java``. Arguments may be columns or literals."""
    with _LOCK:
        if spark not in _REGISTERED_SESSIONS:
            _register_udfs(spark)
            _REGISTERED_SESSIONS.add(spark)
    fields = (lit(value).alias(field) for field, value in arguments.items())
    return call_function(f"wickmill_{name}", struct(*fields))


def get_initial_rng_state(seed: int) -> Column:
    """Return the initial state of NumPy's PCG64 generator for ``seed`` as four 64-bit words."""
    state = np.random.PCG64(seed).state["state"]
    words = np.array(
        [divmod(state[name], 1 << 64) for name in ("state", "inc")], np.uint64
    )
    return lit(words.view(np.int64).ravel().tolist())


def create_pooled_booster(spark: SparkSession) -> Any:
    """Instantiate ``Boosting`` from ``java/pooled`` and make its classes available to executors."""
    sc = spark.sparkContext
    class_loader = spark._jsparkSession.sharedState().jarClassLoader()
    with _LOCK:
        if sc not in _REGISTERED_SESSIONS:
            jar_uri = _build_jar(spark, "pooled", _JAVA_SOURCE_DIR / "pooled").as_uri()
            # Add the JAR to the SparkContext because RDD jobs cannot see session-scoped JARs.
            sc._jsc.addJar(jar_uri)
            class_loader.addURL(spark._jvm.java.net.URL(jar_uri))
            _REGISTERED_SESSIONS.add(sc)
    return class_loader.loadClass("wickmill.pooled.Boosting").newInstance()


def _register_udfs(spark: SparkSession) -> None:
    jar = _build_jar(spark, "kernels", _JAVA_SOURCE_DIR)
    java_session = spark._jsparkSession
    spark.sql(f'ADD JAR "{jar.as_uri()}"')
    # registerJavaFunction requires generic signatures, which Janino does not emit.
    class_loader = java_session.sharedState().jarClassLoader()
    for name, return_type_ddl in _UDF_RETURN_TYPES.items():
        udf = class_loader.loadClass(f"wickmill.Functions${name}").newInstance()
        return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
            return_type_ddl
        )
        java_session.udf().register(f"wickmill_{name}", udf, return_type)


def _build_jar(spark: SparkSession, name: str, folder: Any) -> Path:
    jar = Path(_get_build_dir().name, name, f"wickmill-{name}.jar")
    if not jar.exists():
        jar.parent.mkdir(exist_ok=True)
        _compile_java_sources(spark, jar, folder)
    return jar


def _compile_java_sources(spark: SparkSession, jar: Path, folder: Any) -> None:
    janino = spark._jvm.org.codehaus.janino
    java_file_class = spark._jvm.java.io.File
    resources = [
        resource for resource in folder.iterdir() if resource.name.endswith(".java")
    ]
    source_files = spark.sparkContext._gateway.new_array(
        java_file_class, len(resources)
    )
    for i, resource in enumerate(resources):
        # Copy the source to disk: the package may be zipped and Janino reads only regular files.
        jar.with_name(resource.name).write_bytes(resource.read_bytes())
        source_files[i] = java_file_class(str(jar.with_name(resource.name)))
    compiler = janino.Compiler()
    spark_class_loader = spark._jsparkSession.getClass().getClassLoader()
    compiler.setIClassLoader(janino.ClassLoaderIClassLoader(spark_class_loader))
    compiler.setDestinationDirectory(java_file_class(str(jar.parent)), True)
    compiler.compile(source_files)
    with zipfile.ZipFile(jar, "w") as archive:
        for path in jar.parent.rglob("*.class"):
            archive.write(path, path.relative_to(jar.parent))


@cache
def _get_build_dir() -> tempfile.TemporaryDirectory:
    """Return the driver's temporary directory, from which Spark serves JARs until process exit."""
    return tempfile.TemporaryDirectory(prefix="wickmill-")
