"""Column functions backed by Java UDFs, for two features available to executor JVMs but not to Python workers.

These are Java's image codecs, which Spark's ``image`` source exposes only for reading non-hidden files, and
the Hadoop file systems with the session's credentials. The small Java sources are compiled on first use by the
Janino compiler bundled with Spark, so nothing has to be built or installed.
"""

import io
import zipfile
from functools import lru_cache
from importlib.resources import files as package_files

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_join, lit

from stallsight.sources import files
from stallsight.workspace import create_scratch_folder

_FILE_LISTING_SCHEMA = (
    "array<struct<path: string, below: string, millis: bigint, length: bigint>>"
)


def decode_image(spark: SparkSession, content: Column) -> Column:
    """Decode JPEG, GIF, TIFF, or any PNG or BMP variant to the raw pixel format that ``codecs.decode`` accepts."""
    return _call_java_udf(spark, "Pictures$Decode", "binary", content)


def convert_image(spark: SparkSession, content: Column, to_format: Column) -> Column:
    """Convert a decodable image to ``JPEG`` (quality 75), ``GIF``, ``BMP`` or ``PNG``."""
    return _call_java_udf(spark, "Pictures$Convert", "binary", content, to_format)


def read_range(
    spark: SparkSession, path: Column, start: Column, length: Column
) -> Column:
    """Read ``length`` bytes of a file from offset ``start``, or all bytes if ``length`` is null."""
    return _call_java_udf(spark, "Storage$Read", "binary", path, start, length)


def write_file(
    spark: SparkSession, path: Column, content: Column, staging_dir: str
) -> Column:
    """Write a file to an existing directory and return its size. The write is atomic and safe under task retries."""
    return _call_java_udf(
        spark, "Storage$Write", "bigint", path, content, lit(staging_dir)
    )


def copy_files(
    spark: SparkSession, sources: Column, target: str, offset: Column
) -> Column:
    """Stream files into ``target``, at ``offset`` on a mounted file system or as a new file if ``offset`` is null."""
    return _call_java_udf(
        spark, "Storage$Copy", "bigint", array_join(sources, "\n"), lit(target), offset
    )


def find_files(
    spark: SparkSession, root: str, glob: str, pattern: str, recursive: bool
) -> Column:
    """List files that match ``glob`` and either are empty or have a relative path matching ``pattern``.

    The path relative to ``root`` is returned in the ``below`` field.
    """
    return _call_java_udf(
        spark,
        "Storage$Find",
        _FILE_LISTING_SCHEMA,
        *map(lit, (root, glob, pattern, recursive)),
    )


def list_directory_shard(
    spark: SparkSession, directory: str, shard: Column, num_shards: int
) -> Column:
    """List one of ``num_shards`` shards of a directory's direct children. Subdirectories have a null ``length``."""
    return _call_java_udf(
        spark,
        "Storage$Share",
        _FILE_LISTING_SCHEMA,
        lit(directory),
        shard,
        lit(num_shards),
    )


def _call_java_udf(
    spark: SparkSession, class_name: str, return_type: str, *args: Column
) -> Column:
    context = spark.sparkContext
    spark_pkg = context._jvm.org.apache.spark
    func = (
        _build_class_loader(context).loadClass(f"stallsight.{class_name}").newInstance()
    )
    if class_name.startswith("Storage"):
        func.configure(
            spark_pkg.util.SerializableConfiguration(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
        )
    java_udf = _create_java_udf(
        context, func, f"org.apache.spark.sql.api.java.UDF{len(args)}", return_type
    )
    return Column(
        java_udf.apply(context._jvm.PythonUtils.toSeq([arg._jc for arg in args]))
    )


def _create_java_udf(context, func, interface: str, return_type: str):
    """Invoke the ``functions.udf`` overload for ``interface`` through reflection.

    A call by name may resolve to the untyped ``Object`` overload, which Spark rejects, because Py4J picks whichever
    of the two the JVM happens to list first.
    """
    java_lang = context._jvm.java.lang
    load_class = context._jvm.java.lang.Class.forName
    arg_types = context._gateway.new_array(java_lang.Class, 2)
    args = context._gateway.new_array(java_lang.Object, 2)
    arg_types[0], arg_types[1] = load_class(interface), load_class(
        "org.apache.spark.sql.types.DataType"
    )
    args[0], args[1] = func, context._jvm.org.apache.spark.sql.types.DataType.fromDDL(
        return_type
    )
    return (
        load_class("org.apache.spark.sql.functions")
        .getMethod("udf", arg_types)
        .invoke(None, args)
    )


@lru_cache(maxsize=1)
def _build_class_loader(context):
    """Compile the Java sources, distribute them to the executors as a JAR, and return a class loader for them."""
    spark, jvm = SparkSession.active(), context._jvm
    classes = jvm.java.util.HashMap()
    jar_buffer = io.BytesIO()
    for source in (package_files(__package__) / "java").iterdir():
        compiler = jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(source.read_text("utf-8"))
        classes.putAll(compiler.getBytecodes())
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for class_name in classes:
            jar.writestr(
                f"{class_name.replace('.', '/')}.class", bytes(classes[class_name])
            )
    jar_path = f"{create_scratch_folder(spark)}/stallsight.jar"
    files.write_bytes(spark, jar_path, jar_buffer.getvalue())
    context._jsc.addJar(jar_path)
    return jvm.org.codehaus.commons.compiler.util.reflect.ByteArrayClassLoader(classes)
