"""Tests that image jobs work regardless of which overload of Spark's ``udf`` the JVM lists first."""

import pytest
from py4j.java_gateway import JavaClass

from stallsight.functions import jvm


@pytest.fixture
def untyped_form_first(spark, monkeypatch):
    """Force ``functions.udf`` to resolve to the untyped ``Object`` overload when called by name, as on some JVMs."""
    gateway = spark.sparkContext._gateway
    original_getattr = JavaClass.__getattr__
    java_lang = gateway.jvm.java.lang
    functions_fqn = "org.apache.spark.sql.functions"

    def call_untyped_udf(function, return_type):
        param_types = gateway.new_array(java_lang.Class, 2)
        args = gateway.new_array(java_lang.Object, 2)
        param_types[0], param_types[1] = map(
            java_lang.Class.forName,
            ("java.lang.Object", "org.apache.spark.sql.types.DataType"),
        )
        args[0], args[1] = function, return_type
        return (
            java_lang.Class.forName(functions_fqn)
            .getMethod("udf", param_types)
            .invoke(None, args)
        )

    def patched_getattr(java_class, name):
        return (
            call_untyped_udf
            if name == "udf" and java_class._fqn == functions_fqn
            else original_getattr(java_class, name)
        )

    monkeypatch.setattr(JavaClass, "__getattr__", patched_getattr)


def test_java_udf_works_when_untyped_overload_is_listed_first(
    spark, untyped_form_first
):
    files_df = spark.sql("select binary('made up, and no picture') as content")
    assert (
        files_df.select(jvm.decode_image(spark, files_df.content)).first()[0] == b"RAW"
    )
