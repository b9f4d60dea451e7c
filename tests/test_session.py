"""Output locations come from the session's shared folders and never collide."""

from climetric.session import RECOMMENDED_CONF, checkpoint_dir, shared_output_root


def test_output_root_under_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert base
    first, second = shared_output_root(spark), shared_output_root(spark)
    assert first != second
    assert first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))


def test_recommended_settings_are_spark_settings():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert all(key.startswith("spark.") for key in RECOMMENDED_CONF)
