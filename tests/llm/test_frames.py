from bonebed.llm.frames import stored
from bonebed.session import run_concurrently


def test_concurrent_materialization_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    run_concurrently(
        spark, stored, [spark.range(10**exponent).distinct() for exponent in range(6)]
    )
    assert spark.conf.get(config_key) == "false"
