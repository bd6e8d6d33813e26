from contextlib import ExitStack

import pytest

from tillroll.llm.storage import freeing_shuffles

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize("own_choice", ["true", "false"])
def test_overlapping_writers_restore_session_conf(spark, session_settings, own_choice):
    session_settings({SHUFFLE_CLEANUP_CONF: own_choice})
    first_writer = ExitStack()
    second_writer = ExitStack()
    first_writer.enter_context(freeing_shuffles(spark))
    second_writer.enter_context(freeing_shuffles(spark))
    first_writer.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    second_writer.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == own_choice


def test_failed_write_restores_session_conf(spark, session_settings):
    session_settings({SHUFFLE_CLEANUP_CONF: "false"})
    with pytest.raises(OSError), freeing_shuffles(spark):
        raise OSError("stopped on purpose")
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
