"""Settings that every job relies on."""

from farebox.session import TASK_BYTES, prepare_session


def test_tasks_take_parts_that_fit_a_sort_unless_the_session_says_otherwise(spark):
    plain, own = spark.newSession(), spark.newSession()
    for session in (plain, own):
        for name in TASK_BYTES:
            session.conf.unset(name)
    own.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    assert {name: prepare_session(plain).conf.get(name) for name in TASK_BYTES} == TASK_BYTES
    assert prepare_session(own).conf.get("spark.sql.files.maxPartitionBytes") == "64m"
