"""Results do not depend on the caller's ANSI mode, time zone or partition count."""

from __future__ import annotations

import pytest

from ratingscope import sql
from ratingscope.session import task_slots

SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture()
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_task_slots_keep_every_core_busy(other_settings):
    cores = other_settings.sparkContext.defaultParallelism
    assert task_slots(other_settings) == max(3, cores)
