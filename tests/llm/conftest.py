"""Fixtures that make a few hundred documents exercise the code paths meant for billions."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.llm.corpus import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def limit_broadcasts(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    yield lambda threshold_bytes: spark.conf.set(
        BROADCAST_THRESHOLD_KEY, str(threshold_bytes)
    )
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def no_broadcasts(limit_broadcasts: Callable[[int], None], tight_limits: None) -> None:
    limit_broadcasts(-1)
