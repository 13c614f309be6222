"""Small corpus fixtures for testing the corpus operators."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import documents, odd_rows, prose_rows
from tests.support.tables import get_query_plan


@pytest.fixture(scope="package")
def prose(spark):
    return documents(spark, prose_rows())


@pytest.fixture(scope="package")
def odd(spark):
    """Provide prose and edge-case rows, with extra columns whose names collide with those the operators use."""
    return documents(spark, prose_rows() + odd_rows(), clashing=True)


@pytest.fixture(scope="package")
def nothing(spark):
    return documents(spark, [])


@pytest.fixture
def plans(monkeypatch, spark):
    """Capture the query plans of DataFrames that are written, checkpointed or collected to Arrow during a test."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_query_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            df_class, name, with_plan_capture(getattr(df_class, name), lambda df: df)
        )
    return captured_plans
