import re
from contextlib import redirect_stdout
from io import StringIO

import pytest


@pytest.fixture
def only_native_plans(spark, monkeypatch):
    """Fail if a collected or checkpointed plan uses Python UDFs, Cartesian or nested loop joins."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            with redirect_stdout(StringIO()) as plan:
                df.explain()
            assert not re.search(
                "Python|Pandas|Arrow|Cartesian|NestedLoop", plan.getvalue()
            )
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"
